"""Birth-name rankings, statistics and long-term trends.

Inputs are silver rows ``year, first_name, county, sex, count`` (see
``quality.clean_names``). Labels compare exactly and NULL is a group value
everywhere.

Ranks are competition ranks: ``1 +`` the number of rows in the group with a
strictly larger value, so ties share a rank and leave gaps. Top-n filters
sit directly on the rank window; Catalyst then inserts ``WindowGroupLimit``
on both sides of the shuffle, so each map task forwards at most the top
rows of each group and a huge ``(year, sex)`` group never reaches one task
in full. Where every rank is needed, ``competition_rank`` ranks distinct
values instead of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.functions.text import standard_forms
from signalyard.operators.distinct import approx_distinct_by
from signalyard.operators.joins import join_null_safe

TOP_N = 10
ALL_TIME_K = 20
TREND_MIN_YEARS = 5
REGIONAL_MIN_YEARS = 3
RECENT_RANKS_FROM = 2020
RECENT_STATS_FROM = 2010
RANK_CHANGE_MAX = 100
SLOPE_MIN_YEARS = 5

TOP_COLUMNS = ["year", "sex", "first_name", "count", "county", "rank"]


def _rank_over(partition: list[str], value: str) -> Column:
    return F.rank().over(Window.partitionBy(*partition).orderBy(F.col(value).desc()))


def top_names_by_year(silver: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rows ranked by count within ``(year, sex)``, kept while ``rank <= n``.

    Rows are not summed over counties first, so one name can hold several
    places in a year, and a group can exceed ``n`` rows through ties.
    """
    ranked = silver.withColumn("rank", _rank_over(["year", "sex"], "count"))
    return ranked.where(F.col("rank") <= n).select(*TOP_COLUMNS)


def top_names_by_county_year(silver: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rows ranked by count within ``(year, county, sex)``, kept while ``county_rank <= n``."""
    ranked = silver.withColumn("county_rank", _rank_over(["year", "county", "sex"], "count"))
    return ranked.where(F.col("county_rank") <= n).select(
        "year", "county", "sex", "first_name", "count", "county_rank"
    )


def yearly_name_stats(silver: DataFrame) -> DataFrame:
    """Per ``(year, sex)``: total births, distinct non-NULL names, and mean count per row."""
    return silver.groupBy("year", "sex").agg(
        F.sum("count").cast("bigint").alias("total_births"),
        F.count_distinct("first_name").alias("unique_names"),
        F.avg("count").alias("avg_name_count"),
    )


def all_time_popular(silver: DataFrame, k: int = ALL_TIME_K) -> DataFrame:
    """The ``k`` ``(first_name, sex)`` pairs with most births, ties broken by name then sex."""
    totals = silver.groupBy("first_name", "sex").agg(F.sum("count").cast("bigint").alias("total_count_all_time"))
    return totals.orderBy(
        F.col("total_count_all_time").desc(),
        F.col("first_name").asc_nulls_first(),
        F.col("sex").asc_nulls_first(),
    ).limit(k)


def latest_year_top_names(top: DataFrame, limit: int = TOP_N) -> DataFrame:
    """The first ``limit`` top-name rows of the latest year, by sex, rank, name and county.

    The latest year of the rankings equals the latest year of the cleaned
    data (every year has a rank-1 row). It enters as a scalar subquery,
    so it never travels through the driver.
    """
    latest = top.agg(F.max("year")).scalar()
    return (
        top.where(F.col("year") == latest)
        .orderBy(
            F.col("sex").asc_nulls_first(),
            F.col("rank").asc_nulls_first(),
            F.col("first_name").asc_nulls_first(),
            F.col("county").asc_nulls_first(),
        )
        .limit(limit)
        .select(*TOP_COLUMNS)
    )


def long_term_trends(top: DataFrame, min_years: int = TREND_MIN_YEARS) -> DataFrame:
    """Names often in the yearly top rows: row count, first and last year, mean rank.

    ``years_in_top_10`` counts ranking rows, not distinct years, so a name
    ranked in two counties in one year counts twice.
    """
    return (
        top.groupBy("first_name", "sex")
        .agg(
            F.count("year").alias("years_in_top_10"),
            F.min("year").alias("first_top_year"),
            F.max("year").alias("last_top_year"),
            F.avg("rank").alias("average_rank"),
        )
        .where(F.col("years_in_top_10") >= min_years)
    )


def trend_order() -> list[Column]:
    """Longest-running first: most ranking rows, then best mean rank, then name and sex."""
    return [
        F.col("years_in_top_10").desc(),
        F.col("average_rank").asc(),
        F.col("first_name").asc_nulls_first(),
        F.col("sex").asc_nulls_first(),
    ]


def trend_insights(trends: DataFrame, n: int = TOP_N) -> DataFrame:
    """Trend rows with ``analysis_type`` first and a one-sentence ``insight_summary`` last.

    The sentence is NULL when the name is NULL (plain ``concat``); the mean
    rank has one decimal with thousands separators.
    """
    sentence = F.concat(
        F.col("first_name"),
        F.lit(f" was in top {n} for "),
        F.col("years_in_top_10").cast("string"),
        F.lit(" years ("),
        F.col("first_top_year").cast("string"),
        F.lit("-"),
        F.col("last_top_year").cast("string"),
        F.lit(") with average rank "),
        F.format_number("average_rank", 1),
    )
    return trends.select(
        F.lit("long_term_trend").alias("analysis_type"),
        "first_name",
        "sex",
        "years_in_top_10",
        "first_top_year",
        "last_top_year",
        "average_rank",
        sentence.alias("insight_summary"),
    )


def regional_trends(top: DataFrame, min_years: int = REGIONAL_MIN_YEARS) -> DataFrame | None:
    """Per ``(county, first_name, sex)`` the number of top rows, kept when ``>= min_years``.

    Returns None when the rankings carry no county column.
    """
    if "county" not in [c.lower() for c in top.columns]:
        return None
    return (
        top.groupBy("county", "first_name", "sex")
        .agg(F.count("year").alias("years_popular"))
        .where(F.col("years_popular") >= min_years)
    )


def yearly_totals(stats: DataFrame) -> DataFrame:
    """Total births per year, all sexes together."""
    return stats.groupBy("year").agg(F.sum("total_births").cast("bigint").alias("total_births"))


def yearly_totals_by_sex(stats: DataFrame) -> DataFrame:
    """Total births per ``(year, sex)`` as counts."""
    return stats.groupBy("year", "sex").agg(F.sum("total_births").cast("bigint").alias("total_births"))


def since_year(df: DataFrame, min_year: int) -> DataFrame:
    """Rows with ``year >= min_year``."""
    return df.where(F.col("year") >= min_year)


def recent_top_names(top: DataFrame, min_year: int = RECENT_RANKS_FROM) -> DataFrame:
    """Ranking rows from ``min_year`` on, as ``year, sex, first_name, rank`` (not deduplicated)."""
    return since_year(top, min_year).select("year", "sex", "first_name", "rank")


def longest_running_name(trends: DataFrame) -> DataFrame:
    """The first trend row in ``trend_order``: at most one row, none when there are no trends."""
    return trends.orderBy(*trend_order()).limit(1)


def report_summary(stats: DataFrame, all_time: DataFrame, trends: DataFrame) -> DataFrame:
    """One row: period, distinct years, all-time table size, mean births per ``(year, sex)`` row,
    and the longest-running name with its ranking-row count (NULL when there is none).

    ``avg_yearly_births`` averages ``(year, sex)`` rows, so with two sexes it
    is half the mean yearly total; ``yearly_totals`` gives the true figure.
    """
    longest = longest_running_name(trends)
    return stats.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("total_years"),
        all_time.agg(F.count(F.lit(1))).scalar().alias("total_names"),
        F.avg("total_births").alias("avg_yearly_births"),
        longest.select("first_name").scalar().alias("longest_running_name"),
        longest.select("years_in_top_10").scalar().alias("longest_running_years"),
    )


def name_totals(silver: DataFrame) -> DataFrame:
    """Births per ``(year, sex, first_name)``, summed over counties."""
    return silver.groupBy("year", "sex", "first_name").agg(F.sum("count").cast("bigint").alias("total_count"))


def competition_rank(df: DataFrame, partition: list[str], value: str, rank_col: str) -> DataFrame:
    """Add ``1 +`` the number of rows in the partition with a strictly larger ``value``.

    Ranks distinct values rather than rows: a histogram of ``value`` per
    partition is ranked with a running sum and joined back. The window
    therefore holds one row per distinct value, however many rows share a
    partition, and the join is null-safe on the partition columns.
    """
    histogram = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        *partition,
        value,
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    joined = join_null_safe(df, ranks, partition + [value], "inner")
    return joined.select(*df.columns, rank_col)


def name_rank_changes(silver: DataFrame, max_rank: int = RANK_CHANGE_MAX) -> DataFrame:
    """Yearly rank of each name's total within its sex, and its move since the previous year.

    ``previous_rank`` is the name's rank in ``year - 1`` at any depth;
    ``rank_change`` is positive when the name rose.
    """
    ranked = competition_rank(name_totals(silver), ["year", "sex"], "total_count", "yearly_rank")
    current = ranked.where(F.col("yearly_rank") <= max_rank)
    previous = ranked.select(
        (F.col("year") + 1).alias("year"), "sex", "first_name", F.col("yearly_rank").alias("previous_rank")
    )
    joined = join_null_safe(current, previous, ["year", "sex", "first_name"], "left")
    return joined.select(
        "year",
        "sex",
        "first_name",
        "total_count",
        "yearly_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("yearly_rank")).alias("rank_change"),
    )


def name_share_by_year(silver: DataFrame) -> DataFrame:
    """Each name's share of the births of its ``(year, sex)``.

    Group totals are a separate small aggregate joined back (adaptive
    execution broadcasts it), instead of a window that would gather a whole
    ``(year, sex)`` group into one task.
    """
    totals = name_totals(silver)
    group = silver.groupBy("year", "sex").agg(F.sum("count").cast("bigint").alias("_group_total"))
    joined = join_null_safe(totals, group, ["year", "sex"], "inner")
    return joined.select(
        "year",
        "sex",
        "first_name",
        "total_count",
        (F.col("total_count") / F.col("_group_total")).alias("share"),
    )


def name_trend_slope(silver: DataFrame, min_years: int = SLOPE_MIN_YEARS) -> DataFrame:
    """Least-squares slope of yearly births per ``(first_name, sex)`` over the years present."""
    yearly = silver.groupBy("first_name", "sex", "year").agg(F.sum("count").cast("double").alias("_y"))
    return (
        yearly.groupBy("first_name", "sex")
        .agg(
            F.count(F.lit(1)).alias("years_present"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("_y", F.col("year").cast("double")).alias("slope"),
            F.avg("_y").alias("mean_births"),
        )
        .where(F.col("years_present") >= min_years)
    )


def approx_top_names_by_year(silver: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` names with most births per ``(year, sex)``.

    Totals per name are exact (partial aggregation keeps the shuffle small),
    so the estimate has zero error; ranks are unique, ties broken by name.
    """
    totals = name_totals(silver)
    order = Window.partitionBy("year", "sex").orderBy(
        F.col("total_count").desc(), F.col("first_name").asc_nulls_first()
    )
    ranked = totals.withColumn("approx_rank", F.row_number().over(order))
    return ranked.where(F.col("approx_rank") <= n).select(
        "year",
        "sex",
        F.col("approx_rank").cast("int").alias("approx_rank"),
        "first_name",
        F.col("total_count").cast("double").alias("estimated_births"),
    )


def approx_unique_names_by_year(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL names per ``(year, sex)``, estimated within a relative error bound."""
    return approx_distinct_by(silver, ["year", "sex"], "first_name", "approx_unique_names")


def standardized_spellings(silver: DataFrame) -> DataFrame:
    """Births per year, sex and name, spellings of one name taken together.

    Spellings are one when they differ only in case, in white space around
    them or in Unicode composition; ``spellings`` counts those found as written.
    NULL stays NULL, apart from empty text. Silver is summed as written first,
    so only one row per spelling and year meets its standard form.
    """
    written = silver.groupBy("year", "sex", "first_name").agg(F.sum("count").alias("births"))
    forms = standard_forms(written, "sex", "first_name")
    for column in ("sex", "first_name"):
        form = forms.select(F.col("text").alias(f"_{column}"), F.col("standard").alias(f"standard_{column}"))
        written = written.join(form, F.col(column) == F.col(f"_{column}"), "left")
    return written.groupBy(
        "year", F.col("standard_sex").alias("sex"), F.col("standard_first_name").alias("first_name")
    ).agg(F.sum("births").alias("births"), F.count_distinct(written.first_name).alias("spellings"))
