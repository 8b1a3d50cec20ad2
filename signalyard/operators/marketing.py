"""Click-to-purchase attribution and channel KPIs.

Inputs are a click table (``click_id, campaign_id, channel, user_id,
click_timestamp[, ingested_at]``) and a purchase table (``purchase_id,
click_id, revenue, purchase_timestamp[, ingested_at]``). A purchase is
credited to every click row with its ``click_id``; clicks without purchases
are kept. Labels are compared exactly: ``google`` and ``Google`` are
different channels and a NULL channel is a group of its own.

The KPI aggregates are defined over the attributed rows ``J`` (the left join
of clicks to purchases), where a click with ``k`` purchases yields ``k``
rows. Instead of materialising ``J``, the purchases are first reduced to one
row per ``click_id`` (rows, purchases with an id, revenue) with map-side
partial aggregation, and that is joined to the clicks: the join then
produces exactly one row per click, there is no fan-out, and each click row
contributes ``max(k, 1)`` attributed rows to the counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.dates import in_utc_days, on_utc_day, parse_day, utc_date
from signalyard.functions.numeric import percent_half_up
from signalyard.operators.distinct import approx_distinct_by

CLICK_COLUMNS = ["click_id", "campaign_id", "channel", "user_id", "click_timestamp"]
PURCHASE_COLUMNS = ["purchase_id", "click_id", "revenue", "purchase_timestamp"]
ATTRIBUTED_COLUMNS = CLICK_COLUMNS + ["purchase_id", "revenue", "purchase_timestamp"]
KPI_COLUMNS = ["total_clicks", "total_purchases", "conversion_rate_percent", "total_revenue"]

# Channel names the tracker is configured with; other spellings are unknown.
KNOWN_CHANNELS = ("Google", "Facebook", "Email", "Instagram", "TikTok", "Affiliate")


def attribute_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every click paired with each purchase credited to it; clicks without one kept once.

    A left equi-join on ``click_id``: NULL ids never match, orphan purchases
    are dropped and repeated rows on either side multiply.
    """
    bought = purchases.select("click_id", "purchase_id", "revenue", "purchase_timestamp")
    return clicks.select(*CLICK_COLUMNS).join(bought, "click_id", "left").select(*ATTRIBUTED_COLUMNS)


def purchases_per_click(purchases: DataFrame) -> DataFrame:
    """One row per credited ``click_id``: purchase rows, rows with an id, and revenue (NULL as 0)."""
    return (
        purchases.where(F.col("click_id").isNotNull())
        .groupBy("click_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("purchase_id").alias("_purchases"),
            F.sum(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("_revenue"),
        )
    )


def _credited_clicks(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clicks with the attributed-row count, purchase count and revenue each contributes."""
    totals = purchases_per_click(purchases)
    joined = clicks.join(totals, "click_id", "left")
    return joined.select(
        "*",
        F.when(F.col("click_id").isNull(), F.lit(0))
        .otherwise(F.coalesce(F.col("_rows"), F.lit(1)))
        .alias("_j_clicks"),
        F.coalesce(F.col("_purchases"), F.lit(0)).alias("_j_purchases"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("_j_revenue"),
    )


def _kpi_aggregates() -> list[Column]:
    clicks = F.sum("_j_clicks").cast("bigint")
    purchases = F.sum("_j_purchases").cast("bigint")
    return [
        clicks.alias("total_clicks"),
        purchases.alias("total_purchases"),
        percent_half_up(purchases, clicks).alias("conversion_rate_percent"),
        F.sum("_j_revenue").cast("double").alias("total_revenue"),
    ]


def kpis_by(clicks: DataFrame, purchases: DataFrame, *keys) -> DataFrame:
    """Attributed clicks, purchases, conversion rate (half-up, 2 places) and revenue per key.

    ``keys`` are column names or named column expressions of the click table.
    """
    return _credited_clicks(clicks, purchases).groupBy(*keys).agg(*_kpi_aggregates())


def channel_kpis(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per channel over all attributed rows; a click with two purchases counts twice."""
    return kpis_by(clicks, purchases, "channel")


def channel_kpis_by_campaign(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """The channel KPIs split by campaign and channel."""
    return kpis_by(clicks, purchases, "campaign_id", "channel")


def campaign_kpis(campaigns: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """KPIs for every catalogued campaign, zeros for campaigns without clicks.

    The aggregate has one row per campaign id, so the final join is small;
    adaptive execution broadcasts it once its size is known.
    """
    per_campaign = kpis_by(clicks.where(F.col("campaign_id").isNotNull()), purchases, "campaign_id")
    joined = campaigns.select("campaign_id", "campaign_name").join(per_campaign, "campaign_id", "left")
    return joined.select(
        "campaign_id",
        "campaign_name",
        F.coalesce(F.col("total_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
        F.col("conversion_rate_percent"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def clicks_by_channel(clicks: DataFrame) -> DataFrame:
    """Clicks with a non-NULL id per exact channel value, repeated rows counted."""
    return clicks.groupBy("channel").agg(F.count("click_id").alias("total_clicks"))


def unique_users_by_campaign(clicks: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL visitors per campaign."""
    return clicks.groupBy("campaign_id").agg(F.count_distinct("user_id").alias("unique_users"))


def approx_unique_users_by_campaign(clicks: DataFrame) -> DataFrame:
    """Distinct visitors per campaign, estimated within a relative error bound.

    Sketches merge across partitions, so the estimate does not depend on
    row order, and a hot visitor costs nothing extra (see ``distinct``).
    """
    return approx_distinct_by(clicks, ["campaign_id"], "user_id", "approx_unique_users")


def clicks_on_date(clicks: DataFrame, day: str | dt.date) -> DataFrame:
    """Clicks whose event time falls on the UTC day ``day`` (``yyyy-MM-dd``)."""
    return clicks.where(on_utc_day(F.col("click_timestamp"), day))


def daily_channel_kpis(clicks: DataFrame, purchases: DataFrame, day: str | dt.date) -> DataFrame:
    """Channel KPIs of one day's clicks; purchases count for their click's day."""
    report_date = parse_day(day)
    return kpis_for_days(clicks, purchases, report_date, report_date).select(
        "channel", *KPI_COLUMNS, "report_date"
    )


def kpis_for_days(
    clicks: DataFrame,
    purchases: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Channel KPIs per UTC click day from ``start`` to ``end``, in one pass.

    Equal to computing ``daily_channel_kpis`` for every day of the range.
    """
    in_range = clicks.where(in_utc_days(F.col("click_timestamp"), start, end))
    return kpis_by(in_range, purchases, "channel", utc_date(F.col("click_timestamp")).alias("report_date"))


def kpis_for_dates(clicks: DataFrame, purchases: DataFrame, dates: DataFrame) -> DataFrame:
    """Channel KPIs for the UTC click days listed in ``dates`` (column ``report_date``)."""
    dated = clicks.where(F.col("click_timestamp").isNotNull()).withColumn(
        "report_date", utc_date(F.col("click_timestamp"))
    )
    chosen = dated.join(dates.select("report_date").distinct(), "report_date", "left_semi")
    return kpis_by(chosen, purchases, "channel", "report_date")


def orphan_purchases(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases the attribution drops, with the reason: no click id, or an unknown one."""
    known = clicks.select("click_id").where(F.col("click_id").isNotNull())
    unknown = purchases.where(F.col("click_id").isNotNull()).join(known, "click_id", "left_anti")
    # Rows without an id stay out of the join, which would send them all to one task.
    missing = purchases.where(F.col("click_id").isNull())
    return unknown.select(*purchases.columns, F.lit("unknown_click").alias("reason")).unionByName(
        missing.withColumn("reason", F.lit("no_click_id"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row holding each column's NULL count under that column's name."""
    return df.agg(*[F.sum(F.col(f"`{c}`").isNull().cast("int")).cast("bigint").alias(c) for c in df.columns])


def click_quality_report(clicks: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """One-row quality report: repeats, late arrivals, missing values and the hottest visitor.

    The hottest visitor's row count is a scalar subquery over per-visitor
    counts, so the report needs no join.
    """
    late = (F.unix_micros("ingested_at") - F.unix_micros("click_timestamp")) > late_after_seconds * 1_000_000
    unknown = F.col("channel").isNull() | ~F.col("channel").isin(*KNOWN_CHANNELS)
    hottest = (
        clicks.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.max("rows"))
        .scalar()
    )
    total = F.count(F.lit(1))
    distinct_ids = F.count_distinct("click_id")
    return clicks.agg(
        total.alias("total_rows"),
        distinct_ids.alias("distinct_click_ids"),
        (total - distinct_ids).alias("repeated_rows"),
        F.count_if(F.col("click_timestamp").isNull()).alias("null_timestamps"),
        F.count_if(late).alias("late_rows"),
        F.count_if(unknown).alias("unknown_channel_rows"),
        F.try_divide(hottest.cast("double"), total.cast("double")).alias("hot_user_share"),
    )


def revenue_quantiles_by_channel(
    clicks: DataFrame, purchases: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of attributed revenue per channel.

    ``percentile_approx`` keeps a mergeable summary per channel, so the work
    is spread over the cluster; its rank error is at most ``1 / accuracy``.
    """
    attributed = attribute_purchases(clicks, purchases).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        attributed.groupBy("channel")
        .agg(q.alias("_q"))
        .select(
            "channel",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def event_order(descending: bool = False) -> list[Column]:
    """Clicks in event-time order: timestamp (NULLs last), then click id, then arrival."""
    if descending:
        return [
            F.col("click_timestamp").desc_nulls_first(),
            F.col("click_id").desc_nulls_last(),
            F.col("ingested_at").desc_nulls_last(),
        ]
    return [
        F.col("click_timestamp").asc_nulls_last(),
        F.col("click_id").asc_nulls_first(),
        F.col("ingested_at").asc_nulls_first(),
    ]


def head_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, no full sort)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, n: int, order: list[Column], reversed_order: list[Column]) -> DataFrame:
    """The last ``n`` rows in ``order``, presented in that order."""
    return df.orderBy(*reversed_order).limit(n).orderBy(*order)


def attribution_window_kpis(clicks: DataFrame, purchases: DataFrame, window_days: int = 7) -> DataFrame:
    """Channel KPIs crediting only purchases made within ``window_days`` after their click.

    A purchase is credited to a click row when their ids match and the
    purchase time lies in ``[click, click + window]``; the window is part of
    the join condition, so a click whose purchases all fall outside it still
    counts once, uncredited. Counts follow ``channel_kpis``.
    """
    window_micros = window_days * 86_400_000_000
    c = clicks.select(*CLICK_COLUMNS).alias("c")
    p = purchases.select("click_id", "purchase_id", "revenue", "purchase_timestamp").alias("p")
    lag = F.unix_micros(F.col("p.purchase_timestamp")) - F.unix_micros(F.col("c.click_timestamp"))
    condition = (F.col("c.click_id") == F.col("p.click_id")) & (lag >= 0) & (lag <= window_micros)
    joined = c.join(p, condition, "left")
    clicks_n = F.count(F.col("c.click_id"))
    purchases_n = F.count(F.col("p.purchase_id"))
    return joined.groupBy(F.col("c.channel").alias("channel")).agg(
        clicks_n.alias("total_clicks"),
        purchases_n.alias("total_purchases"),
        percent_half_up(purchases_n, clicks_n).alias("conversion_rate_percent"),
        F.sum(F.coalesce(F.col("p.revenue"), F.lit(0.0))).cast("double").alias("total_revenue"),
    )


def conversion_lag_by_channel(clicks: DataFrame, purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long purchases take after their click, per channel, in hours.

    Over attributed pairs with both times present: the number of pairs,
    approximate median, 90th and 99th percentile of the lag (rank error at most
    ``1 / accuracy``), and the share of pairs bought within one day and within
    seven days. Guides the choice of an attribution window.
    """
    pairs = attribute_purchases(clicks, purchases).where(
        F.col("purchase_timestamp").isNotNull() & F.col("click_timestamp").isNotNull()
    )
    hours = (F.unix_micros("purchase_timestamp") - F.unix_micros("click_timestamp")) / F.lit(3_600_000_000.0)
    lagged = pairs.select("channel", hours.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    total = F.count(F.lit(1))
    return lagged.groupBy("channel").agg(
        total.alias("purchases"),
        q[0].alias("p50_hours"),
        q[1].alias("p90_hours"),
        q[2].alias("p99_hours"),
        (F.count_if(F.col("lag_hours") <= 24) / total).alias("within_1_day"),
        (F.count_if(F.col("lag_hours") <= 24 * 7) / total).alias("within_7_days"),
    )
