"""Name-trend reports over a data folder holding the ``name_counts_raw`` table.

Every report starts from the cleaned (silver) rows: exact repeats reduced to
one, rows with a positive count and a year from 1900 kept. The ``*_SQL``
constants restate each report in plain SQL for independent checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import names as nm
from signalyard.operators import quality as qa
from signalyard.sources.tables import read_input

SOURCE = "name_counts_raw"

# Cleaned rows and their yearly top-ten rows, shared by the SQL below.
_SILVER_SQL = """
s AS (SELECT DISTINCT * FROM name_counts_raw
      WHERE count IS NOT NULL AND count > 0 AND year IS NOT NULL AND year >= 1900)"""
_TOP_SQL = """
t AS (SELECT * FROM (SELECT year, sex, first_name, count, county,
                            CAST(RANK() OVER (PARTITION BY year, sex ORDER BY count DESC) AS INTEGER) AS rank
                     FROM s) WHERE rank <= 10)"""


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw name counts with cleaned column names."""
    return qa.sanitize_columns(read_input(spark, data_dir, SOURCE))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.clean_names(bronze(spark, data_dir))


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.top_names_by_year(silver(spark, data_dir))


def name_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.null_counts(bronze(spark, data_dir))


NAME_NULL_PROFILE_SQL = """
SELECT CAST(SUM(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS year,
       CAST(SUM(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS first_name,
       CAST(SUM(CASE WHEN county IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS county,
       CAST(SUM(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS sex,
       CAST(SUM(CASE WHEN count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS count
FROM name_counts_raw
"""


def name_data_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = bronze(spark, data_dir)
    return qa.data_loss_report(raw, qa.clean_names(raw))


NAME_DATA_LOSS_REPORT_SQL = f"""
WITH {_SILVER_SQL},
c AS (SELECT (SELECT COUNT(*) FROM name_counts_raw) AS i, (SELECT COUNT(*) FROM s) AS f)
SELECT i AS initial_count, f AS final_count, i - f AS records_removed,
       CASE WHEN i = 0 THEN NULL ELSE (i - f) / i * 100 END AS data_loss_percentage,
       CASE WHEN i = 0 THEN NULL ELSE (i - f) / i * 100 > 10 END AS excessive_loss
FROM c
"""


def rejected_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.rejected_rows(bronze(spark, data_dir))


REJECTED_NAME_ROWS_SQL = """
WITH g AS (SELECT year, first_name, county, sex, count, COUNT(*) AS copies
           FROM name_counts_raw GROUP BY ALL)
SELECT year, first_name, county, sex, count, 'duplicate' AS reason
FROM g, range(1, copies)
UNION ALL
SELECT year, first_name, county, sex, count,
       CASE WHEN count IS NULL THEN 'null_count'
            WHEN count <= 0 THEN 'non_positive_count'
            WHEN year IS NULL THEN 'null_year'
            ELSE 'year_before_1900' END AS reason
FROM g WHERE count IS NULL OR count <= 0 OR year IS NULL OR year < 1900
"""


def top_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(spark, data_dir)


TOP_NAMES_BY_YEAR_SQL = f"WITH {_SILVER_SQL}, {_TOP_SQL} SELECT * FROM t"


def top_names_by_county_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.top_names_by_county_year(silver(spark, data_dir))


TOP_NAMES_BY_COUNTY_YEAR_SQL = f"""
WITH {_SILVER_SQL}
SELECT * FROM (
  SELECT year, county, sex, first_name, count,
         CAST(RANK() OVER (PARTITION BY year, county, sex ORDER BY count DESC) AS INTEGER) AS county_rank
  FROM s) WHERE county_rank <= 10
"""


def yearly_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.yearly_name_stats(silver(spark, data_dir))


YEARLY_NAME_STATS_SQL = f"""
WITH {_SILVER_SQL}
SELECT year, sex, CAST(SUM(count) AS BIGINT) AS total_births,
       COUNT(DISTINCT first_name) AS unique_names, AVG(count) AS avg_name_count
FROM s GROUP BY year, sex
"""


def recent_yearly_stats(spark: SparkSession, data_dir: str, min_year: int = nm.RECENT_STATS_FROM) -> DataFrame:
    return nm.since_year(nm.yearly_name_stats(silver(spark, data_dir)), min_year)


RECENT_YEARLY_STATS_SQL = f"""
WITH {_SILVER_SQL}
SELECT year, sex, CAST(SUM(count) AS BIGINT) AS total_births,
       COUNT(DISTINCT first_name) AS unique_names, AVG(count) AS avg_name_count
FROM s WHERE year >= {nm.RECENT_STATS_FROM} GROUP BY year, sex
"""


def all_time_popular_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.all_time_popular(silver(spark, data_dir))


ALL_TIME_POPULAR_NAMES_SQL = f"""
WITH {_SILVER_SQL}
SELECT first_name, sex, CAST(SUM(count) AS BIGINT) AS total_count_all_time
FROM s GROUP BY first_name, sex
ORDER BY total_count_all_time DESC, first_name ASC NULLS FIRST, sex ASC NULLS FIRST
LIMIT 20
"""


def latest_year_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.latest_year_top_names(_top(spark, data_dir))


LATEST_YEAR_TOP_NAMES_SQL = f"""
WITH {_SILVER_SQL}, {_TOP_SQL}
SELECT * FROM t WHERE year = (SELECT MAX(year) FROM s)
ORDER BY sex ASC NULLS FIRST, rank ASC NULLS FIRST, first_name ASC NULLS FIRST, county ASC NULLS FIRST
LIMIT 10
"""


def long_term_name_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.long_term_trends(_top(spark, data_dir))


_TRENDS_SQL = """
tr AS (SELECT first_name, sex, COUNT(year) AS years_in_top_10, MIN(year) AS first_top_year,
              MAX(year) AS last_top_year, AVG(rank) AS average_rank
       FROM t GROUP BY first_name, sex HAVING COUNT(year) >= 5)"""

LONG_TERM_NAME_TRENDS_SQL = f"WITH {_SILVER_SQL}, {_TOP_SQL}, {_TRENDS_SQL} SELECT * FROM tr"


def regional_name_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.regional_trends(_top(spark, data_dir))


REGIONAL_NAME_TRENDS_SQL = f"""
WITH {_SILVER_SQL}, {_TOP_SQL}
SELECT county, first_name, sex, COUNT(year) AS years_popular
FROM t GROUP BY county, first_name, sex HAVING COUNT(year) >= 3
"""


def yearly_birth_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.yearly_totals(nm.yearly_name_stats(silver(spark, data_dir)))


YEARLY_BIRTH_TOTALS_SQL = f"""
WITH {_SILVER_SQL} SELECT year, CAST(SUM(count) AS BIGINT) AS total_births FROM s GROUP BY year
"""


def yearly_birth_totals_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.yearly_totals_by_sex(nm.yearly_name_stats(silver(spark, data_dir)))


YEARLY_BIRTH_TOTALS_BY_SEX_SQL = f"""
WITH {_SILVER_SQL} SELECT year, sex, CAST(SUM(count) AS BIGINT) AS total_births FROM s GROUP BY year, sex
"""


def recent_top_names(spark: SparkSession, data_dir: str, min_year: int = nm.RECENT_RANKS_FROM) -> DataFrame:
    return nm.recent_top_names(_top(spark, data_dir), min_year)


RECENT_TOP_NAMES_SQL = f"""
WITH {_SILVER_SQL}, {_TOP_SQL}
SELECT year, sex, first_name, rank FROM t WHERE year >= {nm.RECENT_RANKS_FROM}
"""


def name_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = silver(spark, data_dir)
    stats = nm.yearly_name_stats(clean)
    trends = nm.long_term_trends(nm.top_names_by_year(clean))
    return nm.report_summary(stats, nm.all_time_popular(clean), trends)


NAME_REPORT_SUMMARY_SQL = f"""
WITH {_SILVER_SQL}, {_TOP_SQL}, {_TRENDS_SQL},
st AS (SELECT year, sex, SUM(count) AS total_births FROM s GROUP BY year, sex),
longest AS (SELECT first_name, years_in_top_10 FROM tr
            ORDER BY years_in_top_10 DESC, average_rank ASC, first_name ASC NULLS FIRST, sex ASC NULLS FIRST
            LIMIT 1)
SELECT MIN(year) AS first_year, MAX(year) AS last_year, COUNT(DISTINCT year) AS total_years,
       (SELECT COUNT(*) FROM (SELECT 1 FROM s GROUP BY first_name, sex LIMIT 20)) AS total_names,
       AVG(total_births) AS avg_yearly_births,
       (SELECT first_name FROM longest) AS longest_running_name,
       (SELECT years_in_top_10 FROM longest) AS longest_running_years
FROM st
"""


def name_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.name_rank_changes(silver(spark, data_dir))


NAME_RANK_CHANGES_SQL = f"""
WITH {_SILVER_SQL},
n AS (SELECT year, sex, first_name, CAST(SUM(count) AS BIGINT) AS total_count FROM s GROUP BY ALL),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY year, sex ORDER BY total_count DESC) AS INTEGER) AS yearly_rank
      FROM n)
SELECT c.year, c.sex, c.first_name, c.total_count, c.yearly_rank, p.yearly_rank AS previous_rank,
       p.yearly_rank - c.yearly_rank AS rank_change
FROM r c LEFT JOIN r p
  ON p.year = c.year - 1 AND p.sex IS NOT DISTINCT FROM c.sex
 AND p.first_name IS NOT DISTINCT FROM c.first_name
WHERE c.yearly_rank <= 100
"""


def name_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.name_share_by_year(silver(spark, data_dir))


NAME_SHARE_BY_YEAR_SQL = f"""
WITH {_SILVER_SQL},
n AS (SELECT year, sex, first_name, CAST(SUM(count) AS BIGINT) AS total_count FROM s GROUP BY ALL)
SELECT year, sex, first_name, total_count,
       total_count / SUM(total_count) OVER (PARTITION BY year, sex) AS share
FROM n
"""


def name_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.name_trend_slope(silver(spark, data_dir))


NAME_TREND_SLOPE_SQL = f"""
WITH {_SILVER_SQL},
n AS (SELECT first_name, sex, year, CAST(SUM(count) AS DOUBLE) AS y FROM s GROUP BY ALL)
SELECT first_name, sex, COUNT(*) AS years_present, MIN(year) AS first_year, MAX(year) AS last_year,
       REGR_SLOPE(y, year) AS slope, AVG(y) AS mean_births
FROM n GROUP BY first_name, sex HAVING COUNT(*) >= 5
"""


def approx_top_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.approx_top_names_by_year(silver(spark, data_dir))


# The top names are computed from exact totals, ties broken by name, so SQL can state them.
APPROX_TOP_NAMES_BY_YEAR_SQL = f"""
WITH {_SILVER_SQL},
n AS (SELECT year, sex, first_name, SUM(count) AS total FROM s GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, sex ORDER BY total DESC, first_name ASC NULLS FIRST) AS k
      FROM n)
SELECT year, sex, CAST(k AS INTEGER) AS approx_rank, first_name, CAST(total AS DOUBLE) AS estimated_births
FROM r WHERE k <= 10
"""


def approx_unique_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.approx_unique_names_by_year(silver(spark, data_dir))
