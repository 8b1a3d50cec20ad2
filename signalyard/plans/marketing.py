"""Marketing reports over a data folder holding ``campaign_clicks``, ``purchases``
and ``campaigns`` Parquet tables.

Each report takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import marketing as mk
from signalyard.sources.tables import read_input
from signalyard.sources.workspace import new_run_dir

DEFAULT_DAY = "2024-03-15"
HEAD_ROWS = 10
TAIL_ROWS = 15


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "campaign_clicks")


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "purchases")


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.attribute_purchases(_clicks(spark, data_dir), _purchases(spark, data_dir))


ATTRIBUTE_PURCHASES_SQL = """
SELECT c.click_id, c.campaign_id, c.channel, c.user_id, c.click_timestamp,
       p.purchase_id, p.revenue, p.purchase_timestamp
FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
"""


def channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.channel_kpis(_clicks(spark, data_dir), _purchases(spark, data_dir))


# Spark rounds the double's shortest decimal form half-up; casting through
# text to an exact decimal makes DuckDB round the same digits.
_RATE = (
    "CAST(ROUND(CAST(CAST(COUNT(p.purchase_id) / NULLIF(COUNT(c.click_id), 0) * 100 AS VARCHAR)"
    " AS DECIMAL(38,20)), 2) AS DOUBLE)"
)

CHANNEL_KPIS_SQL = f"""
SELECT c.channel,
       COUNT(c.click_id) AS total_clicks,
       COUNT(p.purchase_id) AS total_purchases,
       {_RATE} AS conversion_rate_percent,
       CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue
FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
GROUP BY c.channel
"""


def channel_kpis_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.channel_kpis_by_campaign(_clicks(spark, data_dir), _purchases(spark, data_dir))


CHANNEL_KPIS_BY_CAMPAIGN_SQL = f"""
SELECT c.campaign_id, c.channel,
       COUNT(c.click_id) AS total_clicks,
       COUNT(p.purchase_id) AS total_purchases,
       {_RATE} AS conversion_rate_percent,
       CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue
FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
GROUP BY c.campaign_id, c.channel
"""


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = read_input(spark, data_dir, "campaigns")
    return mk.campaign_kpis(campaigns, _clicks(spark, data_dir), _purchases(spark, data_dir))


CAMPAIGN_KPIS_SQL = f"""
WITH k AS (
  SELECT c.campaign_id,
         COUNT(c.click_id) AS total_clicks,
         COUNT(p.purchase_id) AS total_purchases,
         {_RATE} AS conversion_rate_percent,
         CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue
  FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
  WHERE c.campaign_id IS NOT NULL
  GROUP BY c.campaign_id
)
SELECT g.campaign_id, g.campaign_name,
       COALESCE(k.total_clicks, 0) AS total_clicks,
       COALESCE(k.total_purchases, 0) AS total_purchases,
       k.conversion_rate_percent,
       COALESCE(k.total_revenue, 0.0) AS total_revenue
FROM campaigns g LEFT JOIN k ON g.campaign_id = k.campaign_id
"""


def clicks_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.clicks_by_channel(_clicks(spark, data_dir))


CLICKS_BY_CHANNEL_SQL = """
SELECT channel, COUNT(click_id) AS total_clicks FROM campaign_clicks GROUP BY channel
"""


def unique_users_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.unique_users_by_campaign(_clicks(spark, data_dir))


UNIQUE_USERS_BY_CAMPAIGN_SQL = """
SELECT campaign_id, COUNT(DISTINCT user_id) AS unique_users FROM campaign_clicks GROUP BY campaign_id
"""


def approx_unique_users_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.approx_unique_users_by_campaign(_clicks(spark, data_dir))


def clicks_on_date(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return mk.clicks_on_date(_clicks(spark, data_dir), day)


CLICKS_ON_DATE_SQL = f"""
SELECT * FROM campaign_clicks
WHERE CAST(timezone('UTC', click_timestamp) AS DATE) = DATE '{DEFAULT_DAY}'
"""


def daily_channel_kpis(spark: SparkSession, data_dir: str, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    return mk.daily_channel_kpis(_clicks(spark, data_dir), _purchases(spark, data_dir), day)


DAILY_CHANNEL_KPIS_SQL = f"""
SELECT c.channel,
       COUNT(c.click_id) AS total_clicks,
       COUNT(p.purchase_id) AS total_purchases,
       {_RATE} AS conversion_rate_percent,
       CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue,
       DATE '{DEFAULT_DAY}' AS report_date
FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
WHERE CAST(timezone('UTC', c.click_timestamp) AS DATE) = DATE '{DEFAULT_DAY}'
GROUP BY c.channel
"""


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.orphan_purchases(_clicks(spark, data_dir), _purchases(spark, data_dir))


def quarantine_orphans(spark: SparkSession, clicks: DataFrame, purchases: DataFrame, path: str) -> DataFrame:
    """Store the purchases that attribution drops in a table of their own and return it as stored."""
    mk.orphan_purchases(clicks, purchases).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orphan_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'orphan-purchases')}/quarantine"
    return quarantine_orphans(spark, _clicks(spark, data_dir), _purchases(spark, data_dir), path)


ORPHAN_PURCHASES_SQL = """
SELECT p.*, CASE WHEN p.click_id IS NULL THEN 'no_click_id' ELSE 'unknown_click' END AS reason
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM campaign_clicks c WHERE c.click_id = p.click_id)
"""


def click_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.null_counts(_clicks(spark, data_dir))


CLICK_NULL_PROFILE_SQL = """
SELECT CAST(SUM(CASE WHEN click_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS click_id,
       CAST(SUM(CASE WHEN campaign_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS campaign_id,
       CAST(SUM(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS channel,
       CAST(SUM(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS user_id,
       CAST(SUM(CASE WHEN click_timestamp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS click_timestamp,
       CAST(SUM(CASE WHEN ingested_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ingested_at
FROM campaign_clicks
"""


def click_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.click_quality_report(_clicks(spark, data_dir))


CLICK_QUALITY_REPORT_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(DISTINCT click_id) AS distinct_click_ids,
       COUNT(*) - COUNT(DISTINCT click_id) AS repeated_rows,
       COUNT(*) FILTER (WHERE click_timestamp IS NULL) AS null_timestamps,
       COUNT(*) FILTER (WHERE ingested_at > click_timestamp + INTERVAL 1 HOUR) AS late_rows,
       COUNT(*) FILTER (WHERE channel IS NULL OR channel NOT IN
             ('Google', 'Facebook', 'Email', 'Instagram', 'TikTok', 'Affiliate')) AS unknown_channel_rows,
       (SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM campaign_clicks
                            WHERE user_id IS NOT NULL GROUP BY user_id)) / COUNT(*) AS hot_user_share
FROM campaign_clicks
"""


def revenue_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.revenue_quantiles_by_channel(_clicks(spark, data_dir), _purchases(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    return mk.head_rows(_clicks(spark, data_dir), n, mk.event_order())


HEAD_ROWS_SQL = f"""
SELECT * FROM campaign_clicks
ORDER BY click_timestamp ASC NULLS LAST, click_id ASC NULLS FIRST, ingested_at ASC NULLS FIRST
LIMIT {HEAD_ROWS}
"""


def tail_rows(spark: SparkSession, data_dir: str, n: int = TAIL_ROWS) -> DataFrame:
    return mk.tail_rows(_clicks(spark, data_dir), n, mk.event_order(), mk.event_order(descending=True))


TAIL_ROWS_SQL = f"""
SELECT * FROM (
  SELECT * FROM campaign_clicks
  ORDER BY click_timestamp DESC NULLS FIRST, click_id DESC NULLS LAST, ingested_at DESC NULLS LAST
  LIMIT {TAIL_ROWS})
ORDER BY click_timestamp ASC NULLS LAST, click_id ASC NULLS FIRST, ingested_at ASC NULLS FIRST
"""


ATTRIBUTION_WINDOW_DAYS = 7


def attribution_window_kpis(spark: SparkSession, data_dir: str, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    return mk.attribution_window_kpis(_clicks(spark, data_dir), _purchases(spark, data_dir), window_days)


ATTRIBUTION_WINDOW_KPIS_SQL = f"""
SELECT c.channel,
       COUNT(c.click_id) AS total_clicks,
       COUNT(p.purchase_id) AS total_purchases,
       {_RATE} AS conversion_rate_percent,
       CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue
FROM campaign_clicks c LEFT JOIN purchases p
  ON c.click_id = p.click_id
 AND p.purchase_timestamp >= c.click_timestamp
 AND p.purchase_timestamp <= c.click_timestamp + INTERVAL {ATTRIBUTION_WINDOW_DAYS} DAY
GROUP BY c.channel
"""


def conversion_lag_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.conversion_lag_by_channel(_clicks(spark, data_dir), _purchases(spark, data_dir))
