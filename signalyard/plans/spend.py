"""Jobs over advertising spend: the current spend table and the campaign return report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from signalyard.functions.dates import in_utc_days, utc_date
from signalyard.operators import spend as sp
from signalyard.sources.tables import overwrite_with_schema_merge, read_input, read_table
from signalyard.sources.upsert import create_if_missing, upsert_latest
from signalyard.sources.workspace import new_run_database, new_run_dir

SPEND_SCHEMA = StructType(
    [
        StructField("ad_set_id", LongType()),
        StructField("campaign_id", StringType()),
        StructField("spend_date", DateType()),
        StructField("spend", DoubleType()),
        StructField("reported_at", TimestampType()),
    ]
)
MONTH = "spend_month"
STORED_SCHEMA = StructType([*SPEND_SCHEMA.fields, StructField(MONTH, DateType())])


def merge_spend_reports(spark: SparkSession, reports: DataFrame, table: str) -> list:
    """Daily job: merge a batch of spend reports into the table of current spend.

    ``table`` is a catalog name (or a path) and is created when missing. A
    report with a new ad set and day is added, a later one replaces the stored
    row whole, an earlier one changes nothing, and no row is ever removed.
    Batches may therefore come in any order, be split in any way and be
    repeated. The table is partitioned by month of spend, so a batch rewrites
    the few months that its reports are about; returns those months.
    """
    dated = reports.withColumn(MONTH, F.trunc("spend_date", "month"))
    return upsert_latest(spark, dated, table, [*sp.SPEND_KEYS, MONTH], sp.REPORT_ORDER, MONTH, STORED_SCHEMA)


def catch_up_spend(spark: SparkSession, reports: DataFrame, table: str, days_per_run: int = 31) -> DataFrame:
    """Merge all reports by date of arrival, oldest first, and return the table.

    Each run takes the arrival dates of ``days_per_run`` days together, which
    gives the same table as one run a day and rewrites each month less often.
    """
    create_if_missing(spark, table, STORED_SCHEMA, MONTH)
    first, last = reports.agg(*[f(utc_date(F.col("reported_at"))) for f in (F.min, F.max)]).first()
    while first is not None and first <= last:
        until = first + dt.timedelta(days=days_per_run - 1)
        merge_spend_reports(spark, reports.where(in_utc_days(F.col("reported_at"), first, until)), table)
        first = until + dt.timedelta(days=1)
    return read_table(spark, table).select(*SPEND_SCHEMA.fieldNames())


def load_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current spend per ad set and day, merged into a catalog table from all reports received."""
    table = f"{new_run_database(spark, 'campaign-spend')}.current_spend"
    return catch_up_spend(spark, read_input(spark, data_dir, "campaign_spend"), table)


LOAD_CAMPAIGN_SPEND_SQL = """
SELECT ad_set_id, campaign_id, spend_date, spend, reported_at FROM campaign_spend
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY ad_set_id, spend_date
  ORDER BY reported_at DESC, spend DESC NULLS LAST, campaign_id DESC NULLS LAST) = 1
"""


def campaign_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per click, cost per purchase and return on spend of every campaign, stored as a table."""
    spend, clicks, purchases = (read_input(spark, data_dir, t) for t in ("campaign_spend", "campaign_clicks", "purchases"))
    report = sp.campaign_returns(sp.current_spend(spend), clicks, purchases)
    return overwrite_with_schema_merge(spark, report, f"{new_run_dir(spark, 'campaign-returns')}/report")


CAMPAIGN_RETURN_REPORT_SQL = f"""
WITH p AS ({LOAD_CAMPAIGN_SPEND_SQL}),
rows_of_both AS (
  SELECT campaign_id, spend_date AS day, spend, 0 AS clicks, 0 AS purchases, 0 AS revenue FROM p
  UNION ALL
  SELECT c.campaign_id, CAST(timezone('UTC', c.click_timestamp) AS DATE), 0, 1,
         CASE WHEN b.purchase_id IS NULL THEN 0 ELSE 1 END, b.revenue
  FROM campaign_clicks c LEFT JOIN purchases b ON c.click_id = b.click_id),
totals AS (
  SELECT campaign_id, day, COALESCE(SUM(spend), 0) AS spend, CAST(SUM(clicks) AS BIGINT) AS total_clicks,
         CAST(SUM(purchases) AS BIGINT) AS total_purchases, COALESCE(SUM(revenue), 0) AS total_revenue
  FROM rows_of_both GROUP BY campaign_id, day)
SELECT *, spend / NULLIF(total_clicks, 0) AS cost_per_click, spend / NULLIF(total_purchases, 0) AS cost_per_purchase,
       total_revenue / NULLIF(spend, 0) AS return_on_spend
FROM totals
"""
