"""The daily channel KPI report table and the jobs that maintain it.

The report is keyed by ``(channel, report_date)`` and stored as Parquet
partitioned by ``report_date``, so each job rewrites only the days it
recomputes (see ``sources.upsert``). A day's figures credit every purchase
of a click to the click's UTC date, whenever the purchase happened or
arrived, so a late purchase is handled by recomputing its click's day.

Jobs take explicit table locations. The ``(spark, data_dir)`` entry points
stage a report table from the data folder's ``kpi_report_prior`` snapshot in
a fresh folder under the session's checkpoint location, run the job there
and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.window import Window

from signalyard.functions.dates import parse_day, utc_date
from signalyard.operators import marketing as mk
from signalyard.operators.joins import join_null_safe
from signalyard.sources.tables import append_rows, create_table, read_input, read_table, table_exists
from signalyard.sources.upsert import upsert_partitions
from signalyard.sources.workspace import new_run_dir

REPORT_SCHEMA = StructType(
    [
        StructField("channel", StringType()),
        StructField("total_clicks", LongType()),
        StructField("total_purchases", LongType()),
        StructField("conversion_rate_percent", DoubleType()),
        StructField("total_revenue", DoubleType()),
        StructField("report_date", DateType()),
    ]
)
REPORT_KEYS = ["channel", "report_date"]

CLICK_TABLE_SCHEMA = StructType(
    [
        StructField("click_id", StringType()),
        StructField("campaign_id", StringType()),
        StructField("channel", StringType()),
        StructField("user_id", StringType()),
        StructField("click_timestamp", TimestampType()),
    ]
)
PURCHASE_TABLE_SCHEMA = StructType(
    [
        StructField("purchase_id", StringType()),
        StructField("click_id", StringType()),
        StructField("revenue", DoubleType()),
        StructField("purchase_timestamp", TimestampType()),
    ]
)

DEFAULT_EXECUTION_DATE = "2024-05-20"
BACKFILL_START, BACKFILL_END = "2024-01-01", "2024-06-30"
DRIFT_START, DRIFT_END = "2024-01-01", "2024-05-31"
LATE_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
REVENUE_TOLERANCE = 0.005


# Table maintenance --------------------------------------------------------------------


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return read_table(spark, report_path, REPORT_SCHEMA)


def seed_report_table(spark: SparkSession, snapshot: DataFrame, report_path: str) -> DataFrame:
    """Start a report table at ``report_path`` from an existing snapshot of it."""
    rows = snapshot.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])
    rows.repartition("report_date").write.mode("overwrite").partitionBy("report_date").parquet(report_path)
    return read_report(spark, report_path)


def upsert_report(spark: SparkSession, rows: DataFrame, report_path: str) -> list:
    """Upsert computed report rows; returns the report dates that were rewritten."""
    return upsert_partitions(spark, rows, report_path, REPORT_KEYS, "report_date", REPORT_SCHEMA)


def refresh_daily_report(
    spark: SparkSession,
    clicks: DataFrame,
    purchases: DataFrame,
    report_path: str,
    execution_date: str | dt.date,
) -> list:
    """Daily job: recompute one day's channel KPIs and upsert them on ``(channel, report_date)``.

    A malformed date is rejected before any work; a missing report table is
    created; source rows repeating a key are rejected; only the partition of
    ``execution_date`` is rewritten. Running it twice equals running it once.
    """
    day = parse_day(execution_date)
    return upsert_report(spark, mk.daily_channel_kpis(clicks, purchases, day), report_path)


def backfill_daily_report(
    spark: SparkSession,
    clicks: DataFrame,
    purchases: DataFrame,
    report_path: str,
    start: str | dt.date,
    end: str | dt.date,
) -> list:
    """Rebuild every day from ``start`` to ``end`` in one pass.

    Equal to running ``refresh_daily_report`` for each day of the range, in
    any order: one aggregation grouped by channel and UTC click day replaces
    one job per day, and only days with clicks are rewritten. Days outside
    the range are never read or written; a restart simply recomputes.
    """
    return upsert_report(spark, mk.kpis_for_days(clicks, purchases, start, end), report_path)


def late_purchase_dates(clicks: DataFrame, purchases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """UTC click days of clicks credited with a purchase that arrived at or after ``cutoff``."""
    late = purchases.where(F.col("ingested_at") >= F.lit(cutoff)).where(F.col("click_id").isNotNull())
    touched = clicks.where(F.col("click_timestamp").isNotNull()).join(
        late.select("click_id"), "click_id", "left_semi"
    )
    return touched.select(utc_date(F.col("click_timestamp")).alias("report_date")).distinct()


def restate_late_purchases(
    spark: SparkSession,
    clicks: DataFrame,
    purchases: DataFrame,
    report_path: str,
    cutoff: dt.datetime = LATE_CUTOFF,
    log_path: str | None = None,
) -> list:
    """Recompute exactly the click days touched by purchases that arrived after ``cutoff``.

    Every purchase counts in the recomputed days, whenever it arrived. The
    restated days are appended to a log table (``log_path``, default next to
    the report) with the cutoff and the time of the run.
    """
    dates = late_purchase_dates(clicks, purchases, cutoff)
    restated = upsert_report(spark, mk.kpis_for_dates(clicks, purchases, dates), report_path)
    if restated:
        log = spark.createDataFrame(
            [(d, cutoff) for d in restated], "report_date date, late_cutoff timestamp"
        ).withColumn("restated_at", F.current_timestamp())
        name = log_path or f"{report_path.rstrip('/')}_restatements"
        if not table_exists(spark, name):
            create_table(spark, name, log.schema)
        append_rows(spark, log, name)
    return restated


def report_drift(
    prior: DataFrame,
    fresh: DataFrame,
    revenue_tolerance: float = REVENUE_TOLERANCE,
) -> DataFrame:
    """Keys whose stored figures differ from a fresh computation.

    Where the stored report holds several rows for a key, the one with most
    clicks is compared. Status is ``missing_now`` (only stored),
    ``missing_before`` (only computed) or ``changed``.
    """
    best = Window.partitionBy(*REPORT_KEYS).orderBy(
        F.col("total_clicks").desc(), F.col("total_purchases").desc(), F.col("total_revenue").desc()
    )
    stored = (
        prior.withColumn("_pick", F.row_number().over(best))
        .where(F.col("_pick") == 1)
        .select(
            *REPORT_KEYS,
            F.col("total_clicks").alias("prior_total_clicks"),
            F.col("total_purchases").alias("prior_total_purchases"),
            F.col("total_revenue").alias("prior_total_revenue"),
            F.lit(True).alias("_in_prior"),
        )
    )
    computed = fresh.select(
        *REPORT_KEYS,
        F.col("total_clicks").alias("new_total_clicks"),
        F.col("total_purchases").alias("new_total_purchases"),
        F.col("total_revenue").alias("new_total_revenue"),
        F.lit(True).alias("_in_new"),
    )
    both = join_null_safe(stored, computed, REPORT_KEYS, "full")
    changed = (
        (F.col("prior_total_clicks") != F.col("new_total_clicks"))
        | (F.col("prior_total_purchases") != F.col("new_total_purchases"))
        | (F.abs(F.col("prior_total_revenue") - F.col("new_total_revenue")) > F.lit(revenue_tolerance))
    )
    status = (
        F.when(F.col("_in_new").isNull(), F.lit("missing_now"))
        .when(F.col("_in_prior").isNull(), F.lit("missing_before"))
        .when(changed, F.lit("changed"))
    )
    return both.select(
        *REPORT_KEYS,
        status.alias("status"),
        "prior_total_clicks",
        "new_total_clicks",
        "prior_total_purchases",
        "new_total_purchases",
        "prior_total_revenue",
        "new_total_revenue",
    ).where(F.col("status").isNotNull())


# Entry points over a data folder ----------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return read_input(spark, data_dir, "campaign_clicks"), read_input(spark, data_dir, "purchases")


def _staged_report(spark: SparkSession, data_dir: str, label: str) -> str:
    path = f"{new_run_dir(spark, label)}/daily_kpi_report"
    seed_report_table(spark, read_input(spark, data_dir, "kpi_report_prior"), path)
    return path


def refresh_daily_kpi_report(
    spark: SparkSession, data_dir: str, execution_date: str = DEFAULT_EXECUTION_DATE
) -> DataFrame:
    parse_day(execution_date)
    clicks, purchases = _inputs(spark, data_dir)
    path = _staged_report(spark, data_dir, "daily-report")
    refresh_daily_report(spark, clicks, purchases, path, execution_date)
    return read_report(spark, path)


def backfill_daily_kpi_report(
    spark: SparkSession, data_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    clicks, purchases = _inputs(spark, data_dir)
    path = _staged_report(spark, data_dir, "report-backfill")
    backfill_daily_report(spark, clicks, purchases, path, start, end)
    return read_report(spark, path)


def restate_late_purchases_report(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = LATE_CUTOFF
) -> DataFrame:
    clicks, purchases = _inputs(spark, data_dir)
    path = _staged_report(spark, data_dir, "report-restatement")
    restate_late_purchases(spark, clicks, purchases, path, cutoff)
    return read_report(spark, path)


def kpi_report_drift(
    spark: SparkSession, data_dir: str, start: str = DRIFT_START, end: str = DRIFT_END
) -> DataFrame:
    clicks, purchases = _inputs(spark, data_dir)
    lo, hi = parse_day(start), parse_day(end)
    prior = read_input(spark, data_dir, "kpi_report_prior").where(
        F.col("report_date").between(F.lit(lo), F.lit(hi))
    )
    return report_drift(prior, mk.kpis_for_days(clicks, purchases, lo, hi))


def load_campaign_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed click and purchase tables and append the raw rows by position.

    Returns the click table as stored.
    """
    run_dir = new_run_dir(spark, "campaign-tables")
    clicks_path, purchases_path = f"{run_dir}/campaign_clicks", f"{run_dir}/purchases"
    create_table(spark, clicks_path, CLICK_TABLE_SCHEMA)
    create_table(spark, purchases_path, PURCHASE_TABLE_SCHEMA)
    clicks, purchases = _inputs(spark, data_dir)
    append_rows(spark, clicks.select(*clicks.columns[: len(CLICK_TABLE_SCHEMA.fields)]), clicks_path)
    append_rows(spark, purchases.select(*purchases.columns[: len(PURCHASE_TABLE_SCHEMA.fields)]), purchases_path)
    return read_table(spark, clicks_path)


# Reference SQL: the report after each job, over the input tables ----------------------

_DAY_KPIS_SQL = """
SELECT c.channel,
       COUNT(c.click_id) AS total_clicks,
       COUNT(p.purchase_id) AS total_purchases,
       CAST(ROUND(CAST(CAST(COUNT(p.purchase_id) / NULLIF(COUNT(c.click_id), 0) * 100 AS VARCHAR)
                  AS DECIMAL(38,20)), 2) AS DOUBLE) AS conversion_rate_percent,
       CAST(SUM(COALESCE(p.revenue, 0)) AS DOUBLE) AS total_revenue,
       CAST(timezone('UTC', c.click_timestamp) AS DATE) AS report_date
FROM campaign_clicks c LEFT JOIN purchases p ON c.click_id = p.click_id
WHERE {where}
GROUP BY c.channel, CAST(timezone('UTC', c.click_timestamp) AS DATE)"""

_UPSERTED_SQL = """
WITH s AS ({source})
SELECT channel, total_clicks, total_purchases, conversion_rate_percent, total_revenue, report_date
FROM kpi_report_prior t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.channel IS NOT DISTINCT FROM t.channel
                                   AND s.report_date = t.report_date)
UNION ALL
SELECT channel, total_clicks, total_purchases, conversion_rate_percent, total_revenue, report_date FROM s
"""

REFRESH_DAILY_KPI_REPORT_SQL = _UPSERTED_SQL.format(
    source=_DAY_KPIS_SQL.format(
        where=f"CAST(timezone('UTC', c.click_timestamp) AS DATE) = DATE '{DEFAULT_EXECUTION_DATE}'"
    )
)

BACKFILL_DAILY_KPI_REPORT_SQL = _UPSERTED_SQL.format(
    source=_DAY_KPIS_SQL.format(
        where=f"CAST(timezone('UTC', c.click_timestamp) AS DATE) "
        f"BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'"
    )
)

RESTATE_LATE_PURCHASES_REPORT_SQL = _UPSERTED_SQL.format(
    source=_DAY_KPIS_SQL.format(
        where="c.click_timestamp IS NOT NULL AND CAST(timezone('UTC', c.click_timestamp) AS DATE) IN ("
        "SELECT CAST(timezone('UTC', c2.click_timestamp) AS DATE) FROM campaign_clicks c2 "
        "JOIN purchases p2 ON c2.click_id = p2.click_id "
        "WHERE p2.ingested_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND c2.click_timestamp IS NOT NULL)"
    )
)

KPI_REPORT_DRIFT_SQL = f"""
WITH n AS ({_DAY_KPIS_SQL.format(
    where=f"CAST(timezone('UTC', c.click_timestamp) AS DATE) BETWEEN DATE '{DRIFT_START}' AND DATE '{DRIFT_END}'")}),
p AS (SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY channel, report_date
                                     ORDER BY total_clicks DESC, total_purchases DESC, total_revenue DESC) AS k
        FROM kpi_report_prior WHERE report_date BETWEEN DATE '{DRIFT_START}' AND DATE '{DRIFT_END}')
      WHERE k = 1),
j AS (SELECT COALESCE(p.channel, n.channel) AS channel, COALESCE(p.report_date, n.report_date) AS report_date,
             CASE WHEN n.report_date IS NULL THEN 'missing_now'
                  WHEN p.report_date IS NULL THEN 'missing_before'
                  WHEN p.total_clicks <> n.total_clicks OR p.total_purchases <> n.total_purchases
                       OR abs(p.total_revenue - n.total_revenue) > {REVENUE_TOLERANCE} THEN 'changed' END AS status,
             p.total_clicks AS prior_total_clicks, n.total_clicks AS new_total_clicks,
             p.total_purchases AS prior_total_purchases, n.total_purchases AS new_total_purchases,
             p.total_revenue AS prior_total_revenue, n.total_revenue AS new_total_revenue
      FROM p FULL OUTER JOIN n ON p.channel IS NOT DISTINCT FROM n.channel AND p.report_date = n.report_date)
SELECT * FROM j WHERE status IS NOT NULL
"""

LOAD_CAMPAIGN_TABLES_SQL = "SELECT click_id, campaign_id, channel, user_id, click_timestamp FROM campaign_clicks"
