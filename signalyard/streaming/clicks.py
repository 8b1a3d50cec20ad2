"""Streaming jobs over the click feed: landing, deduplication, hourly counts.

The feed is a folder where files of click rows arrive in ``ingested_at``
order. Each job keeps its progress in a checkpoint folder and can be
stopped and restarted at any point without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from signalyard.functions.dates import utc_date, utc_hour_start
from signalyard.operators.joins import join_null_safe
from signalyard.sources.upsert import upsert_partitions
from signalyard.sources.workspace import staged
from signalyard.streaming.common import BATCH_COLUMN, file_stream, land_batch, read_landed, run_available, with_batch_column

CLICK_SCHEMA = StructType(
    [
        StructField("click_id", StringType()),
        StructField("campaign_id", StringType()),
        StructField("channel", StringType()),
        StructField("user_id", StringType()),
        StructField("click_timestamp", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)
CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("channel", StringType()),
        StructField("clicks", LongType()),
        StructField("window_date", StringType()),
    ]
)

KEPT_SCHEMA = StructType([*CLICK_SCHEMA.fields, StructField("arrival_date", StringType())])
# A click id and the batch whose row for it gave way to an earlier arrival.
REPLACED_SCHEMA = StructType([StructField("click_id", StringType()), StructField("kept_in", LongType())])


def click_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, landing_dir, CLICK_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def ingest_clicks(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every arriving click row once in a bronze Parquet table; returns the bronze table.

    Spark's file sink commits each micro-batch in its metadata log together
    with the source offsets, so a restart neither loses nor repeats a
    delivery; exact repeats in the feed are separate deliveries and stay.
    """
    writer = (
        click_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.schema(CLICK_SCHEMA).parquet(bronze_path)


def earliest_per_click(batch: DataFrame) -> DataFrame:
    """The earliest-arriving row of each click id in a batch of rows.

    Rows arriving at the same instant are normally identical; if they are
    not, the smallest by campaign, channel, visitor and event time is kept,
    so the choice never depends on partitioning.
    """
    tie_break = [F.col(c).asc_nulls_first() for c in ("campaign_id", "channel", "user_id", "click_timestamp")]
    first = Window.partitionBy("click_id").orderBy(F.col("ingested_at").asc(), *tie_break)
    return batch.withColumn("_arrival", F.row_number().over(first)).where(F.col("_arrival") == 1).drop("_arrival")


def _rows_before(spark: SparkSession, path: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """Rows that batches before ``batch_id`` landed at ``path``, or all rows."""
    landed = read_landed(spark, path, schema, batch_id)
    return spark.createDataFrame([], with_batch_column(schema)) if landed is None else landed


def first_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated clicks that ``dedup_clicks`` keeps in ``folder``, one row per click id."""
    kept = _rows_before(spark, f"{folder}/kept", KEPT_SCHEMA)
    replaced = _rows_before(spark, f"{folder}/replaced", REPLACED_SCHEMA).select("click_id", F.col("kept_in").alias(BATCH_COLUMN))
    return join_null_safe(kept, replaced, ["click_id", BATCH_COLUMN], "left_anti").select(*CLICK_COLUMNS)


def dedup_clicks(
    spark: SparkSession, landing_dir: str, output_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the first arrival of each click id and drop every later delivery, however late it comes.

    Nothing is held in memory between batches: the kept rows, stored by
    arrival day and batch, are the record of what was seen. A batch is reduced
    to its earliest row per click id and looked up in the ids and arrival times
    stored so far. While its ids are few, Spark sends them to the stored ones,
    so the record is read but not shuffled; it is never rewritten.

    Should a file arrive late with an earlier delivery than the one kept, that
    delivery is kept as well and the other is noted as replaced. Running a batch
    again changes nothing. Returns the deduplicated table (``first_arrivals``).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with staged(earliest_per_click(batch.select(*CLICK_COLUMNS)), "dedup") as candidates:
            stored = _rows_before(session, f"{output_path}/kept", KEPT_SCHEMA, batch_id).select("click_id", "ingested_at", BATCH_COLUMN)
            known = (
                join_null_safe(stored, candidates.select("click_id"), ["click_id"], "left_semi")
                .groupBy("click_id")
                .agg(F.min(F.struct("ingested_at", BATCH_COLUMN)).alias("first"))
            )
            earlier = F.col("first").isNull() | (F.col("ingested_at") < F.col("first.ingested_at"))
            with staged(join_null_safe(candidates, known, ["click_id"], "left").where(earlier), "dedup") as new:
                arrival_date = utc_date(F.col("ingested_at")).cast("string").alias("arrival_date")
                land_batch(new.select(*CLICK_COLUMNS, arrival_date), f"{output_path}/kept", batch_id, ("arrival_date",))
                replaced = new.where(F.col("first").isNotNull()).select("click_id", F.col(f"first.{BATCH_COLUMN}").alias("kept_in"))
                land_batch(replaced, f"{output_path}/replaced", batch_id)

    writer = (
        click_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return first_arrivals(spark, output_path)


def hourly_channel_clicks(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clicks per channel and UTC hour of event time, updated as late rows arrive.

    A streaming aggregation keeps the running count of every (hour,
    channel) pair in Spark's state store; its state grows with the number
    of hours and channel spellings, not with the number of clicks, so no
    watermark is needed and no late row is ever dropped. Each micro-batch
    emits the changed counts, which replace their rows in the output table
    (partitioned by day), so re-running a batch gives the same table.
    """
    counts = (
        click_stream(spark, landing_dir, max_files_per_trigger)
        .where(F.col("click_timestamp").isNotNull())
        .groupBy(utc_hour_start(F.col("click_timestamp")).alias("window_start"), "channel")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_date", utc_date(F.col("window_start")).cast("string"))
        upsert_partitions(
            batch.sparkSession,
            rows,
            output_path,
            ["window_start", "channel", "window_date"],
            "window_date",
            HOURLY_SCHEMA,
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.schema(HOURLY_SCHEMA).parquet(output_path).select("window_start", "channel", "clicks")
