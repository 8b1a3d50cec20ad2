"""Streaming per-arm experiment summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from signalyard.functions.numeric import ratio_half_even
from signalyard.sources.tables import read_table
from signalyard.sources.upsert import upsert_partitions
from signalyard.streaming.common import file_stream, run_available

OUTCOME_SCHEMA = StructType(
    [
        StructField("experiment_id", StringType()),
        StructField("unit_id", LongType()),
        StructField("arm", StringType()),
        StructField("segment", StringType()),
        StructField("converted", IntegerType()),
        StructField("assigned_at", TimestampType()),
    ]
)
SUMMARY_SCHEMA = StructType(
    [
        StructField("experiment_id", StringType()),
        StructField("arm", StringType()),
        StructField("total_users", LongType()),
        StructField("conversions", LongType()),
        StructField("conversion_rate", DoubleType()),
    ]
)


def arm_summary_stream(
    spark: SparkSession,
    landing_dir: str,
    summary_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-arm users and conversions current as assignment rows arrive; returns the summary.

    A streaming aggregation keeps the running counts per (experiment, arm)
    in Spark's state store, a handful of keys whatever the volume. Each
    micro-batch replaces the changed arms' rows in the summary table, so a
    re-run after a failure gives the same table.
    """
    counts = (
        file_stream(spark, landing_dir, OUTCOME_SCHEMA, max_files_per_trigger=max_files_per_trigger)
        .groupBy("experiment_id", "arm")
        .agg(
            F.count("converted").alias("total_users"),
            F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("conversions"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(
            "conversion_rate", ratio_half_even(F.col("conversions"), F.col("total_users"), 4)
        )
        upsert_partitions(
            batch.sparkSession, rows, summary_path, ["experiment_id", "arm"], "experiment_id", SUMMARY_SCHEMA
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    run_available(writer)
    return read_table(spark, summary_path, SUMMARY_SCHEMA)
