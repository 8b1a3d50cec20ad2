"""Streaming jobs over arriving name-count files: bronze landing and yearly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from signalyard.operators import names as nm
from signalyard.operators import quality as qa
from signalyard.operators.joins import join_null_safe
from signalyard.sources.tables import read_table
from signalyard.sources.upsert import upsert_partitions
from signalyard.sources.upsert import read_partitions
from signalyard.streaming.common import BATCH_COLUMN, file_stream, land_batch, run_available, with_batch_column

NAME_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("first_name", StringType()),
        StructField("county", StringType()),
        StructField("sex", StringType()),
        StructField("count", IntegerType()),
    ]
)
NAME_COLUMNS = NAME_SCHEMA.fieldNames()
STATS_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("sex", StringType()),
        StructField("total_births", LongType()),
        StructField("unique_names", LongType()),
        StructField("avg_name_count", DoubleType()),
    ]
)


def name_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType = NAME_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of name-count files arriving in ``landing_dir``, with a fixed schema.

    CSV files are read with their header row.
    """
    options = {"header": "true"} if fmt == "csv" else None
    return file_stream(spark, landing_dir, schema, fmt, max_files_per_trigger, options)


def ingest_names(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    schema: StructType = NAME_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the rows of each newly arrived file to bronze, once per file; returns bronze.

    The file source records processed files in the checkpoint, so a file is
    never read twice, across restarts too; files added later are picked up
    by the next run.
    """
    stream = qa.sanitize_columns(name_file_stream(spark, landing_dir, schema, fmt, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return spark.read.parquet(bronze_path)


def yearly_stats(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    stats_path: str,
    checkpoint: str,
    schema: StructType = NAME_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    min_year: int = qa.MIN_YEAR,
) -> DataFrame:
    """Keep the yearly name statistics current as name-count rows arrive; returns the statistics.

    Each micro-batch keeps its valid rows that equal no earlier row (the
    silver rows landed so far, read only for the years in the batch), lands
    them as silver, then recomputes the statistics of the affected years
    from silver and replaces those years in the statistics table. The
    silver table is the deduplication state: it is partitioned by year, so
    a batch never scans years it does not touch.
    """
    landed_schema = StructType(list(NAME_SCHEMA.fields))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = qa.filter_valid(qa.sanitize_columns(batch).select(*NAME_COLUMNS), min_year).dropDuplicates()
        rows = valid = valid.persist()
        try:
            years = sorted(r[0] for r in rows.select("year").distinct().collect())
            if not years:
                return
            landed = with_batch_column(landed_schema)
            earlier = read_partitions(session, silver_path, landed, "year", years).where(
                F.col(BATCH_COLUMN) < batch_id
            )
            rows = join_null_safe(rows, earlier.select(*NAME_COLUMNS), NAME_COLUMNS, "left_anti")
            # Else every task writes a file for each year, and all later batches with these years read them.
            land_batch(rows.hint("rebalance", "year"), silver_path, batch_id, partition_by=("year",))
            silver = read_partitions(session, silver_path, landed, "year", years)
            stats = nm.yearly_name_stats(silver.drop(BATCH_COLUMN))
            upsert_partitions(session, stats, stats_path, ["year", "sex"], "year", STATS_SCHEMA)
        finally:
            valid.unpersist()

    writer = (
        name_file_stream(spark, landing_dir, schema, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return read_table(spark, stats_path, STATS_SCHEMA)
