"""Shared pieces of the streaming jobs: sources, exactly-once landing, and running.

Sources are folders of files that arrive over time, read with a declared
schema, however old they are. Progress lives in the query's checkpoint, so a
stopped job resumes where it left off.

Sinks written from ``foreachBatch`` must be idempotent, because Spark
re-runs the last micro-batch after a failure. ``land_batch`` writes a
micro-batch under its own ``batch_id`` partition with dynamic partition
overwrite: a re-run replaces what the failed attempt wrote, so each
delivery is stored exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from signalyard.sources.tables import table_exists

BATCH_COLUMN = "batch_id"
# Spark skips files that are older than the newest one by more than this; a century is no limit.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the rows of files arriving in ``folder``, oldest file first.

    A micro-batch takes all files that have arrived, or ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(folder)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def with_batch_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])


def land_batch(batch: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store one micro-batch under ``batch_id``, replacing an earlier attempt of the same batch."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def read_landed(
    spark: SparkSession, path: str, schema: StructType, before_batch: int | None = None
) -> DataFrame | None:
    """Rows landed so far (optionally only from batches before ``before_batch``); None if nothing yet."""
    if not table_exists(spark, path):
        return None
    landed = spark.read.schema(with_batch_column(schema)).parquet(path)
    if before_batch is not None:
        landed = landed.where(F.col(BATCH_COLUMN) < before_batch)
    return landed
