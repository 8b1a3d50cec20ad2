"""Keyed upsert into a partitioned Parquet table, by catalog name or path.

Plain Parquet has no row-level ``MERGE``. A keyed table partitioned by a
column that is part of its key can still be upserted correctly: read only
the partitions that receive updates, merge their rows with the updates, and
replace just those partitions with Spark's dynamic partition overwrite. Other
partitions are never touched. ``upsert_partitions`` lets every update replace
the stored row of its key (null-safely, so a NULL channel replaces a NULL
channel); ``upsert_latest`` keeps whichever row is the latest.

The merged rows are staged in the shared checkpoint folder before the write,
so the write does not read the partitions it is replacing, and a lost executor
during the write recomputes from the staged rows rather than from a
half-replaced table. Staged rows are deleted afterwards. The operation is idempotent (running it twice
gives the same table) but not atomic across partitions, and assumes one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from signalyard.operators.joins import join_null_safe
from signalyard.sources.tables import is_path, read_table, table_exists
from signalyard.sources.workspace import staged


def replace_matching(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` upserted with ``updates`` on ``keys``, as a lazy DataFrame.

    Target rows whose key matches an update row are dropped (several matching
    target rows collapse into the one update), every update row is added and
    the remaining target rows are kept.
    """
    update_keys = updates.select(*keys).distinct()
    kept = join_null_safe(target, update_keys, keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key with the largest ``order`` columns, the first one deciding first.

    NULL is the smallest value and text compares by code point. Rows that agree
    on ``order`` are told apart by their other columns, so the choice never
    depends on partitioning.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in [*order, *others]])).alias("_best")
    found = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(best)
    return found.select(*[F.col(f"`{c}`") if c in keys else F.col("_best").getField(c).alias(c) for c in df.columns])


def assert_unique_keys(df: DataFrame, keys: list[str], what: str = "source") -> None:
    """Raise when two rows of ``df`` share a key (NULL equal to NULL)."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        values = {k: repeated[0][k] for k in keys}
        raise ValueError(f"{what} rows repeat the key {values}")


def read_partitions(
    spark: SparkSession, name: str, schema: StructType, partition_col: str, values: list
) -> DataFrame:
    """Rows of the listed partitions only; Spark prunes the others. None stands for NULL."""
    if not table_exists(spark, name):
        return spark.createDataFrame([], schema)
    column = F.col(f"`{partition_col}`")
    wanted = column.isin([v for v in values if v is not None])
    if None in values:
        wanted = F.coalesce(wanted, F.lit(True)) if len(values) > 1 else column.isNull()
    stored = read_table(spark, name, schema if is_path(name) else None)
    return stored.select(*[f"`{c}`" for c in schema.fieldNames()]).where(wanted)


def replace_partitions(rows: DataFrame, name: str, partition_col: str) -> None:
    """Overwrite the partitions that ``rows`` has, a large one with several tasks and files."""
    if not is_path(name):
        # Rows go in by position, partition columns last.
        rows = rows.select(*[f"`{c}`" for c in rows.sparkSession.table(name).columns])
    writer = rows.hint("rebalance", partition_col).write.mode("overwrite")
    if is_path(name):
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(name)
    else:
        writer.insertInto(name)


def create_if_missing(spark: SparkSession, name: str, schema: StructType, partition_col: str) -> None:
    """Create an empty partitioned table when there is none of this name or at this path."""
    if is_path(name):
        if not table_exists(spark, name):
            spark.createDataFrame([], schema).write.partitionBy(partition_col).parquet(name)
        return
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.format("parquet").partitionBy(partition_col).saveAsTable(name)
    elif [c.name for c in spark.catalog.listColumns(name) if c.isPartition] != [partition_col]:
        raise ValueError(f"table {name!r} is not partitioned by {partition_col!r}")
    # Inserts by name follow the table's own setting; without it they would replace the whole table.
    spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")


def _merge(
    spark: SparkSession,
    updates: DataFrame,
    name: str,
    partition_col: str,
    schema: StructType,
    merged: Callable[[DataFrame, DataFrame], DataFrame],
) -> list:
    """Replace each partition that staged ``updates`` touch by ``merged(its rows, updates)``."""
    create_if_missing(spark, name, schema, partition_col)
    # One row per touched partition: bounded by the number of partitions, not by rows.
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if touched:
        target = read_partitions(spark, name, schema, partition_col, touched)
        with staged(merged(target, updates), "upsert") as rows:
            replace_partitions(rows, name, partition_col)
    return sorted(touched, key=lambda v: (v is not None, v))


def _checked_updates(updates: DataFrame, keys: list[str], partition_col: str, schema: StructType) -> DataFrame:
    if partition_col not in keys:
        raise ValueError(f"partition column {partition_col!r} must be part of the key {keys}")
    updates = updates.select(*[f.name for f in schema.fields])
    if isinstance(schema[partition_col].dataType, StringType):
        # Spark stores an empty partition value as NULL, so it is one key with NULL.
        updates = updates.withColumn(partition_col, F.nullif(F.col(partition_col), F.lit("")))
    return updates


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    name: str,
    keys: list[str],
    partition_col: str,
    schema: StructType,
    check_unique: bool = True,
) -> list:
    """Upsert ``updates`` into the Parquet table ``name``; returns the rewritten partition values.

    ``name`` is a catalog name or a path. ``partition_col`` must be one of
    ``keys`` so that a key never spans two partitions. The table is created
    with ``schema`` when it does not exist.
    """
    updates = _checked_updates(updates, keys, partition_col, schema)
    # Staged once: the key check, the partition list and the merge all read the updates.
    with staged(updates, "upsert") as updates:
        if check_unique:
            assert_unique_keys(updates, keys)
        return _merge(spark, updates, name, partition_col, schema, lambda old, new: replace_matching(old, new, keys))


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    name: str,
    keys: list[str],
    order: list[str],
    partition_col: str,
    schema: StructType,
) -> list:
    """Upsert into the table ``name`` (a catalog name or a path) so that the latest row of each key stays.

    Latest means the largest ``order`` columns, see ``latest_per_key``. An
    update older than the stored row changes nothing, so the table does not
    depend on how updates are split into runs, on the order of the runs, or on
    whether one is repeated. Returns the rewritten partition values.
    """
    updates = latest_per_key(_checked_updates(updates, keys, partition_col, schema), keys, order)
    with staged(updates, "upsert") as updates:
        return _merge(
            spark, updates, name, partition_col, schema, lambda old, new: latest_per_key(old.unionByName(new), keys, order)
        )
