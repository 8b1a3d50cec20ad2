"""Data-quality operators: header cleaning, validity filters, loss reports, quarantine.

Cleaning never trims or case-folds values: ``ADA`` and ``Ada`` stay distinct
and NULL names, counties and sexes are kept. Only exact repeats and rows
that cannot be counted (no positive count, no plausible year) are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.operators.marketing import null_counts

MIN_YEAR = 1900
LOSS_THRESHOLD_PERCENT = 10.0

# Characters replaced in raw header names, and characters removed from them.
HEADER_REPLACED = (" ", "-", "/")
HEADER_REMOVED = ("(", ")")

__all__ = [
    "MIN_YEAR",
    "clean_column_name",
    "clean_names",
    "data_loss_report",
    "drop_duplicate_rows",
    "filter_valid",
    "null_counts",
    "rejected_rows",
    "sanitize_columns",
]


def clean_column_name(name: str) -> str:
    """Replace space, ``-`` and ``/`` with ``_`` and drop parentheses; case is kept."""
    for ch in HEADER_REPLACED:
        name = name.replace(ch, "_")
    for ch in HEADER_REMOVED:
        name = name.replace(ch, "")
    return name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with ``clean_column_name``; raises when two names collide."""
    names = [clean_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean.lower() in seen:
            raise ValueError(f"columns {seen[clean.lower()]!r} and {raw!r} both clean to {clean!r}")
        seen[clean.lower()] = raw
    return df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equal to NULL)."""
    return df.dropDuplicates()


def validity(count: Column, year: Column, min_year: int = MIN_YEAR) -> Column:
    """True for rows with a positive count and a year no earlier than ``min_year``."""
    return count.isNotNull() & (count > 0) & year.isNotNull() & (year >= min_year)


def filter_valid(df: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Keep rows with a non-NULL positive ``count`` and a non-NULL ``year >= min_year``."""
    return df.where(validity(F.col("count"), F.col("year"), min_year))


def clean_names(bronze: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Silver rows: exact repeats reduced to one, then invalid rows removed.

    The validity filter references only grouping columns of the
    deduplication, so Catalyst evaluates it first, at the scan.
    """
    return filter_valid(drop_duplicate_rows(bronze), min_year)


def data_loss_report(
    before: DataFrame, after: DataFrame, threshold: float = LOSS_THRESHOLD_PERCENT
) -> DataFrame:
    """One row: rows in and out, rows removed, percentage lost and whether it exceeds ``threshold``.

    The percentage is NULL for empty input. The output count enters as a
    scalar subquery, so the report needs no join.
    """
    initial = F.count(F.lit(1))
    final = after.agg(F.count(F.lit(1))).scalar()
    removed = initial - final
    percent = F.try_divide(removed.cast("double"), initial.cast("double")) * F.lit(100.0)
    return before.agg(
        initial.alias("initial_count"),
        final.alias("final_count"),
        removed.alias("records_removed"),
        percent.alias("data_loss_percentage"),
        (percent > F.lit(float(threshold))).alias("excessive_loss"),
    )


def _invalid_reason(min_year: int) -> Column:
    count, year = F.col("count"), F.col("year")
    return (
        F.when(count.isNull(), F.lit("null_count"))
        .when(count <= 0, F.lit("non_positive_count"))
        .when(year.isNull(), F.lit("null_year"))
        .when(year < min_year, F.lit("year_before_1900" if min_year == MIN_YEAR else f"year_before_{min_year}"))
    )


def rejected_rows(bronze: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Every bronze row that cleaning removes, with the reason.

    Each group of equal rows keeps one copy; every further copy is a
    ``duplicate``. The kept copy is reported when invalid, with the first
    reason that applies. Rows are counted per input partition before the
    shuffle, so a value repeated millions of times travels as one count per
    partition, and the repeated copies are regenerated on the partition that
    held them rather than in one task.
    """
    columns = bronze.columns
    per_split = (
        bronze.withColumn("_split", F.spark_partition_id())
        .groupBy(*columns, "_split")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    first_split = F.min("_split").over(Window.partitionBy(*columns))
    marked = per_split.withColumn("_keeper", F.col("_split") == first_split)
    extra = F.col("_copies") - F.when(F.col("_keeper"), F.lit(1)).otherwise(F.lit(0))
    duplicates = (
        marked.where(extra > 0)
        .repartition("_split", *columns)
        .select(*columns, F.explode(F.sequence(F.lit(1), extra.cast("int"))).alias("_k"))
        .select(*columns, F.lit("duplicate").alias("reason"))
    )
    invalid = (
        marked.where(F.col("_keeper"))
        .select(*columns, _invalid_reason(min_year).alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return duplicates.unionByName(invalid)
