"""Reading inputs and writing tables.

Tables are addressed either by a catalog name (``db.table`` or a bare name)
or by a file-system path; anything containing ``/`` or ``:`` is a path and
is stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.sources.workspace import path_exists


def is_path(name: str) -> bool:
    return "/" in name or ":" in name


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``{folder}/{name}.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan a table by catalog name or Parquet path."""
    if is_path(name):
        if schema is None:
            return spark.read.parquet(name)
        # Partition columns come back last; keep the declared order instead.
        return spark.read.schema(schema).parquet(name).select(*[f"`{c}`" for c in schema.fieldNames()])
    return spark.read.table(name)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | None = None,
    types: dict[str, str] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read a CSV file by its header row.

    Quoted values keep their line breaks, doubled quotes and outer spaces; an
    empty field is NULL. ``types`` gives the Spark types of some columns by
    header name and leaves the others text. ``schema`` instead fixes all
    columns by position. Without either Spark infers the types, which costs an
    extra pass. ``line_sep`` names the row separator; when it is left out,
    Windows line breaks inside values come back as plain ones.

    A value may span lines, so one task reads a whole file: deliver a large
    table as a folder of files.
    """
    reader = spark.read.options(
        header=True, sep=sep, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if types is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.csv(path)
    unknown = sorted(set(types) - set(raw.columns))
    if unknown:
        raise ValueError(f"the header {raw.columns} lacks {unknown}")
    return raw.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in raw.columns])


def table_exists(spark: SparkSession, name: str) -> bool:
    if is_path(name):
        return path_exists(spark, name)
    return spark.catalog.tableExists(name)


def table_schema(spark: SparkSession, name: str) -> StructType | None:
    """Schema of an existing table, read from metadata only; None when absent."""
    if not table_exists(spark, name):
        return None
    return read_table(spark, name).schema


def _write(df: DataFrame, name: str, mode: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(name):
        writer.parquet(name)
    elif mode == "append":
        writer.insertInto(name)
    else:
        writer.format("parquet").saveAsTable(name)


def merged_columns(df: DataFrame, old: StructType | None) -> DataFrame:
    """Align ``df`` to an older schema: old columns first (NULL when missing), new ones after.

    Names match whatever their case, as in Spark, and keep the older spelling. A
    column present in both with a different type raises ``TypeError``.
    """
    if old is None:
        return df
    new_types = {f.name.lower(): f.dataType for f in df.schema.fields}
    for field in old.fields:
        if new_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise TypeError(
                f"column {field.name!r} is {field.dataType.simpleString()} in the table "
                f"but {new_types[field.name.lower()].simpleString()} in the new rows"
            )
    old_names = [f.name.lower() for f in old.fields]
    columns = [
        F.col(f"`{f.name}`").alias(f.name) if f.name.lower() in new_types else F.lit(None).cast(f.dataType).alias(f.name)
        for f in old.fields
    ]
    columns += [F.col(f"`{name}`") for name in df.columns if name.lower() not in old_names]
    return df.select(*columns)


def overwrite_with_schema_merge(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace all rows of a table, keeping the columns of its older schema.

    Old columns the new rows lack stay as NULL, new columns are appended, and
    a type conflict fails before anything is written. Only the old schema is
    read (from file metadata), so the write never reads its own target.
    Returns the table as stored.
    """
    aligned = merged_columns(df, table_schema(spark, name))
    _write(aligned, name, "overwrite", partition_by)
    return read_table(spark, name)


def create_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Create, or replace, an empty table with a declared schema."""
    _write(spark.createDataFrame([], schema), name, "overwrite")
    return read_table(spark, name)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Append rows by position, cast to the table's declared column types."""
    schema = table_schema(spark, name)
    if schema is None:
        raise ValueError(f"table {name!r} does not exist")
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns given, table {name!r} has {len(schema.fields)}")
    cast = df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name)
          for src, field in zip(df.columns, schema.fields)]
    )
    _write(cast, name, "append")
    return read_table(spark, name)
