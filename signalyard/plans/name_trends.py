"""The name-trend pipeline: raw file -> bronze -> silver -> gold -> insights.

Each stage reads the previous stage's stored table and overwrites its own
tables with a schema-merging overwrite (older columns kept as NULL, new ones
appended, type conflicts fail before writing). Row counts are taken with
``observe`` during the writes, so no stage scans its data twice just to
count it.

``run_name_trends`` runs the four stages in order in a folder and records each
finished stage in a marker file; a re-run with the same ``run_id`` restarts
from the first unfinished stage. ``run_name_trends_in_catalog`` keeps the same
layers as named catalog tables.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field, fields
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalyard.functions.text import WHITE_SPACE
from signalyard.operators import names as nm
from signalyard.operators import quality as qa
from signalyard.sources.tables import overwrite_with_schema_merge, read_csv, read_table, table_path
from signalyard.sources.workspace import new_run_dir, path_exists, write_marker

log = logging.getLogger(__name__)

SOURCE = "name_counts_raw"
GOLD_SUFFIXES = ("top_names_by_year", "yearly_stats", "all_time_popular")
STAGES = ("bronze", "silver", "gold", "report")


class DataLossError(RuntimeError):
    """Cleaning removed more rows than the caller allows."""


@dataclass
class SilverResult:
    table: DataFrame
    null_profile: dict
    initial_count: int
    final_count: int
    data_loss_percentage: float | None
    excessive_loss: bool | None


@dataclass
class ReportResult:
    insights: DataFrame
    extras: dict = field(default_factory=dict)


def _counted_overwrite(spark: SparkSession, df: DataFrame, table: str, label: str) -> tuple[DataFrame, int]:
    observation = Observation(label)
    stored = overwrite_with_schema_merge(spark, df.observe(observation, F.count(F.lit(1)).alias("rows")), table)
    return stored, int(observation.get["rows"])


def ingest_bronze(
    spark: SparkSession,
    source_path: str,
    bronze_table: str,
    fmt: str = "csv",
    schema: StructType | None = None,
    sep: str = ",",
    types: dict[str, str] | None = None,
    line_sep: str | None = None,
) -> tuple[DataFrame, int]:
    """Bronze stage: load the raw file with its header, clean column names, store it as is.

    ``schema``, ``types`` and ``line_sep`` describe a CSV file as for ``read_csv``.
    Returns the stored table and the number of rows loaded.
    """
    if fmt == "csv":
        raw = read_csv(spark, source_path, sep=sep, schema=schema, types=types, line_sep=line_sep)
    else:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        raw = reader.format(fmt).load(source_path)
    stored, rows = _counted_overwrite(spark, qa.sanitize_columns(raw), bronze_table, "bronze")
    log.info("loaded %d rows into %s", rows, bronze_table)
    return stored, rows


def clean_silver(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    threshold: float = qa.LOSS_THRESHOLD_PERCENT,
    fail_on_loss: bool = False,
    min_year: int = qa.MIN_YEAR,
) -> SilverResult:
    """Silver stage: profile NULLs, drop repeated and invalid rows, report the loss, store.

    The NULL profile and the input count come from one aggregation over
    bronze. With ``fail_on_loss`` the loss is measured before writing and a
    loss above ``threshold`` raises ``DataLossError``, leaving the previous
    silver table in place; otherwise the loss is logged as a warning.
    """
    bronze = read_table(spark, bronze_table)
    profile_row = bronze.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col(f"`{c}`").isNull().cast("int")).cast("bigint").alias(c) for c in bronze.columns],
    ).first()
    initial = int(profile_row["_rows"])
    profile = {c: profile_row[c] for c in bronze.columns}
    silver = qa.clean_names(bronze, min_year)

    def loss(final: int) -> float | None:
        return (initial - final) / initial * 100.0 if initial else None

    if fail_on_loss:
        percentage = loss(silver.count())
        if percentage is not None and percentage > threshold:
            raise DataLossError(f"cleaning would remove {percentage:.2f}% of rows (limit {threshold}%)")
    stored, final = _counted_overwrite(spark, silver, silver_table, "silver")
    percentage = loss(final)
    excessive = None if percentage is None else percentage > threshold
    if excessive:
        log.warning("cleaning removed %.2f%% of rows, above %s%%", percentage, threshold)
    log.info("silver %s holds %d rows", silver_table, final)
    return SilverResult(stored, profile, initial, final, percentage, excessive)


def quarantine_rejected(
    spark: SparkSession, bronze_table: str, quarantine_table: str, min_year: int = qa.MIN_YEAR
) -> DataFrame:
    """Store every bronze row that cleaning removes, with its reason, apart from silver."""
    rejected = qa.rejected_rows(read_table(spark, bronze_table), min_year)
    return overwrite_with_schema_merge(spark, rejected, quarantine_table)


def gold_table(gold: str | dict[str, str], suffix: str) -> str:
    """Name of a gold table: ``gold`` is their common prefix, or holds each name."""
    return f"{gold}_{suffix}" if isinstance(gold, str) else gold[suffix]


def _spelled_like(df: DataFrame, source: DataFrame) -> DataFrame:
    """``df`` with the column names that it shares with ``source`` in that one's upper and lower case."""
    spelling = {c.lower(): c for c in source.columns}
    return df.toDF(*[spelling.get(c.lower(), c) for c in df.columns])


def build_gold(spark: SparkSession, silver_table: str, gold: str | dict[str, str]) -> dict[str, DataFrame]:
    """Gold stage: yearly top-ten rankings, yearly statistics and the all-time top twenty."""
    silver = read_table(spark, silver_table)
    tables = {
        "top_names_by_year": nm.top_names_by_year(silver),
        "yearly_stats": nm.yearly_name_stats(silver),
        "all_time_popular": nm.all_time_popular(silver),
    }
    return {
        suffix: overwrite_with_schema_merge(spark, _spelled_like(df, silver), gold_table(gold, suffix))
        for suffix, df in tables.items()
    }


def build_report(spark: SparkSession, gold: str | dict[str, str], report_table: str) -> ReportResult:
    """Report stage: long-term trend insights, stored; the other report views returned lazily."""
    top = read_table(spark, gold_table(gold, "top_names_by_year"))
    stats = read_table(spark, gold_table(gold, "yearly_stats"))
    all_time = read_table(spark, gold_table(gold, "all_time_popular"))
    trends = nm.long_term_trends(top)
    insights = overwrite_with_schema_merge(spark, _spelled_like(nm.trend_insights(trends), top), report_table)
    extras = {
        "regional_trends": nm.regional_trends(top),
        "yearly_totals": nm.yearly_totals(stats),
        "yearly_totals_by_sex": nm.yearly_totals_by_sex(stats),
        "recent_top_names": nm.recent_top_names(top),
        "recent_yearly_stats": nm.since_year(stats, nm.RECENT_STATS_FROM),
        "summary": nm.report_summary(stats, all_time, trends),
    }
    return ReportResult(insights, extras)


@dataclass
class PipelineLayout:
    """Table locations of one pipeline workspace."""

    workspace: str

    @property
    def bronze(self) -> str:
        return f"{self.workspace}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.workspace}/silver"

    @property
    def standardized(self) -> str:
        return f"{self.workspace}/standardized"

    @property
    def quarantine(self) -> str:
        return f"{self.workspace}/rejected"

    @property
    def gold_prefix(self) -> str:
        return f"{self.workspace}/gold"

    @property
    def insights(self) -> str:
        return f"{self.workspace}/insights"

    def marker(self, run_id: str, stage: str) -> str:
        return f"{self.workspace}/_progress/{run_id}/{stage}.done"


def run_name_trends(
    spark: SparkSession,
    source_path: str,
    workspace: str,
    fmt: str = "csv",
    fail_on_loss: bool = False,
    threshold: float = qa.LOSS_THRESHOLD_PERCENT,
    run_id: str | None = None,
    schema: StructType | None = None,
) -> tuple[DataFrame, str]:
    """Run bronze, silver, gold and report in order; returns the insights and the run id.

    A stage starts only after the previous one finished and was recorded.
    Passing the ``run_id`` of a failed run resumes it at the failed stage.
    """
    layout = PipelineLayout(workspace.rstrip("/"))
    run_id = run_id or uuid.uuid4().hex[:12]

    def stage(name: str, work) -> None:
        marker = layout.marker(run_id, name)
        if path_exists(spark, marker):
            log.info("stage %s of run %s already done", name, run_id)
            return
        work()
        write_marker(spark, marker, name)

    stage("bronze", lambda: ingest_bronze(spark, source_path, layout.bronze, fmt=fmt, schema=schema))
    stage("silver", lambda: clean_silver(spark, layout.bronze, layout.silver, threshold, fail_on_loss))
    stage("gold", lambda: build_gold(spark, layout.silver, layout.gold_prefix))
    stage("report", lambda: build_report(spark, layout.gold_prefix, layout.insights))
    return read_table(spark, layout.insights), run_id


@dataclass(frozen=True)
class CatalogLayout:
    """Catalog names of the pipeline's tables."""

    bronze: str
    silver: str
    top_names_by_year: str
    yearly_stats: str
    all_time_popular: str
    insights: str

    @classmethod
    def in_database(cls, database: str) -> CatalogLayout:
        return cls(**{f.name: f"{database}.{f.name}" for f in fields(cls)})


def run_name_trends_in_catalog(
    spark: SparkSession,
    source_path: str,
    tables: CatalogLayout,
    types: dict[str, str] | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Run bronze, silver, gold and report on named tables from a CSV file with a header.

    Each stage reads the table that the stage before wrote. Returns the
    inventory: ``layer, row_count, column_names`` of the six tables. A second
    run over the same file leaves them as they are.
    """
    ingest_bronze(spark, source_path, tables.bronze, types=types, line_sep=line_sep)
    clean_silver(spark, tables.bronze, tables.silver)
    build_gold(spark, tables.silver, {s: getattr(tables, s) for s in GOLD_SUFFIXES})
    build_report(spark, {s: getattr(tables, s) for s in GOLD_SUFFIXES}, tables.insights)
    return table_inventory(spark, {f.name: getattr(tables, f.name) for f in fields(tables)})


def table_inventory(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``layer, row_count, column_names`` for tables given by layer; counts come from file metadata."""
    counted = [
        stored.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), "row_count", F.lit(",".join(stored.columns)).alias("column_names")
        )
        for layer, stored in ((layer, read_table(spark, name)) for layer, name in tables.items())
    ]
    return reduce(DataFrame.unionAll, counted)


# Entry points over a data folder: the raw table stands for the downloaded file ----------


def _layout(spark: SparkSession, label: str) -> PipelineLayout:
    return PipelineLayout(new_run_dir(spark, label))


def ingest_bronze_names(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-bronze")
    stored, _ = ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    return stored


INGEST_BRONZE_NAMES_SQL = "SELECT year, first_name, county, sex, count FROM name_counts_raw"


def clean_silver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-silver")
    ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    return clean_silver(spark, layout.bronze, layout.silver).table


CLEAN_SILVER_NAMES_SQL = """
SELECT DISTINCT * FROM name_counts_raw
WHERE count IS NOT NULL AND count > 0 AND year IS NOT NULL AND year >= 1900
"""


def rejected_name_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-rejected")
    ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    return quarantine_rejected(spark, layout.bronze, layout.quarantine)


def build_gold_names(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-gold")
    ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    clean_silver(spark, layout.bronze, layout.silver)
    return build_gold(spark, layout.silver, layout.gold_prefix)["top_names_by_year"]


BUILD_GOLD_NAMES_SQL = f"""
WITH s AS ({CLEAN_SILVER_NAMES_SQL})
SELECT * FROM (SELECT year, sex, first_name, count, county,
                      CAST(RANK() OVER (PARTITION BY year, sex ORDER BY count DESC) AS INTEGER) AS rank
               FROM s) WHERE rank <= 10
"""


def build_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-report")
    ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    clean_silver(spark, layout.bronze, layout.silver)
    build_gold(spark, layout.silver, layout.gold_prefix)
    return build_report(spark, layout.gold_prefix, layout.insights).insights


BUILD_NAME_REPORT_SQL = f"""
WITH t AS ({BUILD_GOLD_NAMES_SQL}),
tr AS (SELECT first_name, sex, COUNT(year) AS years_in_top_10, MIN(year) AS first_top_year,
              MAX(year) AS last_top_year, AVG(rank) AS average_rank
       FROM t GROUP BY first_name, sex HAVING COUNT(year) >= 5)
SELECT 'long_term_trend' AS analysis_type, first_name, sex, years_in_top_10, first_top_year, last_top_year,
       average_rank,
       first_name || ' was in top 10 for ' || years_in_top_10 || ' years (' || first_top_year || '-'
       || last_top_year || ') with average rank ' || format('{{:,.1f}}', average_rank) AS insight_summary
FROM tr
"""


def run_name_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _layout(spark, "names-pipeline")
    insights, _ = run_name_trends(spark, table_path(data_dir, SOURCE), layout.workspace, fmt="parquet")
    return insights


RUN_NAME_TRENDS_REPORT_SQL = BUILD_NAME_REPORT_SQL


def standardize_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly births per name with its spellings merged, stored beside silver."""
    layout = _layout(spark, "names-spellings")
    ingest_bronze(spark, table_path(data_dir, SOURCE), layout.bronze, fmt="parquet")
    silver = clean_silver(spark, layout.bronze, layout.silver).table
    return overwrite_with_schema_merge(spark, nm.standardized_spellings(silver), layout.standardized)


def _standard_sql(text: str) -> str:
    spaces = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)
    return f"nfc_normalize(upper(trim(nfc_normalize({text}), {spaces})))"


STANDARDIZE_NAME_SPELLINGS_SQL = f"""
SELECT year, {_standard_sql("sex")} AS sex, {_standard_sql("first_name")} AS first_name,
       CAST(SUM(count) AS BIGINT) AS births, COUNT(DISTINCT first_name) AS spellings
FROM ({CLEAN_SILVER_NAMES_SQL}) GROUP BY 1, 2, 3
"""
