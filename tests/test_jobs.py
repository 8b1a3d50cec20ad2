"""Jobs that write tables: the daily report upsert, backfill, restatement and the name pipeline."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from signalyard.plans import kpi_report as kr
from signalyard.plans import name_trends as nt
from signalyard.sources.tables import append_rows, create_table, overwrite_with_schema_merge, read_input, read_table
from signalyard.sources.upsert import upsert_partitions
from signalyard.sources.workspace import new_run_database

from test_marketing import CLICKS_DDL, PURCHASES_DDL, at


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def small_inputs(spark, small_dir):
    return read_input(spark, small_dir, "campaign_clicks"), read_input(spark, small_dir, "purchases")


def _staged(spark, small_dir, folder, name="report"):
    path = os.path.join(folder, name)
    kr.seed_report_table(spark, read_input(spark, small_dir, "kpi_report_prior"), path)
    return path


def test_refresh_twice_equals_once_and_touches_one_day(spark, small_dir, small_inputs, folder):
    clicks, purchases = small_inputs
    path = _staged(spark, small_dir, folder)
    before = _rows(kr.read_report(spark, path).where(F.col("report_date") != dt.date(2024, 5, 20)))
    assert kr.refresh_daily_report(spark, clicks, purchases, path, "2024-05-20") == [dt.date(2024, 5, 20)]
    once = _rows(kr.read_report(spark, path))
    kr.refresh_daily_report(spark, clicks, purchases, path, "2024-05-20")
    assert _rows(kr.read_report(spark, path)) == once
    after = _rows(kr.read_report(spark, path).where(F.col("report_date") != dt.date(2024, 5, 20)))
    assert after == before


def test_refresh_creates_missing_table_and_rejects_bad_date(spark, small_inputs, folder):
    clicks, purchases = small_inputs
    path = os.path.join(folder, "fresh")
    kr.refresh_daily_report(spark, clicks, purchases, path, "2024-03-15")
    expected = kr.mk.daily_channel_kpis(clicks, purchases, "2024-03-15")
    assert _rows(kr.read_report(spark, path)) == _rows(expected.select(*kr.REPORT_SCHEMA.fieldNames()))
    with pytest.raises(ValueError):
        kr.refresh_daily_report(spark, clicks, purchases, path, "15/03/2024")


def test_backfill_equals_daily_runs_in_any_order(spark, small_dir, small_inputs, folder):
    clicks, purchases = small_inputs
    one_pass = _staged(spark, small_dir, folder, "one_pass")
    kr.backfill_daily_report(spark, clicks, purchases, one_pass, "2024-03-01", "2024-03-06")
    daily = _staged(spark, small_dir, folder, "daily")
    for day in ["2024-03-04", "2024-03-01", "2024-03-06", "2024-03-02", "2024-03-05", "2024-03-03"]:
        kr.refresh_daily_report(spark, clicks, purchases, daily, day)
    assert _rows(kr.read_report(spark, one_pass)) == _rows(kr.read_report(spark, daily))


def test_null_channel_rows_collapse_into_one(spark, folder):
    schema = kr.REPORT_SCHEMA
    d = dt.date(2024, 1, 2)
    path = os.path.join(folder, "nulls")
    target = spark.createDataFrame([(None, 1, 0, 0.0, 0.0, d), (None, 2, 0, 0.0, 0.0, d), ("G", 3, 1, 33.33, 5.0, d)], schema)
    kr.seed_report_table(spark, target, path)
    update = spark.createDataFrame([(None, 9, 1, 11.11, 1.0, d)], schema)
    kr.upsert_report(spark, update, path)
    assert _rows(kr.read_report(spark, path)) == _rows(
        spark.createDataFrame([(None, 9, 1, 11.11, 1.0, d), ("G", 3, 1, 33.33, 5.0, d)], schema)
    )
    repeated = spark.createDataFrame([(None, 1, 0, 0.0, 0.0, d), (None, 2, 0, 0.0, 0.0, d)], schema)
    with pytest.raises(ValueError):
        upsert_partitions(spark, repeated, path, kr.REPORT_KEYS, "report_date", schema)


def test_restatement_recomputes_only_touched_days(spark, folder):
    clicks = spark.createDataFrame(
        [("a", "k", "G", "u", at(0), at(0)), ("b", "k", "G", "u", at(60 * 24 * 3), at(60 * 24 * 3))], CLICKS_DDL
    )
    late = dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)
    purchases = spark.createDataFrame([("p1", "a", 5.0, at(10), late)], PURCHASES_DDL)
    path = os.path.join(folder, "restate")
    restated = kr.restate_late_purchases(spark, clicks, purchases, path, cutoff=dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    assert restated == [dt.date(2024, 3, 15)]
    (row,) = kr.read_report(spark, path).collect()
    assert (row.channel, row.total_clicks, row.total_purchases, row.total_revenue) == ("G", 1, 1, 5.0)
    log = spark.read.parquet(path + "_restatements").collect()
    assert [r.report_date for r in log] == [dt.date(2024, 3, 15)]


def test_drift_statuses(spark):
    schema = kr.REPORT_SCHEMA
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    prior = spark.createDataFrame([("G", 1, 0, 0.0, 1.0, d1), ("G", 2, 0, 0.0, 1.0, d2), (None, 1, 0, 0.0, 0.0, d3),
                                   (None, 5, 0, 0.0, 0.0, d3)], schema)
    fresh = spark.createDataFrame([("G", 1, 0, 0.0, 1.004, d1), ("G", 3, 0, 0.0, 1.0, d2), ("E", 1, 0, 0.0, 0.0, d2),
                                   (None, 5, 0, 0.0, 0.0, d3)], schema)
    got = {(r.channel, r.report_date): r.status for r in kr.report_drift(prior, fresh).collect()}
    assert got == {("G", d2): "changed", ("E", d2): "missing_before"}
    got = {(r.channel, r.report_date): r.status for r in kr.report_drift(prior, fresh.limit(0)).collect()}
    assert set(got.values()) == {"missing_now"} and len(got) == 3


def test_schema_merge_overwrite(spark, folder):
    path = os.path.join(folder, "merge")
    spark.createDataFrame([(1, "a", "r")], "year int, first_name string, region string").write.parquet(path)
    new = spark.createDataFrame([(2, "b", "c", "F", 5)], "year int, first_name string, county string, sex string, count int")
    stored = overwrite_with_schema_merge(spark, new, path)
    assert stored.columns == ["year", "first_name", "region", "county", "sex", "count"]
    assert [tuple(r) for r in stored.collect()] == [(2, "b", None, "c", "F", 5)]
    conflict = spark.createDataFrame([("x", "b")], "year string, first_name string")
    with pytest.raises(TypeError):
        overwrite_with_schema_merge(spark, conflict, path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(2, "b", None, "c", "F", 5)]


def test_bronze_from_csv_with_messy_headers(spark, folder):
    csv = os.path.join(folder, "names.csv")
    with open(csv, "w") as fh:
        fh.write("Year,First Name,County,Sex,Count\n2020,ADA,North,F,30\n2020,ADA,North,F,30\n2021,BEA,,F,7\n")
    stored, rows = nt.ingest_bronze(spark, csv, os.path.join(folder, "bronze"))
    assert rows == 3
    assert stored.columns == ["Year", "First_Name", "County", "Sex", "Count"]
    assert dict(stored.dtypes)["Year"] == "int"


def test_pipeline_stops_before_silver_on_loss_and_resumes(spark, folder):
    csv = os.path.join(folder, "names.csv")
    with open(csv, "w") as fh:
        fh.write("year,first_name,county,sex,count\n")
        for y in range(2000, 2008):
            fh.write(f"{y},ADA,North,F,{50 + y % 3}\n{y},BEA,North,F,20\n{y},CAL,North,M,0\n")
    workspace = os.path.join(folder, "pipeline")
    with pytest.raises(nt.DataLossError):
        nt.run_name_trends(spark, csv, workspace, fail_on_loss=True, run_id="r1")
    layout = nt.PipelineLayout(workspace)
    assert not os.path.exists(layout.silver)
    insights, run_id = nt.run_name_trends(spark, csv, workspace, fail_on_loss=False, run_id="r1")
    assert run_id == "r1"
    first = _rows(insights)
    assert {r[1]: r[3] for r in first} == {"ADA": 8, "BEA": 8}
    again, _ = nt.run_name_trends(spark, csv, workspace, run_id="r2")
    assert _rows(again) == first


@pytest.mark.parametrize(
    "kind, values",
    [
        ("boolean", [True, False, None]),
        ("double", [1.5, 1e20, -0.25]),
        ("timestamp", [dt.datetime(2024, 3, 1, 12, 30, 15, 250), dt.datetime(2024, 3, 1)]),
        ("string", ["a/b:c=d%", "spaced value", "", None]),
    ],
)
def test_upserts_keep_earlier_keys_of_a_partition(spark, folder, kind, values):
    path = os.path.join(folder, kind)
    for key in ("first", "second"):
        rows = spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], f"key string, n int, part {kind}")
        upsert_partitions(spark, rows, path, ["key", "n", "part"], "part", rows.schema)
    stored = sorted((r.key, r.n) for r in spark.read.schema(rows.schema).parquet(path).collect())
    assert stored == [(key, i) for key in ("first", "second") for i in range(len(values))]


def test_schema_merge_matches_names_whatever_their_case(spark, folder):
    from signalyard.sources.tables import overwrite_with_schema_merge

    path = os.path.join(folder, "cased")
    spark.createDataFrame([(2020, "x")], "Year int, old string").write.parquet(path)
    merged = overwrite_with_schema_merge(spark, spark.createDataFrame([(2021, 1)], "year int, more int"), path)
    assert merged.columns == ["Year", "old", "more"] and [tuple(r) for r in merged.collect()] == [(2021, None, 1)]


def test_report_is_kept_in_a_named_table(spark, small_dir, small_inputs, folder):
    clicks, purchases = small_inputs
    name = f"{new_run_database(spark, 'report-test')}.daily_kpi_report"
    path = os.path.join(folder, "report")
    for table in (name, path):
        for day in ("2024-03-15", "2024-03-16", "2024-03-15"):
            kr.refresh_daily_report(spark, clicks, purchases, table, day)
        kr.restate_late_purchases(spark, clicks, purchases, table, dt.datetime(2024, 6, 20, tzinfo=dt.timezone.utc))
    assert _rows(kr.read_report(spark, name).select(*kr.REPORT_SCHEMA.fieldNames())) == _rows(kr.read_report(spark, path))
    logged = read_table(spark, f"{name}_restatements").select("report_date")
    assert logged.count() > 0 and _rows(logged) == _rows(read_table(spark, f"{path}_restatements").select("report_date"))


def test_typed_table_takes_rows_by_position(spark):
    name = f"{new_run_database(spark, 'typed-test')}.amounts"
    schema = StructType([StructField("id", LongType()), StructField("amount", DoubleType())])
    create_table(spark, name, schema)
    rows = spark.createDataFrame([("7", "1.5", "unused"), (None, None, None)], "amount string, id string, extra string")
    for copies in (1, 2):
        append_rows(spark, rows, name)
        assert _rows(read_table(spark, name)) == [(None, None)] * copies + [(7, 1.5)] * copies
    assert create_table(spark, name, schema).count() == 0
    with pytest.raises(ValueError, match="columns given"):
        append_rows(spark, rows.select("id"), name)
