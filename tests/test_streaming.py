"""Streaming jobs on small hand-built feeds, each fed in two runs from one checkpoint."""

import datetime as dt
import os
import tempfile
import time

import pytest

from signalyard.streaming import clicks, experiments, names

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def drop(spark, rows, schema, folder, name):
    """Write one arriving file into ``folder`` (a one-file Parquet directory moved in place)."""
    staging = os.path.join(os.path.dirname(folder), "staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (part,) = [f for f in os.listdir(staging) if f.startswith("part-")]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def click(cid, channel, event, arrival, user="u"):
    return (cid, "k", channel, user, event, arrival)


def test_landing_keeps_every_delivery_once(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    drop(spark, [click("a", "G", ts(1), ts(1)), click("a", "G", ts(1), ts(1))], clicks.CLICK_SCHEMA, feed, "f0")
    clicks.ingest_clicks(spark, feed, f"{run_dir}/bronze", f"{run_dir}/ckpt")
    drop(spark, [click("b", "E", ts(2), ts(2))], clicks.CLICK_SCHEMA, feed, "f1")
    bronze = clicks.ingest_clicks(spark, feed, f"{run_dir}/bronze", f"{run_dir}/ckpt")
    assert sorted(r.click_id for r in bronze.collect()) == ["a", "a", "b"]


def test_dedup_keeps_first_arrival_across_batches(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    first = [click("a", "G", ts(1), ts(1, 5)), click("a", "G", ts(1), ts(1, 1)), click("b", "E", ts(1), ts(1, 2))]
    drop(spark, first, clicks.CLICK_SCHEMA, feed, "f0")
    clicks.dedup_clicks(spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    drop(spark, [click("a", "G", ts(1), ts(2, 3)), click("c", "G", ts(2), ts(2, 4))], clicks.CLICK_SCHEMA, feed, "f1")
    kept = clicks.dedup_clicks(spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt").collect()
    assert sorted((r.click_id, r.ingested_at.hour) for r in kept) == [("a", 1), ("b", 2), ("c", 4)]


def test_dedup_keeps_first_arrival_whatever_the_file_order(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    os.makedirs(feed)
    args = (spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    assert clicks.dedup_clicks(*args).count() == 0
    drop(spark, [click("a", "G", ts(1), ts(3, 5))], clicks.CLICK_SCHEMA, feed, "f0")
    clicks.dedup_clicks(*args)
    drop(spark, [click("a", "G", ts(1), ts(2, 4)), click("b", "G", ts(1), ts(2, 6))], clicks.CLICK_SCHEMA, feed, "f1")
    kept = sorted((r.click_id, r.ingested_at.day, r.ingested_at.hour) for r in clicks.dedup_clicks(*args).collect())
    assert kept == [("a", 2, 4), ("b", 2, 6)]


def test_dedup_drops_repeats_after_any_time(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    args = (spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    drop(spark, [click("a", "G", ts(1), ts(1, 1)), click("b", "G", ts(1), ts(1, 2))], clicks.CLICK_SCHEMA, feed, "f0")
    clicks.dedup_clicks(*args)
    late = [click("a", "G", ts(1), ts(11, 1)), click("b", "G", ts(1), ts(1, 2) + dt.timedelta(days=4000)), click("c", "G", ts(9), ts(11, 3))]
    drop(spark, late, clicks.CLICK_SCHEMA, feed, "f1")
    kept = clicks.dedup_clicks(*args).collect()
    assert sorted((r.click_id, r.ingested_at.day) for r in kept) == [("a", 1), ("b", 1), ("c", 11)]


def test_dedup_runs_a_failed_batch_again(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    args = (spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    drop(spark, [click("a", "G", ts(1), ts(3, 5)), click("b", "G", ts(1), ts(3, 6))], clicks.CLICK_SCHEMA, feed, "f0")
    clicks.dedup_clicks(*args)
    drop(spark, [click("a", "G", ts(1), ts(2, 4)), click("b", "G", ts(1), ts(4)), click("c", "G", ts(2), ts(4))], clicks.CLICK_SCHEMA, feed, "f1")
    first = sorted(map(tuple, clicks.dedup_clicks(*args).collect()))
    # Without its commit, the last batch counts as failed after it wrote its rows.
    os.remove(f"{run_dir}/ckpt/commits/1")
    os.remove(f"{run_dir}/ckpt/commits/.1.crc")
    again = sorted(map(tuple, clicks.dedup_clicks(*args).collect()))
    assert os.path.exists(f"{run_dir}/ckpt/commits/1") and again == first
    assert [(r[0], r[5].day) for r in first] == [("a", 2), ("b", 3), ("c", 4)]


def test_files_older_than_a_week_still_land(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    drop(spark, [click("a", "G", ts(1), ts(1))], clicks.CLICK_SCHEMA, feed, "f0")
    clicks.ingest_clicks(spark, feed, f"{run_dir}/bronze", f"{run_dir}/ckpt")
    drop(spark, [click("b", "G", ts(1), ts(1))], clicks.CLICK_SCHEMA, feed, "f1")
    old = time.time() - 9 * 86_400
    os.utime(os.path.join(feed, "f1.parquet"), (old, old))
    bronze = clicks.ingest_clicks(spark, feed, f"{run_dir}/bronze", f"{run_dir}/ckpt")
    assert sorted(r.click_id for r in bronze.collect()) == ["a", "b"]


def test_hourly_counts_include_late_rows(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    drop(spark, [click("a", "G", ts(1, 10, 5), ts(1, 10, 6)), click("b", "G", ts(1, 10, 50), ts(1, 11))],
         clicks.CLICK_SCHEMA, feed, "f0")
    clicks.hourly_channel_clicks(spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    late = [click("c", "G", ts(1, 10, 30), ts(6, 9)), click("d", None, ts(6, 8), ts(6, 9)), click("e", "G", None, ts(6, 9))]
    drop(spark, late, clicks.CLICK_SCHEMA, feed, "f1")
    counts = clicks.hourly_channel_clicks(spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt").collect()
    got = sorted(((r.window_start.day, r.window_start.hour), r.channel or "", r.clicks) for r in counts)
    assert got == [((1, 10), "G", 3), ((6, 8), "", 1)]


def fail_last_batch(run_dir, number):
    """Without its commit, the last batch counts as failed after it wrote its rows."""
    for name in (f"{number}", f".{number}.crc"):
        os.remove(f"{run_dir}/ckpt/commits/{name}")


def test_yearly_stats_drop_repeats_across_batches(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    drop(spark, [(2020, "ADA", "N", "F", 5), (2020, "BEA", "N", "F", 3), (1800, "OLD", "N", "F", 3)],
         names.NAME_SCHEMA, feed, "f0")
    args = (spark, feed, f"{run_dir}/silver", f"{run_dir}/stats", f"{run_dir}/ckpt")
    names.yearly_stats(*args)
    drop(spark, [(2020, "ADA", "N", "F", 5), (2020, "ADA", "S", "F", 2), (2021, "CAL", "N", None, 0)],
         names.NAME_SCHEMA, feed, "f1")
    rows = names.yearly_stats(*args).collect()
    assert [tuple(r) for r in rows] == [(2020, "F", 10, 2, 10 / 3)]


def test_yearly_stats_land_few_files(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    rows = [(year, name, county, None, 2) for year in (2020, 2021) for name in ("ADA", "BEA", "CAL", None) for county in "NESW"]
    drop(spark, rows + rows[:5], names.NAME_SCHEMA, feed, "f0")
    stats = names.yearly_stats(spark, feed, f"{run_dir}/silver", f"{run_dir}/stats", f"{run_dir}/ckpt").collect()
    assert sorted(tuple(r) for r in stats) == [(2020, None, 32, 3, 2.0), (2021, None, 32, 3, 2.0)]
    landed = [f for _, _, files in os.walk(f"{run_dir}/silver") for f in files if f.startswith("part-")]
    assert len(landed) == 2


def test_arm_summary_stream_counts_every_row(spark, run_dir):
    feed = os.path.join(run_dir, "in")
    drop(spark, [("e", 1, "A", None, 1, ts(1)), ("e", 2, "A", None, 0, ts(1)), ("e", 3, "B", None, None, ts(1))],
         experiments.OUTCOME_SCHEMA, feed, "f0")
    args = (spark, feed, f"{run_dir}/out", f"{run_dir}/ckpt")
    experiments.arm_summary_stream(*args)
    drop(spark, [("e", 1, "A", None, 1, ts(2)), ("e", 4, "B", None, 1, ts(2))], experiments.OUTCOME_SCHEMA, feed, "f1")
    rows = sorted(tuple(r) for r in experiments.arm_summary_stream(*args).collect())
    assert rows == [("e", "A", 3, 2, 0.6667), ("e", "B", 1, 1, 1.0)]
