"""One row per experiment unit, contradictory units set aside."""

import datetime as dt
import tempfile

from signalyard.plans.experiments import clean_outcome_log


def at(hour):
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc)


def test_units_are_merged_or_set_aside(spark):
    log = [
        ("x", 1, "B", "mobile", 0, at(5)), ("x", 1, " b", "mobile", 1, at(9)), ("x", 1, "B", None, None, at(7)),
        ("x", 2, "Control ", "mobile", None, at(1)), ("x", 2, "control", "tablet", None, at(1)),
        ("x", 3, "B", None, 1, at(2)), ("x", 3, "control", None, 0, at(1)), ("x", 3, "control", None, 0, at(1)),
        ("free", 3, "A", "mobile", 0, at(3)), ("free", 4, "c", "mobile", 0, at(3)),
    ]
    schema = "experiment_id string, unit_id long, arm string, segment string, converted int, assigned_at timestamp"
    outcomes = spark.createDataFrame(log, schema)
    plans = spark.createDataFrame([("x", "CONTROL")], "experiment_id string, control_arm string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cleaned = clean_outcome_log(spark, outcomes.union(outcomes), plans, f"{folder}/cleaned", f"{folder}/aside")
    assert {(r.experiment_id, r.unit_id): (*tuple(r)[2:6], r.assigned_at.hour) for r in cleaned.collect()} == {
        ("x", 1): ("b", False, "mobile", 1, 5),
        ("x", 2): ("control", True, None, None, 1),
        ("free", 3): ("a", True, "mobile", 0, 3),
        ("free", 4): ("c", False, "mobile", 0, 3),
    }
    aside = spark.read.parquet(f"{folder}/aside")
    assert sorted((r.unit_id, r.arm) for r in aside.collect()) == [(3, "B")] * 2 + [(3, "control")] * 4
    assert aside.columns == outcomes.columns
