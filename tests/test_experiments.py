"""Experiment statistics on small outcome tables with hand-checked answers."""

import math
from statistics import NormalDist

import pytest

from signalyard.operators import experiments as ex

PLANS_DDL = (
    "experiment_id string, title string, control_arm string, arm_count int, alpha double, "
    "target_power double, min_detectable_lift double, starts_on date, ends_on date"
)


def outcomes(spark, arms: dict[str, tuple[int, int]], experiment="exp", nulls=0):
    """An outcome log with ``users`` rows per arm, the first ``conversions`` of them converted."""
    rows, unit = [], 0
    for arm, (conversions, users) in arms.items():
        for i in range(users):
            unit += 1
            rows.append((experiment, unit, arm, "desktop", 1 if i < conversions else 0))
        for _ in range(nulls):
            unit += 1
            rows.append((experiment, unit, arm, "desktop", None))
    return spark.createDataFrame(rows, "experiment_id string, unit_id long, arm string, segment string, converted int")


def report(spark, arms, **kw):
    pairs = ex.pair_with_control(ex.arm_summary(outcomes(spark, arms, **kw)), None)
    return ex.experiment_report(pairs).collect()


@pytest.mark.parametrize(
    "a,b,z,p,lo,hi,h,power,grid",
    [
        ((200, 2000), (250, 2000), 2.501955, 0.006175, 0.005431, 0.044569, 0.079233, 0.805303, 2100),
        ((100, 1000), (105, 1000), 0.368617, 0.356206, -0.021585, 0.031585, 0.016486, 0.100941, None),
        ((120, 1000), (300, 3000), -1.786712, 0.963008, -0.042824, 0.002824, -0.063982, 0.001051, None),
    ],
)
def test_worked_cases(spark, a, b, z, p, lo, hi, h, power, grid):
    (row,) = report(spark, {"A": a, "B": b})
    assert row.z_score == pytest.approx(z, abs=1e-6)
    assert row.p_value == pytest.approx(p, abs=1e-6)
    assert row.ci_low == pytest.approx(lo, abs=1e-6)
    assert row.ci_high == pytest.approx(hi, abs=1e-6)
    assert row.effect_size_h == pytest.approx(h, abs=1e-6)
    assert row.power == pytest.approx(power, abs=1e-6)
    assert row.min_sample_size == grid
    assert row.significant == (p < 0.05)


def test_degenerate_arms_give_nulls_not_nan(spark):
    for arms in ({"A": (0, 500), "B": (0, 500)}, {"A": (500, 500), "B": (500, 500)}):
        (row,) = report(spark, arms)
        assert row.z_score is None and row.p_value is None and row.significant is None
        assert row.effect_size_h == 0.0
    (row,) = report(spark, {"A": (0, 500), "B": (10, 500)})
    assert row.relative_improvement is None and row.relative_lift_percent is None
    assert row.absolute_lift_points == pytest.approx(2.0)


def test_missing_control_gives_no_comparison(spark):
    assert report(spark, {"B": (10, 100), "C": (12, 100)}) == []


def test_null_outcomes_are_not_users(spark):
    summary = ex.arm_summary(outcomes(spark, {"A": (3, 10)}, nulls=4)).collect()
    assert [(r.total_users, r.conversions, r.conversion_rate) for r in summary] == [(10, 3, 0.3)]


def test_swapping_arms_negates_z_and_h(spark):
    (ab,) = report(spark, {"A": (200, 2000), "B": (250, 2000)})
    (ba,) = report(spark, {"A": (250, 2000), "B": (200, 2000)})
    assert ba.z_score == pytest.approx(-ab.z_score)
    assert ba.effect_size_h == pytest.approx(-ab.effect_size_h)


def test_power_rises_with_sample_size(spark):
    pairs = ex.pair_with_control(ex.arm_summary(outcomes(spark, {"A": (100, 1000), "B": (120, 1000)})), None)
    curve = [r.power for r in ex.power_curve(pairs).orderBy("sample_size").collect()]
    assert len(curve) == 25
    assert all(x < y for x, y in zip(curve, curve[1:]))


def test_plan_control_label_and_three_arms(spark):
    log = outcomes(spark, {"control": (10, 100), "treatment": (20, 100), "extra": (5, 100)})
    plans = spark.createDataFrame([("exp", "t", "control", 3, 0.05, 0.8, 0.1, None, None)], PLANS_DDL)
    pairs = ex.pair_with_control(ex.arm_summary(log), plans).collect()
    assert sorted((r.control_arm, r.treatment_arm) for r in pairs) == [("control", "extra"), ("control", "treatment")]


def test_required_sample_size_is_smallest_reaching_n(spark):
    log = outcomes(spark, {"A": (200, 2000), "B": (250, 2000)})
    plans = spark.createDataFrame([("exp", "t", "A", 2, 0.05, 0.9, 0.1, None, None)], PLANS_DDL)
    pairs = ex.pair_with_control(ex.arm_summary(log), plans)
    (row,) = ex.required_sample_size(pairs, plans).collect()
    h = 2 * math.asin(math.sqrt(0.125)) - 2 * math.asin(math.sqrt(0.1))
    z_alpha = NormalDist().inv_cdf(0.95)

    def power(n):
        return NormalDist().cdf(h * math.sqrt(n / 2) - z_alpha)

    n = 2
    while power(n) < 0.9:
        n += 1
    assert row.required_n == n
    assert row.alpha == 0.05 and row.target_power == 0.9
    assert row.current_n == 2000 and row.enough is False


def test_required_sample_size_null_without_positive_effect(spark):
    pairs = ex.pair_with_control(ex.arm_summary(outcomes(spark, {"A": (250, 2000), "B": (200, 2000)})), None)
    (row,) = ex.required_sample_size(pairs, None).collect()
    assert row.required_n is None and row.enough is None


def test_stack_arms_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 0), (1, 0)], "unit_id long, converted int")
    b = spark.createDataFrame([(2, 1)], "unit_id long, converted int")
    rows = sorted(tuple(r) for r in ex.stack_arms({"A": a, "B": b}).collect())
    assert rows == [(1, 0, "A"), (1, 0, "A"), (2, 1, "B")]


def test_lift_decomposition_adds_up(spark):
    log = outcomes(spark, {"A": (10, 100), "B": (15, 100), "C": (5, 100)})
    rows = ex.lift_decomposition(ex.arm_summary(log), None).collect()
    for r in rows:
        assert r.base + r.lift == pytest.approx(r.total)
    assert {r.arm: r.lift for r in rows}["A"] == 0.0


def test_no_python_evaluation_in_plans(spark):
    pairs = ex.pair_with_control(ex.arm_summary(outcomes(spark, {"A": (10, 100), "B": (12, 100)})), None)
    plan = ex.experiment_report(pairs)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_required_sample_size_on_real_pairs_by_search(spark, request, which):
    from signalyard.plans import experiments as pe

    data = request.getfixturevalue(which)
    pairs = {(r.experiment_id, r.treatment_arm): r for r in pe.pair_with_control(spark, data).collect()}
    plans = {r.experiment_id: r for r in spark.read.parquet(f"{data}/experiment_plans.parquet").collect()}
    for row in pe.required_sample_size(spark, data).collect():
        pair = pairs[(row.experiment_id, row.treatment_arm)]
        plan = plans.get(row.experiment_id)
        alpha, target = (plan.alpha, plan.target_power) if plan else (0.05, 0.8)
        assert (row.alpha, row.target_power) == (alpha, target)
        if pair.control_users == 0 or pair.treatment_users == 0:
            assert row.required_n is None
            continue
        pa = pair.control_conversions / pair.control_users
        pb = pair.treatment_conversions / pair.treatment_users
        h = 2 * math.asin(math.sqrt(pb)) - 2 * math.asin(math.sqrt(pa))
        if h <= 0:
            assert row.required_n is None
            continue
        z_alpha = NormalDist().inv_cdf(1 - alpha)
        x = 2 * ((z_alpha + NormalDist().inv_cdf(target)) / h) ** 2
        # Search outwards from the closed form for the smallest n reaching the target.
        n = max(2, math.ceil(x) - 3)
        while NormalDist().cdf(h * math.sqrt(n / 2) - z_alpha) < target:
            n += 1
        assert row.required_n == n, (row.experiment_id, row.treatment_arm)
        assert row.current_n == pair.control_users


def test_relative_improvement_by_hand(spark):
    counts = [("x", "A", 8, 2), ("x", "B", 8, 3), ("x", "C", 4, 0), ("dead", "A", 4, 0), ("dead", "B", 4, 1)]
    log = [(e, i, arm, int(i < conversions)) for e, arm, users, conversions in counts for i in range(users)]
    summary = ex.arm_summary(spark.createDataFrame(log, "experiment_id string, unit_id long, arm string, converted int"))
    got = {(r.experiment_id, r.arm): r.relative_improvement for r in ex.relative_improvement(summary, None).collect()}
    assert got == {("x", "A"): 0.0, ("x", "B"): 0.5, ("x", "C"): -1.0, ("dead", "A"): None, ("dead", "B"): None}
