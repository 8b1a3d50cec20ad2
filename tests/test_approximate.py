"""Approximate reports stay within their stated error bounds, checked by brute force."""

import pytest
from pyspark.sql import functions as F

from signalyard.operators import names as nm
from signalyard.plans import marketing as pm
from signalyard.plans import names as pn


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unique_users_within_five_percent(spark, request, which):
    data = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in pm.unique_users_by_campaign(spark, data).collect()}
    approx = {r[0]: r[1] for r in pm.approx_unique_users_by_campaign(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unique_names_within_five_percent(spark, request, which):
    data = request.getfixturevalue(which)
    exact = {(r.year, r.sex): r.unique_names for r in pn.yearly_name_stats(spark, data).collect()}
    approx = {(r.year, r.sex): r.approx_unique_names for r in pn.approx_unique_names_by_year(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_revenue_quantiles_within_rank_bound(spark, request, which):
    data = request.getfixturevalue(which)
    attributed = pm.attribute_purchases(spark, data).where(F.col("revenue").isNotNull())
    values: dict = {}
    for channel, revenue in attributed.select("channel", "revenue").collect():
        values.setdefault(channel, []).append(revenue)
    result = pm.revenue_quantiles_by_channel(spark, data).collect()
    assert {r.channel for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r.channel])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ordered
            positions = [i + 1 for i, x in enumerate(ordered) if x == v]
            # Ranks move in steps of 1/n, so a small channel cannot be closer than that.
            assert any(abs(p / len(ordered) - q) <= max(0.01, 1 / len(ordered)) for p in positions)
        assert r.p50 <= r.p90 <= r.p99


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_names_within_bounds(spark, request, which):
    data = request.getfixturevalue(which)
    totals: dict = {}
    for r in nm.name_totals(pn.silver(spark, data)).collect():
        totals.setdefault((r.year, r.sex), {})[r.first_name] = r.total_count
    got: dict = {}
    for r in pn.approx_top_names_by_year(spark, data).collect():
        got.setdefault((r.year, r.sex), []).append(r)
    assert got.keys() == totals.keys()
    for key, rows in got.items():
        counts = totals[key]
        births = sum(counts.values())
        assert [r.approx_rank for r in sorted(rows, key=lambda r: r.approx_rank)] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(counts))
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        for r in rows:
            assert abs(r.estimated_births - counts[r.first_name]) <= 0.001 * births
            assert counts[r.first_name] >= tenth - 0.002 * births


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_conversion_lag_quantiles_are_lags_within_rank_bound(spark, request, which):
    data = request.getfixturevalue(which)
    pairs = pm.attribute_purchases(spark, data).where(
        F.col("purchase_timestamp").isNotNull() & F.col("click_timestamp").isNotNull()
    )
    lags: dict = {}
    for channel, click_ts, bought in pairs.select("channel", "click_timestamp", "purchase_timestamp").collect():
        lags.setdefault(channel, []).append((bought - click_ts).total_seconds() / 3600.0)
    result = pm.conversion_lag_by_channel(spark, data).collect()
    assert {r.channel for r in result} == set(lags)
    for r in result:
        ordered = sorted(lags[r.channel])
        n = len(ordered)
        assert r.purchases == n
        assert r.within_1_day == pytest.approx(sum(x <= 24 for x in ordered) / n)
        assert r.within_7_days == pytest.approx(sum(x <= 168 for x in ordered) / n)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            close = [i + 1 for i, x in enumerate(ordered) if abs(x - v) < 1e-6]
            assert close, (r.channel, q, v)
            assert any(abs(p / n - q) <= max(0.01, 1 / n) for p in close)
