"""Stopping boundaries: published values, an independent integration, and looks counted by hand."""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pytest

from signalyard.functions.sequential import error_budget, spending_boundaries
from signalyard.operators.sequential import sequential_boundaries

PHI = NormalDist()


def crossing_chances(information, boundaries, points=12_001):
    """Chance to cross each boundary first, by folding densities on an even grid."""
    grid = np.linspace(-9, 9, points)
    width, density, before, chances = grid[1] - grid[0], None, 0.0, []
    for share, boundary in zip(information, boundaries):
        if boundary is None:
            continue
        step = np.sqrt(share - before)
        if density is None:
            density = np.exp(-0.5 * (grid / step) ** 2) / step / np.sqrt(2 * np.pi)
        else:
            kernel = np.exp(-0.5 * (grid / step) ** 2) / step / np.sqrt(2 * np.pi)
            size = 1 << (2 * points).bit_length()
            folded = np.fft.irfft(np.fft.rfft(density, size) * np.fft.rfft(kernel, size), size)
            density = folded[points // 2 : points // 2 + points] * width
        end = boundary * np.sqrt(share)
        cell = np.clip((grid + width / 2 - end) / width, 0, 1)  # the part of each cell beyond the boundary
        chances.append(float((density * cell).sum() * width))
        density, before = density * (1 - cell), share
    return chances


def test_published_boundaries_of_five_even_looks():
    found = [b for _, b in spending_boundaries([0.2, 0.4, 0.6, 0.8, 1.0], 0.025)]
    assert found[0] is None and found[1:] == pytest.approx([3.3569, 2.6803, 2.2898, 2.0310], rel=1e-4)


@pytest.mark.parametrize("alpha", [0.01, 0.05, 0.2])
@pytest.mark.parametrize("information", [[0.3, 0.31, 0.35, 0.9, 1.0], [i / 60 for i in range(1, 61)], [0.5, 0.5, None, 1.0, 1.0]])
def test_boundaries_spend_what_they_should(information, alpha):
    looks = spending_boundaries(information, alpha)
    boundaries = [b for _, b in looks]
    spent = [s for s, b in looks if b is not None]
    wanted = np.diff([0.0, *spent])
    # A boundary that is wrong by 0.1% moves its chance by more than this.
    assert crossing_chances(information, boundaries) == pytest.approx(wanted, rel=2e-3, abs=2e-7)
    assert spent[-1] == pytest.approx(alpha)
    assert all(s == pytest.approx(error_budget(t, alpha)) for t, (s, b) in zip(information, looks) if b is not None)


def test_nothing_to_spend():
    assert spending_boundaries([None, 0.01, 0.02], 0.05) == [(0.0, None)] * 3
    assert spending_boundaries([], 0.05) == []


def test_looks_of_a_small_experiment(spark):
    def rows(day, arm, conversions, users, experiment="x"):
        at = dt.datetime(2024, 3, day, 23, tzinfo=dt.timezone.utc)
        return [(experiment, i, arm, int(i < conversions), at) for i in range(users)]

    log = rows(1, "A", 1, 10) + rows(1, "B", 5, 10) + rows(3, "B", 9, 20) + rows(3, "A", 2, 10)
    log += [("x", 99, "A", None, dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc))]  # no outcome yet: not a look
    log += rows(1, "A", 1, 5, "unplanned") + rows(1, "B", 1, 5, "unplanned")
    outcomes = spark.createDataFrame(log, "experiment_id string, unit_id long, arm string, converted int, assigned_at timestamp")
    plans = spark.createDataFrame([("x", "A", 0.1)], "experiment_id string, control_arm string, alpha double")
    quotas = spark.createDataFrame(
        [(1, "north", "x", 30), (1, "north", "x", 30), (2, "south", "x", 20), (3, "east", "x", None)],
        "quota_id long, market string, experiment_id string, planned_users long",
    )
    got = {(r.experiment_id, r.look_date.day): r for r in sequential_boundaries(outcomes, plans, quotas).collect()}
    assert set(got) == {("x", 1), ("x", 3), ("unplanned", 1)}
    first, last, none = got["x", 1], got["x", 3], got["unplanned", 1]
    assert (first.information, last.information) == (0.4, 1.0)
    budget = 2 - 2 * PHI.cdf(PHI.inv_cdf(0.95) / 0.4**0.5)
    assert first.alpha_spent == pytest.approx(budget) and first.boundary == pytest.approx(PHI.inv_cdf(1 - budget))
    pooled = 6 / 20
    assert first.z_score == pytest.approx(0.4 / (pooled * (1 - pooled) * 0.2) ** 0.5)
    pooled = 17 / 50
    assert last.z_score == pytest.approx((14 / 30 - 3 / 20) / (pooled * (1 - pooled) * (1 / 20 + 1 / 30)) ** 0.5)
    assert last.alpha_spent == pytest.approx(0.1) and last.crossed and not first.crossed
    assert (none.information, none.boundary, none.alpha_spent, none.crossed) == (None, None, 0.0, False)
