"""Stopping boundaries for a test that is looked at several times.

An error budget grows with the information gathered, by a spending function of
the O'Brien-Fleming type. Each look spends what has become available since the
last one, and its boundary is the z-score that has just that chance of being
reached for the first time when there is no effect.

The chance is integrated look by look. With ``t`` the share of information,
``z * sqrt(t)`` moves by independent normal steps, so its density below all
boundaries so far is the last density folded with one normal step.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

LEAST_SPENT = 1e-4  # a look with less to spend gets no boundary
NORMAL = NormalDist()
FAR = 8.0  # standard deviations below which nothing is left to integrate
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(8)
_erfc = np.frompyfunc(math.erfc, 1, 1)


def error_budget(information: float, alpha: float) -> float:
    """The share of ``alpha`` that may be spent by the time ``information`` (0 to 1) is there."""
    if information <= 0 or alpha <= 0:
        return 0.0
    return 2 - 2 * NORMAL.cdf(NORMAL.inv_cdf(1 - alpha / 2) / math.sqrt(information))


def _density(points: np.ndarray, mean: np.ndarray, deviation: float) -> np.ndarray:
    return np.exp(-0.5 * ((points - mean) / deviation) ** 2) / (deviation * math.sqrt(2 * math.pi))


class SurvivingPaths:
    """Where tests stand that have not crossed any boundary, as masses at points of ``z * sqrt(t)``."""

    def __init__(self) -> None:
        self.information = 0.0
        self.places, self.masses = np.zeros(1), np.ones(1)
        self.last: tuple[np.ndarray, np.ndarray, float, float] | None = None

    def _spread(self, step: float) -> None:
        """Turn the density left by the last look into masses, close enough for a step of this deviation."""
        if self.last is None:
            return
        places, masses, deviation, end = self.last
        start = -FAR * math.sqrt(self.information)
        panels = max(1, math.ceil((end - start) / (2 * min(step, deviation))))
        half = (end - start) / panels / 2
        middles = start + half * (2 * np.arange(panels) + 1)
        self.places = (middles[:, None] + half * NODES).ravel()
        density = _density(self.places[:, None], places, deviation) @ masses
        self.masses = density * np.tile(half * NODE_WEIGHTS, panels)

    def boundary(self, information: float, chance: float) -> float:
        """The z-score reached at ``information`` with this chance; those that reach it leave."""
        step = math.sqrt(information - self.information)
        self._spread(step)

        def reaching(place: float) -> float:
            return float(self.masses @ (0.5 * _erfc((place - self.places) / (step * math.sqrt(2)))).astype(float))

        low, high = -FAR * math.sqrt(information), 2 * FAR * math.sqrt(information)
        place = math.sqrt(information) * NORMAL.inv_cdf(1 - chance)
        for _ in range(100):
            excess = reaching(place) - chance
            low, high = (place, high) if excess > 0 else (low, place)
            if abs(excess) <= 1e-9 * chance or high - low < 1e-12:
                break
            slope = float(_density(np.array(place), self.places, step) @ self.masses)
            place = place + excess / slope if slope > 0 else low
            if not low < place < high:
                place = (low + high) / 2
        self.last = (self.places, self.masses, step, place)
        self.information = information
        return place / math.sqrt(information)


def spending_boundaries(information: list[float | None], alpha: float) -> list[tuple[float, float | None]]:
    """``(alpha spent so far, boundary)`` for each look, given the share of information at each in order.

    A look whose information is unknown, or that has less than ``LEAST_SPENT``
    to spend, has no boundary and leaves its budget to the next.
    """
    paths, spent, looks = SurvivingPaths(), 0.0, []
    for share in information:
        chance = 0.0 if share is None or math.isnan(share) else error_budget(share, alpha) - spent
        if chance < LEAST_SPENT:
            looks.append((spent, None))
            continue
        spent += chance
        looks.append((spent, paths.boundary(share, chance)))
    return looks
