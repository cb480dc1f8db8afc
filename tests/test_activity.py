"""Daily periods and change points against plain versions, and planted ones found."""

from __future__ import annotations

import numpy as np
import pytest

from actigrid.operators import activity
from actigrid.params import DEFAULT_PARAMS
from actigrid.plans import queries as q


def test_waves_fit_as_well_as_least_squares():
    """On a recording with gaps, against numpy's own solver for every period."""
    draw = np.random.default_rng(5)
    step = np.flatnonzero(draw.random(60_000) < 0.7) + 4_000
    step = step[(step < 20_000) | (step > 31_000)]
    y = np.clip(0.3 + 0.2 * np.cos(2 * np.pi * (step / 720 - 3) / 24.6) + 0.1 * draw.normal(size=len(step)), 0, 5)
    found = activity.best_period(len(y), y.sum(), (y * y).sum(), activity.wave_sums(step, y, DEFAULT_PARAMS))
    fits = []
    for period in activity.PERIODS:
        angle = 2 * np.pi * step / 720 / period
        waves = np.stack([np.ones(len(y)), np.cos(angle), np.sin(angle)], 1)
        weights, rest = np.linalg.lstsq(waves, y)[:2]
        fits.append((1 - rest[0] / ((y - y.mean()) ** 2).sum(), -period, np.hypot(*weights[1:])))
    strength, period, height = max(fits)
    assert found == pytest.approx((-period, strength, height)) and abs(found[0] - 24.6) <= 0.2


def cheapest(x: np.ndarray) -> float:
    """Least cost of all cuttings, trying every start for every end."""
    price, cost = 2 * x.var() * np.log(len(x)), [0.0]
    for end in range(1, len(x) + 1):
        cost.append(min(cost[a] + ((x[a:end] - x[a:end].mean()) ** 2).sum() + price for a in range(end)))
    return cost[-1]


def test_cuts_are_the_cheapest_of_all():
    draw = np.random.default_rng(6)
    for size in (1, 2, 3, 40, 150):
        for _ in range(6):
            x = np.repeat(draw.normal(size=size), draw.integers(1, 9, size))[:size] + 0.2 * draw.normal(size=size)
            starts = activity.best_cuts(x)
            parts = np.split(x, starts[1:])
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * 2 * x.var() * np.log(size)
            assert starts[0] == 0 and cost == pytest.approx(cheapest(x))
    assert activity.best_cuts(np.full(9, 0.1)).tolist() == [0]
    assert activity.best_cuts(np.repeat([0.0, 5.0, 1.0], 50)).tolist() == [0, 50, 100]


def test_recordings(spark, large_dir):
    recordings = {(t, r.series_id) for t in q.ALL_SAMPLE_TABLES[:3] for r in q.raw_samples(spark, large_dir, t).select("series_id").distinct().collect()}
    periods = q.daily_period(spark, large_dir).collect()
    assert {(r.source, r.series_id) for r in periods} == recordings and len(periods) == len(recordings)
    known = [r for r in periods if r.period_hours]
    assert known and all(0 <= r.strength <= 1 and 18 <= r.period_hours <= 30 for r in known)
    stretches = q.activity_change_points(spark, large_dir).collect()
    assert len(stretches) > len({(r.source, r.series_id) for r in stretches}) > 10
    assert all(r.first_step <= r.last_step and r.blocks <= r.last_block - r.first_block + 1 for r in stretches)
