"""Similar days against comparing every pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from actigrid.operators.similar_days import day_profiles, similar_days
from actigrid.params import GridParams


def recorded_days(count: int) -> pd.DataFrame:
    """Days with one or two active stretches at times of their own and some noise; a third of them belongs to one recording."""
    draw, hours = np.random.default_rng(6), np.arange(24)
    bump = lambda: np.exp(-(((hours - draw.uniform(6, 22, (count, 1)) + 12) % 24 - 12) / draw.uniform(1, 4, (count, 1))) ** 2)
    x = bump() + draw.random((count, 1)) * bump() + draw.normal(0, 0.05, (count, 24))
    x[:40] = x[40]  # the same day over and over
    x -= x.mean(1, keepdims=True)
    series = [f"s{i}" if i else "hot" for i in np.where(draw.random(count) < 0.33, 0, draw.integers(1, 60, count))]
    return pd.DataFrame({"source": "t", "series_id": series, "day_index": np.arange(count), "profile": (x / np.linalg.norm(x, axis=1, keepdims=True)).tolist()})


@pytest.mark.parametrize("count,cell_days,least", [(300, 2048, 1.0), (8000, 100, 0.9)])
def test_most_similar_days_are_found(spark, count, cell_days, least):
    days = recorded_days(count)
    found = similar_days(spark.createDataFrame(days, "source string, series_id string, day_index long, profile array<double>"), cell_days).toPandas()
    profiles, series = np.stack(days["profile"]), days["series_id"].to_numpy()
    exact = profiles @ profiles.T
    exact[series[:, None] == series] = -np.inf
    assert len(found) == 5 * count and not found.duplicated(["day_index", "other_day"]).any() and not found.duplicated(["day_index", "rank"]).any()
    similar = exact[found["day_index"], found["other_day"]]
    assert np.allclose(similar, found["similarity"])
    assert (found.sort_values(["day_index", "rank"]).groupby("day_index")["similarity"].diff().fillna(0) <= 0).all()
    fifth = np.sort(exact, 1)[:, -5]
    assert (similar >= fifth[found["day_index"]] - 1e-9).mean() >= least


def test_profiles_of_whole_days_only(spark):
    params = GridParams(step_seconds=1800)
    enmo = {0: [h / 10 for h in range(48)], 1: [0.3] * 48, 2: [0.1] * 47, 3: [float("nan"), 9.0, *[0.0] * 46], 4: [None, None, *[1.0] * 46]}
    rows = [("a", day, slot, value) for day, values in enmo.items() for slot, value in enumerate(values)]
    found = {r.day_index: r.profile for r in day_profiles(spark.createDataFrame(rows, "series_id string, day_index long, daily_step long, enmo double"), params).collect()}
    assert set(found) == {0, 3}
    x = np.log1p(np.array(enmo[0])).reshape(24, 2).mean(1)
    assert np.allclose(found[0], (x - x.mean()) / np.linalg.norm(x - x.mean()))
    assert similar_days(spark.createDataFrame([], "source string, series_id string, day_index long, profile array<double>")).count() == 0
