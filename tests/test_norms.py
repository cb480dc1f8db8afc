"""Norms merged study by study against exact figures of all samples."""

from __future__ import annotations

import numpy as np
import pandas as pd

from actigrid.operators import norms
from actigrid.session import scratch_path


def test_merged_studies_keep_their_bounds(spark):
    draw, folder, stored, studies = np.random.default_rng(4), scratch_path(spark, "norms-test"), None, []
    for study in range(4):
        n = 30_000
        rows = pd.DataFrame({"series_id": [f"s{study // 2}-{i}" for i in draw.integers(0, 40, n)], "daily_step": draw.integers(0, 1440, n),
                             "dayofweek": draw.integers(5, 9, n), "anglez": draw.permutation(n) * 1.0, "enmo": draw.exponential(0.1 + study, n).round(3)})
        rows.loc[:9, "enmo"] = [np.nan, np.inf] * 5
        rows.loc[10:19, ["series_id", "daily_step", "anglez"]] = ["s0-0", 5, -1.0]  # readings that repeat aren't genuine
        stored = norms.add_study(spark, spark.createDataFrame(rows), stored, f"{folder}/{study}")
        studies.append(rows.drop(index=range(20)))
    pooled = pd.concat(studies)
    pooled["weekday"], pooled["hour"] = pooled["dayofweek"] % 7, pooled["daily_step"] // 720
    found = {(row.weekday, row.hour): row for row in norms.activity_norms(spark.read.parquet(stored)).collect()}
    groups = dict(list(pooled.groupby(["weekday", "hour"])))
    assert found.keys() == groups.keys() and len(found) == 8
    for key, rows in groups.items():
        n, values = len(rows), np.sort(rows["enmo"])
        assert found[key].samples == n and abs(found[key].recordings / rows["series_id"].nunique() - 1) < 0.05
        for name, q in norms.QUANTILES.items():
            value = found[key][name]
            first, last = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert first <= last and first - 0.01 * n <= q * n <= last + 0.01 * n
