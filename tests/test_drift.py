"""Feature drift against exact shares of small columns."""

from __future__ import annotations

import math

import numpy as np

from actigrid.operators.drift import compare_features


def exact_distance(a: np.ndarray, b: np.ndarray) -> float:
    at = np.union1d(a, b)
    return float(np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max())


def test_distances_counts_and_means(spark):
    rng = np.random.default_rng(5)
    left = {"shifted": rng.normal(0, 1, 3000), "few_values": rng.integers(0, 3, 3000).astype(float), "apart": np.zeros(3000)}
    right = {"shifted": rng.normal(0.4, 1, 2000), "few_values": rng.integers(1, 4, 2000).astype(float), "apart": np.ones(2000)}

    def table(columns, odd):
        rows = [(1, *map(float, row), None) for row in zip(*columns.values(), strict=True)]
        return spark.createDataFrame([*rows, (1, odd, odd, odd, None), (0, 9.0, 9.0, 9.0, 9.0)],
                                     "mask int, shifted double, few_values double, apart double, empty double")

    a, b = table(left, math.nan), table(right, math.inf)
    names = [*left, "empty"]
    there, back = ({r.feature: r for r in compare_features(x, y, names).collect()} for x, y in ((a, b), (b, a)))
    for name in left:
        row = there[name]
        assert (row.labelled_rows, row.unlabelled_rows) == (3000, 2000)
        assert abs(row.labelled_mean - left[name].mean()) < 1e-9 and abs(row.unlabelled_mean - right[name].mean()) < 1e-9
        assert abs(row.distance - exact_distance(left[name], right[name])) < 0.01
        assert abs(row.distance - back[name].distance) < 1e-12
    assert there["apart"].distance == 1
    empty = there["empty"]
    assert (empty.labelled_rows, empty.labelled_mean, empty.distance) == (0, None, None)
