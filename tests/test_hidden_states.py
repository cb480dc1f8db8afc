"""Awake probabilities against a plain forward and backward pass over each whole recording."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from actigrid.operators import hidden_states
from actigrid.params import GridParams
from actigrid.plans import queries as q


def symbol(change, mask):
    return sum(change >= level for level in (0.1, 0.3, 1, 3, 10)) if mask and math.isfinite(change) else None


def passes(symbols, changes, chances):
    """Chance of state 1 at each place, one place at a time."""
    seen = [np.ones(2) if s is None else chances[:, s] for s in symbols]
    forward, backward = [], [np.ones(2)]
    for i, chance in enumerate(seen):
        state = (forward[-1] @ changes if i else np.full(2, 0.5)) * chance
        forward.append(state / state.sum())
    for chance in reversed(seen[1:]):
        state = changes @ (chance * backward[-1])
        backward.append(state / state.sum())
    both = [f * b for f, b in zip(forward, reversed(backward))]
    return [b[1] / b.sum() for b in both]


def expected(spark, data_dir, change_of_unlabelled):
    targets = {(r.series_id, r.step): r.target for r in q.sleep_state_labels(spark, data_dir).collect()}
    recordings = defaultdict(list)
    for r in q.angle_change_mask(spark, data_dir).collect():
        recordings["accel_samples", r.series_id].append((r.step, symbol(r.diff_anglez, r.mask), targets[r.series_id, r.step]))
    counts, changes = np.ones((2, 6)), np.ones((2, 2))
    for rows in recordings.values():
        rows.sort()
        for place, (_, s, target) in enumerate(rows):
            if target in (0, 1):
                if s is not None:
                    counts[target, s] += 1
                if place + 1 < len(rows) and rows[place + 1][2] in (0, 1):
                    changes[target, rows[place + 1][2]] += 1
    for r in change_of_unlabelled:
        recordings["test_samples", r.series_id].append((r.step, symbol(r.diff_anglez, r.mask), None))
    chances, changes = counts / counts.sum(1, keepdims=True), changes / changes.sum(1, keepdims=True)
    return {(*key, step): p for key, rows in recordings.items() for rows in [sorted(rows, key=lambda r: r[0])]
            for (step, *_), p in zip(rows, passes([s for _, s, _ in rows], changes, chances))}


@pytest.mark.parametrize("chunk_steps", [0, 997])
def test_equals_one_pass_over_each_recording(spark, medium_dir, chunk_steps):
    """Where recordings are cut changes nothing."""
    params = GridParams(chunk_steps_override=chunk_steps)
    truth = expected(spark, medium_dir, q.movement(spark, medium_dir, q.UNLABELLED_TABLE).collect())
    rows = q.hidden_sleep_states(spark, medium_dir, params).collect()
    assert len(rows) == len(truth) and len({round(p, 2) for p in truth.values()}) > 10
    assert max(abs(r.p_awake - truth[r.source, r.series_id, r.step]) for r in rows) < 5.1e-5


def test_long_certain_stretches_stay_finite():
    matrices = np.array([[[0.9, 0.1], [1e-9, 1e-9]], [[1e-9, 1e-9], [0.1, 0.9]]])
    found = hidden_states.awake_probability(np.repeat([0, 1], 50_000), matrices, np.full(2, 0.5), np.full(2, 0.5))
    assert found[:49_990].max() < 0.01 and found[50_010:].min() > 0.99
