"""Copied stretches against a plain search that keeps every window."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from actigrid.operators.copies import copied_stretches, sliding_min
from actigrid.params import GridParams
from actigrid.plans import queries as q


def expected(samples) -> set[tuple]:
    recordings: dict[tuple, dict] = defaultdict(dict)
    for source, series, step, angle in samples:
        recordings[source, series][step] = angle
    places, copied = defaultdict(list), {}
    for recording, angle in recordings.items():
        finite = {s: v + 0.0 for s, v in angle.items() if v is not None and math.isfinite(v)}
        for step in finite:
            window = [finite.get(s) for s in range(step, step + 180)]
            if None not in window and len(set(window)) > 1:
                places[np.array(window).tobytes()].append((*recording, step))
    for same in places.values():
        same.sort()
        for place in same if len(same) > 1 else ():
            copied[place] = len(same) - 1, same[1] if place == same[0] else same[0]
    rows, end = set(), None
    for source, series, step in [*sorted(copied), (None, None, 0)]:
        if end and [source, series] == end[:2] and step <= end[3] + 1:
            end[3] = step + 179
            continue
        if end:
            rows.add((*end, *copied[tuple(end[:3])][:1], *copied[tuple(end[:3])][1]))
        end = [source, series, step, step + 179]
    return rows


def check(found, rows) -> None:
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == rows


@pytest.mark.parametrize("chunk_steps", [0, 200, 333])
def test_planted_copies_at_other_times(spark, chunk_steps):
    """Copies of copies, across chunk edges, with gaps, missing readings, zeros of both signs and still stretches."""
    draw = np.random.default_rng(4)
    line = {r: draw.normal(size=1500).round(2).tolist() for r in (("b", "x"), ("a", "x"), ("a", "y"), ("c", "z"))}
    one, two, three, four = line.values()
    two[700:1000] = one[150:450]
    three[31:231] = one[200:400]  # part of the same block once more
    four[400:579] = one[900:1079]  # one sample too short
    four[800:980] = one[1100:1280]
    one[500:700] = [3.0] * 200  # lying still is no copy
    four[1000:1200] = [3.0] * 200
    for row, zero in ((two, 0.0), (four, -0.0)):
        row[1250:1450] = [zero, 1.5] * 100  # repeats itself at every second step
    rows = [(*r, step, value) for r, values in line.items() for step, value in enumerate(values)]
    rows = [r for r in rows if r[:3] != ("a", "x", 850)]  # a step that was not delivered
    rows = [(*r[:3], None) if r[:3] == ("a", "y", 40) else (*r[:3], math.nan) if r[:3] == ("b", "x", 1290) else r for r in rows]
    df = spark.createDataFrame(rows + rows[:300], "source string, series_id string, step long, anglez float").repartition(5)
    truth = expected([tuple(r) for r in df.collect()])
    assert len(truth) >= 6
    check(copied_stretches(df, GridParams(chunk_steps_override=chunk_steps)), truth)


def test_replayed_recordings(spark, medium_dir):
    truth = expected([(t, r.series_id, r.step, r.anglez) for t in q.ALL_SAMPLE_TABLES for r in q.raw_samples(spark, medium_dir, t).collect()])
    assert {r[0] for r in truth} >= {"replay_samples", "trial_samples"}
    check(q.copied_stretches(spark, medium_dir), truth)


def test_no_samples(spark):
    assert copied_stretches(spark.createDataFrame([], "source string, series_id string, step long, anglez float")).count() == 0


def test_sliding_min():
    values = np.random.default_rng(1).integers(0, 99, 50)
    for width in (1, 2, 7, 8, 50):
        assert sliding_min(values, width).tolist() == [values[i:i + width].min() for i in range(51 - width)]
