"""Hand-derived cases for the clock, event imputation, proximity bands, grid and scaling."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from actigrid.operators.events import imputed_events
from actigrid.operators.grid import pad_to_whole_days
from actigrid.plans.feature_table import labelled_samples
from actigrid.operators.samples import label_samples
from actigrid.operators.slots import slot_stage
from actigrid.params import GridParams
from actigrid.sources.tables import EVENTS_SCHEMA, SAMPLES_SCHEMA, type_events, type_samples

START = dt.datetime(2024, 1, 14, 15, 30, 0)  # a Sunday


def local(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S") + "-0500"


def samples_df(spark, steps, anglez=None, start=START, step_seconds=5, sid="s1", enmo=None):
    rows = []
    for i, s in enumerate(steps):
        a = anglez[i] if anglez is not None else 0.0
        e = enmo[i] if enmo is not None else 0.0
        rows.append((sid, s, local(start + dt.timedelta(seconds=step_seconds * s)), a, e))
    return type_samples(spark.createDataFrame(rows, SAMPLES_SCHEMA))


def events_df(spark, rows, start=START, step_seconds=5):
    out = []
    for sid, night, event, step in rows:
        ts = local(start + dt.timedelta(seconds=step_seconds * step)) if step is not None else None
        out.append((sid, night, event, step, ts))
    return type_events(spark.createDataFrame(out, EVENTS_SCHEMA))


def test_clock_follows_steps_from_first_time(spark):
    steps = [0, 6119, 6120, 109799, 109800]
    got = {r["step"]: (r["daily_step"], r["dayofweek"]) for r in
           label_samples(samples_df(spark, steps), None).collect()}
    assert got == {0: (11160, 6), 6119: (17279, 6), 6120: (0, 7), 109799: (17279, 12), 109800: (0, 6)}


def test_unscored_nights_collapse_to_one_marker(spark):
    ev = events_df(spark, [("s1", 1, "onset", 5400), ("s1", 1, "wakeup", 11160),
                           ("s1", 2, "onset", None), ("s1", 2, "wakeup", None),
                           ("s1", 3, "onset", None), ("s1", 3, "wakeup", None),
                           ("s1", 4, "onset", 57240), ("s1", 4, "wakeup", 63000)])
    rows = {(r["night"], r["event"]): (r["target"], r["step2"]) for r in imputed_events(ev).collect()}
    assert rows == {(1, "onset"): (0, 5400), (1, "wakeup"): (1, 11160), (2, "onset"): (-1, 12600),
                    (3, "wakeup"): (1, 55800), (4, "onset"): (0, 57240), (4, "wakeup"): (1, 63000)}


def proximity(spark, event_steps, params=GridParams()):
    rows = [("s1", 1, "onset" if i % 2 == 0 else "wakeup", s) for i, s in enumerate(event_steps)]
    labelled = labelled_samples(samples_df(spark, list(range(2000))), events_df(spark, rows), params)
    return {r["step"]: r["target_sw"] for r in labelled.collect()}


def test_scores_do_not_depend_on_chunk_edges(spark):
    # chunks of 97 steps put many band edges in other chunks than their event
    steps = [1000, 1005, 1100, 1500]
    assert proximity(spark, steps, GridParams(chunk_steps_override=97)) == proximity(spark, steps)


def test_isolated_event_scores(spark):
    sw = proximity(spark, [1000])
    assert [sw[s] for s in (999, 1000, 1001, 1002, 1012, 1013, 1036, 1037, 640, 1360)] == \
        [11, 11, 11, 10, 10, 9, 9, 8, 1, 1]
    assert sw[639] is None and sw[1361] is None
    scored = [v for v in sw.values() if v is not None]
    assert len(scored) == 721 and sum(scored) == 3109


def test_overlapping_events_add_and_same_band_counts_once(spark):
    sw = proximity(spark, [1000, 1100])
    assert (sw[1000], sw[1050], sw[1100]) == (17, 16, 17)
    assert proximity(spark, [1000, 1005])[950] == 8


def test_band_lost_at_series_edge(spark):
    sw = proximity(spark, [100])
    assert sw[0] is None and sw[9] is None and sw[10] == 7 and sw[100] == 11


def test_padding_repeats_and_slot_statistics(spark):
    params = GridParams(step_seconds=21600)
    start = dt.datetime(2024, 1, 14, 6, 0, 0)
    anglez = [10.0, 20.0, 30.0, 5.0, 10.0, 25.0, None, 7.0, 10.0, 20.0]
    s = samples_df(spark, list(range(10)), anglez, start=start, step_seconds=21600)
    grid = pad_to_whole_days(labelled_samples(s, None, params), params)
    rows = {r["index"]: r for r in slot_stage(grid, None, params).collect()}
    assert sorted(rows) == list(range(12))
    expect = {  # index: (step, diff, mask, counter, numrepeat, daycounter, nancounter, daymean, daystd)
        0: (0, 0, 0, 0, -1, 0, 0, 12.5, 12.5), 1: (0, 0, 1, 1, 2, 3, 1, None, None),
        2: (1, 10, 1, 1, 1, 3, 1, 15, 0), 3: (2, 10, 1, 1, 0, 1, 0, 10, 0),
        4: (3, 25, 1, 1, 0, 2, 0, 12.5, 12.5), 5: (4, 5, 1, 2, 2, 3, 2, None, None),
        6: (5, 15, 1, 2, 0, 3, 1, 15, 0), 7: (6, 0, 0, 1, -1, 0, 0, 10, 0),
        8: (7, 0, 1, 2, 0, 2, 0, 12.5, 12.5), 9: (8, 3, 1, 3, 2, 3, 3, None, None),
        10: (9, 10, 1, 3, 1, 3, 2, 15, 0), 11: (0, 0, 0, 0, -1, 0, 0, 10, 0)}
    for index, e in expect.items():
        r = rows[index]
        got = (r["step"], r["diff_anglez"], r["mask"], r["anglez_counter"], r["anglez_numrepeat"],
               r["anglez_daycounter"], r["anglez_nancounter"], r["anglez_daymean"], r["anglez_daystd"])
        for g, x in zip(got, e):
            assert (g is None and x is None) or (g is not None and x is not None and math.isclose(g, x)), (index, got, e)
