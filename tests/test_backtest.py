"""Detection backtest: matching by hand, and average precision on scored recordings."""

from __future__ import annotations

import os

import pandas as pd

from actigrid.plans import queries as q
from actigrid.plans.backtest import average_precision, match, scored_events


def test_surest_candidate_takes_the_nearest_free_event():
    events = pd.DataFrame({"step": [100, 140, 900], "score": [None] * 3})
    found = pd.DataFrame({"step": [120, 121, 122, 1300], "score": [0.9, 0.8, 0.7, 0.6]})
    rows = pd.concat([events, found]).assign(series_id="a", event="onset", within=360)
    hits = match(rows).set_index("step")["hit_step"]
    assert hits[120] == 100  # equally near to 140: the earlier one
    assert hits[121] == 140
    assert hits.isna()[122] and hits.isna()[1300]


def test_precision_of_candidates_in_unseen_recordings(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    found = q.event_detection_backtest(spark, data_dir).checkpoint()
    truth = scored_events(q.events_typed(spark, data_dir), q.samples_typed(spark, data_dir)).collect()
    precision = {(r.event, r.within): r.average_precision
                 for r in average_precision(found, spark.createDataFrame(truth)).collect()}
    for kind in ("onset", "wakeup"):
        events = sum(e.event == kind for e in truth)
        ranked = sorted((r for r in found.collect() if r.event == kind), key=lambda r: (-r.score, r.series_id, r.step))
        hits, total = 0, 0.0
        for place, row in enumerate(ranked, 1):
            if row.hit_step is not None:
                hits += 1
                total += hits / place
        assert abs(total / events - precision[kind, 360]) < 1e-9
        assert precision[kind, 360] >= 0.5
