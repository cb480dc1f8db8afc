"""Clock offset changes on a hand-built recording that crosses a daylight-saving switch."""

from __future__ import annotations

import datetime as dt

from actigrid.operators.reports import clock_offset_changes
from actigrid.params import GridParams
from actigrid.sources.tables import SAMPLES_SCHEMA


def test_one_row_where_the_offset_changes(spark):
    times = ["2018-03-11T01:59:50-0500", "2018-03-11T01:59:55-0500", "2018-03-11T03:00:00-0400", "2018-03-11T03:00:05-0400"]
    rows = [("a", step, time, 1.0, 0.0) for step, time in enumerate(times)]
    samples = spark.createDataFrame([*rows, rows[2], ("b", 0, times[0], 1.0, 0.0)], SAMPLES_SCHEMA)
    for params in (GridParams(), GridParams(chunk_steps_override=2)):  # inside a chunk, and at its edge
        found = [tuple(r) for r in clock_offset_changes(samples, params).collect()]
        assert found == [("a", 2, dt.datetime(2018, 3, 11, 3, 0), -300, -240)]
