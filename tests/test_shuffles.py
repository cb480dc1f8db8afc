"""What each sample passes on its way through a plan: large tables are cut down, or summed up, before they are shuffled or sorted."""

from __future__ import annotations

import re

import pytest

from actigrid.operators.samples import attach_events
from actigrid.operators.sequence import ordered_scan
from actigrid.plans import queries as q


def _physical(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _above_samples(df, column: str = "step") -> list[list[str]]:
    """For each scan of the samples that reads `column`: the operators above it, the nearest first."""
    lines = _physical(df)
    depth = [re.search(r"[A-Za-z]", line).start() if re.search(r"[A-Za-z]", line) else 0 for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Scan parquet" in line and "accel_samples" in line and f"{column}#" in line.split("]")[0]:
            path, at = [], depth[i]
            for k in range(i - 1, -1, -1):
                if depth[k] < at:
                    path.append(lines[k][depth[k]:])
                    at = depth[k]
            found.append(path)
    assert found
    return found


def _first(path: list[str], what: str) -> int:
    return next((i for i, node in enumerate(path) if re.match(what, node)), len(path))


def test_chunks_of_numbers_are_summed_up_without_a_sort(spark):
    rows = spark.range(100).selectExpr("'a' AS series_id", "id AS step", "id div 10 AS chunk", "id % 7 AS x")
    scanned = ordered_scan(rows, ["series_id"], "chunk", ["step"], lag_cols=["x"], lead_cols=["x"], ffill_cols=["x"], first_cols=["x"])
    assert not [line for line in _physical(scanned) if "SortAggregate" in line]
    assert [r.prev_x for r in scanned.orderBy("step").collect()] == [None, *[i % 7 for i in range(99)]]


@pytest.mark.parametrize("job", [q.step_gaps, q.clock_offset_changes, q.reading_dropouts])
def test_repeats_are_dropped_where_the_scan_needs_the_samples(spark, small_dir, job):
    for path in _above_samples(job(spark, small_dir)):
        shuffle = path[_first(path, "Exchange")]
        assert "_chunk#" in shuffle and "step#" not in shuffle


def test_days_are_counted_before_they_get_labels(spark, small_dir):
    for path in _above_samples(q.series_days(spark, small_dir)):
        assert _first(path, r"HashAggregate\(keys=.*year#") < _first(path, "SortAggregate")


@pytest.mark.parametrize("job", [q.events_off_series])
def test_samples_without_an_event_are_not_shuffled(spark, small_dir, job):
    for path in _above_samples(job(spark, small_dir)):
        assert _first(path, r"BroadcastHashJoin.*Inner") < _first(path, "Exchange")


def test_all_branches_of_the_whole_day_grid_can_share_one_scan(spark, small_dir):
    scans = [line for line in _physical(q.whole_day_grid(spark, small_dir)) if "Scan parquet" in line and "accel_samples" in line]
    assert len(scans) > 1 and len({line[line.index("ReadSchema"):] for line in scans}) == 1


def test_slot_columns_of_the_feature_table_share_a_sort_and_come_before_text(spark, small_dir):
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        lines = _physical(q.sleep_feature_table(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    passes = [i for i, line in enumerate(lines) if re.search(r"Window \[.*\], \[series_id#\d+, daily_step#\d+L?\]", line)]
    assert passes and all("[day_index#" in lines[i] for i in passes)
    labels = [i for i, line in enumerate(lines) if "concat(ts_" in line]
    assert labels and max(labels) < passes[0]


def test_repeated_samples_keep_the_last_event_of_their_step(spark):
    samples = spark.sql("SELECT 'a' AS series_id, step, timestamp_ntz'2024-01-01 00:00:00' AS event_start, 1D AS anglez, 0D AS enmo "
                        "FROM VALUES (5L), (5L), (6L), (6L), (8L) AS t(step)")
    events = spark.sql("SELECT 'a' AS series_id, night, event, step2, target, 11 AS target_sw, timestamp_ntz'2024-01-01 01:00:00' AS event_end "
                       "FROM VALUES (1L, 'wakeup', 5L, 1), (1L, 'onset', 5L, 0), (2L, 'onset', 7L, 0), (2L, 'wakeup', 8L, 1) AS t(night, event, step2, target)")
    for whole_rows in (False, True):
        rows = attach_events(samples, events, whole_rows=whole_rows).orderBy("step").collect()
        assert [(r.step, r.ev_target) for r in rows] == [(5, 1), (6, None), (8, 1)]
