"""Properties the feature job must keep whatever the data layout."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from actigrid.params import GridParams
from actigrid.plans import queries as q
from actigrid.plans.feature_table import feature_table, labelled_samples


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(r[i]) for i in key))


def _same(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
            else:
                assert x == y


def test_chunk_size_does_not_change_labels(spark, data_root):
    medium_dir = data_root + "/sf0.1"
    samples = q.samples_with_repeats(spark, medium_dir)
    events = q.events_typed(spark, medium_dir)
    cols = ["series_id", "step", "daily_step", "day_index", "dayofweek", "target", "target_sw",
            "diff_anglez", "mask", "pos", "n_rows"]
    coarse = labelled_samples(samples, events, GridParams()).select(*cols)
    fine = labelled_samples(samples, events, GridParams(chunk_steps_override=1000, chunk_nights=1)).select(*cols)
    _same(_rows(coarse, [0, 1]), _rows(fine, [0, 1]))


def test_input_order_and_partitioning_do_not_matter(spark, small_dir):
    samples = q.samples_with_repeats(spark, small_dir)
    events = q.events_typed(spark, small_dir)
    base = feature_table(samples, events)
    shuffled = feature_table(samples.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5)),
                             events.repartition(3, F.rand(seed=1)))
    _same(_rows(base, [1, 0]), _rows(shuffled, [1, 0]))


def test_a_recording_does_not_depend_on_others(spark, small_dir):
    samples = q.samples_with_repeats(spark, small_dir)
    events = q.events_typed(spark, small_dir)
    sid = sorted(r[0] for r in samples.select("series_id").distinct().collect())[0]
    alone = feature_table(samples, events, series=[sid])
    together = feature_table(samples, events).where(F.col("series_id") == sid)
    _same(_rows(alone, [1, 0]), _rows(together, [1, 0]))


def test_grid_bounds_and_component_identity(spark, medium_dir):
    grid = q._slots(spark, medium_dir)
    days = grid.groupBy("series_id").agg(F.count_distinct("day_index").alias("d"))
    bad_repeat = (grid.join(days, "series_id")
                  .where((F.col("anglez_numrepeat") < -1) | (F.col("anglez_numrepeat") > F.col("d") - 1)).count())
    assert bad_repeat == 0
    comp = q.accel_components(spark, medium_dir).join(q.whole_day_grid(spark, medium_dir), ["series_id", "index"])
    worst = comp.select(F.max(F.abs(F.col("axay") ** 2 + F.col("az") ** 2 - (F.col("enmo") + 1) ** 2))).first()[0]
    assert worst < 1e-9


def test_contiguous_recording_pads_to_whole_days(spark, small_dir):
    per_day = q.whole_day_grid(spark, small_dir).groupBy("series_id", "day_index").count()
    gaps = q.step_gaps(spark, small_dir).select("series_id").distinct()
    counts = per_day.join(gaps, "series_id", "left_anti").select("count").distinct().collect()
    assert [r[0] for r in counts] == [17280]


def test_runs_do_not_depend_on_chunk_edges(spark, medium_dir):
    from actigrid.operators import reports
    tiny = GridParams(chunk_steps_override=97)
    labels = q.sleep_state_labels(spark, medium_dir)
    samples = q.samples_typed(spark, medium_dir)
    for build, key in ((lambda p: reports.sleep_bouts(labels, p), [0, 1]),
                       (lambda p: reports.reading_dropouts(samples, p), [0, 1])):
        _same(_rows(build(GridParams()), key), _rows(build(tiny), key))


def test_nonwear_runs_do_not_depend_on_chunk_edges(spark, data_root):
    from actigrid.operators import reports
    grid = q._slots(spark, data_root + "/sf0.1").checkpoint()
    coarse = _rows(reports.nonwear_periods(grid, GridParams()), [0, 1])
    assert coarse
    _same(coarse, _rows(reports.nonwear_periods(grid, GridParams(chunk_steps_override=97)), [0, 1]))
