"""Named jobs over a data folder holding the recordings and the event log.

Every function takes (spark, data_dir) and returns a lazy DataFrame; data_dir holds
`accel_samples.parquet`, `sleep_events.parquet`, `test_samples.parquet` and, from a trial with
logged unworn stretches, `trial_samples.parquet` and `trial_nonwear.parquet`.  Each job reads the whole tables and lets Catalyst prune columns and push filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.functions.numeric import horizontal_accel, vertical_accel
from actigrid.functions.timeparse import wall_time
from actigrid.operators import activity, copies, hidden_states, nights, norms, reports
from actigrid.operators import similar_days as similar
from actigrid.operators.drift import compare_features
from actigrid.operators.events import event_intervals as _event_intervals
from actigrid.operators.events import impute_bounds, imputed_events as _imputed_events
from actigrid.operators.grid import day_label_columns
from actigrid.operators.proximity import AFTER, BEFORE, marked_samples
from actigrid.operators.samples import label_samples
from actigrid.operators.slots import slot_stage
from actigrid.params import DEFAULT_PARAMS, DEFAULT_STUDY_DAYS, GridParams
from actigrid.plans.feature_table import feature_table, labelled_samples, whole_day_grid as _whole_day_grid
from actigrid.session import checkpoint_root, scratch_path
from actigrid.sources.tables import (EVENTS_TABLE, NONWEAR_SCHEMA, NONWEAR_TABLE, REPLAY_TABLE, SAMPLES_TABLE,
                                     TRIAL_TABLE, UNLABELLED_TABLE, filter_series,
                                     read_raw_events, read_raw_samples, table_path, type_samples,
                                     typed_events, typed_samples)

P = DEFAULT_PARAMS
STUDY_TABLES = (SAMPLES_TABLE, UNLABELLED_TABLE, TRIAL_TABLE)
ALL_SAMPLE_TABLES = (SAMPLES_TABLE, UNLABELLED_TABLE, TRIAL_TABLE, REPLAY_TABLE)


# ---- inputs ---------------------------------------------------------------------------

def raw_samples(spark: SparkSession, data_dir: str, table: str = SAMPLES_TABLE) -> DataFrame:
    return read_raw_samples(spark, table_path(data_dir, table))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, EVENTS_TABLE))


def samples_with_repeats(spark: SparkSession, data_dir: str, table: str = SAMPLES_TABLE) -> DataFrame:
    return type_samples(raw_samples(spark, data_dir, table))


def samples_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed samples with wall-clock event_start."""
    return typed_samples(raw_samples(spark, data_dir))


def events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed events with wall-clock event_start."""
    return typed_events(raw_events(spark, data_dir))


def series_filter(spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Typed samples of the chosen recordings (all when ids is None)."""
    return filter_series(samples_typed(spark, data_dir), list(ids) if ids is not None else None)


# ---- events ---------------------------------------------------------------------------

def event_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _event_intervals(events_typed(spark, data_dir), P)


def event_bounds_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_bounds(event_intervals(spark, data_dir), P).select(
        "series_id", "night", "event", "step", "event_start", "event_end", "target", "offset")


def imputed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed_events(events_typed(spark, data_dir), P)


# ---- per-sample stage -----------------------------------------------------------------

def _labelled(spark: SparkSession, data_dir: str, with_events: bool = True) -> DataFrame:
    events = events_typed(spark, data_dir) if with_events else None
    return labelled_samples(samples_with_repeats(spark, data_dir), events, P)


def _clocked(spark: SparkSession, data_dir: str, table: str = SAMPLES_TABLE) -> DataFrame:
    return label_samples(samples_with_repeats(spark, data_dir, table), None, P)


def sample_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clocked(spark, data_dir).select("series_id", "step", "daily_step", "day_index", "dayofweek")


def angle_change_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clocked(spark, data_dir).select("series_id", "step", "diff_anglez", "mask")


def events_on_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = imputed_events(spark, data_dir)
    rows = label_samples(samples_with_repeats(spark, data_dir), imputed, P)
    return rows.select("series_id", "step", "event_start", "anglez", "enmo", "event_end",
                       F.col("ev_target").alias("target"), F.col("ev_sw").alias("target_sw"))


def sleep_state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = imputed_events(spark, data_dir)
    return label_samples(samples_with_repeats(spark, data_dir), imputed, P).select(
        "series_id", "step", "target")


def _bands(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    imputed = imputed_events(spark, data_dir)
    labelled, chunks = label_samples(samples_with_repeats(spark, data_dir), imputed, P, with_chunks=True)
    return marked_samples(labelled, chunks, side, P)


def proximity_bands_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bands(spark, data_dir, BEFORE)


def proximity_bands_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bands(spark, data_dir, AFTER)


def event_proximity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).select("series_id", "step", "target_sw")


# ---- grid -----------------------------------------------------------------------------

def _grid(spark: SparkSession, data_dir: str, labels: bool = False) -> DataFrame:
    """The whole-day grid; jobs that return no label leave the event log out of their plan."""
    events = events_typed(spark, data_dir) if labels else None
    return _whole_day_grid(samples_with_repeats(spark, data_dir), events, P, whole_rows=labels)


def whole_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir, labels=True).select(
        "series_id", "index", "day_index", "daily_step", "step", "event_start", "event_end",
        "anglez", "enmo", "dayofweek", "target", "target_sw", "diff_anglez", "mask")


def grid_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir).select("series_id", "index", "day", "month", "year")


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir).select("series_id", "index", *day_label_columns().keys())


def day_filter(spark: SparkSession, data_dir: str,
               days: Sequence[int] = DEFAULT_STUDY_DAYS) -> DataFrame:
    return (_grid(spark, data_dir).where(F.col("day").isin(list(days)))
            .select("series_id", "index", "day_index", "daily_step", "day", "month", "year"))


def series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_days(_grid(spark, data_dir))


def day_slot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_slot_matrix(_grid(spark, data_dir))


# ---- slot stage -----------------------------------------------------------------------

def _slots(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None, labels: bool = False,
           maxima: bool = False) -> DataFrame:
    return slot_stage(_grid(spark, data_dir, labels), tuple(days) if days is not None else None, P,
                      _grid(spark, data_dir) if maxima else None)


def slot_reading_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir).select("series_id", "index", "anglez_counter")


def cross_day_repeats(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return _slots(spark, data_dir, days).select("series_id", "index", "anglez_numrepeat")


def slot_coverage(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return _slots(spark, data_dir, days).select("series_id", "index", "anglez_daycounter")


def running_repeat_days(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return _slots(spark, data_dir, days).select("series_id", "index", "anglez_nancounter")


def validity_flags(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return _slots(spark, data_dir, days).select(
        "series_id", "index", "anglez_nanexist", "maybe_not_nan", "valid", "anglez_valid")


def slot_statistics(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return reports.slot_summary(_slots(spark, data_dir, days))


def slot_deviation(spark: SparkSession, data_dir: str, days: Sequence[int] | None = None) -> DataFrame:
    return _slots(spark, data_dir, days).select("series_id", "index", "anglez_dev", "anglez_dev_sqr")


def accel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir).select(
        "series_id", "index", horizontal_accel("anglez", "enmo").alias("axay"),
        vertical_accel("anglez", "enmo").alias("az"))


# ---- feature tables -------------------------------------------------------------------

def sleep_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table for every labelled recording and day."""
    return feature_table(samples_with_repeats(spark, data_dir), events_typed(spark, data_dir), P)


def reference_window_features(spark: SparkSession, data_dir: str, sid: str | None = None,
                              days: Sequence[int] = DEFAULT_STUDY_DAYS) -> DataFrame:
    """The feature table for one recording, cross-day steps over days of month 14-16.

    sid defaults to the recording with the most distinct samples on those days, found
    with one small aggregate; pass it explicitly to skip that lookup.
    """
    if sid is None:
        sid = study_recording(spark, data_dir, days)
    return feature_table(samples_with_repeats(spark, data_dir), events_typed(spark, data_dir), P,
                         days=days, series=[sid] if sid is not None else [])


def study_recording(spark: SparkSession, data_dir: str,
                    days: Sequence[int] = DEFAULT_STUDY_DAYS) -> str | None:
    """series_id with the most distinct steps on the given days of month (ties: smallest id)."""
    on_days = F.dayofmonth(wall_time("timestamp")).isin(list(days))
    row = (raw_samples(spark, data_dir).where(on_days).groupBy("series_id")
           .agg(F.count_distinct("step").alias("n"))
           .orderBy(F.col("n").desc(), F.col("series_id")).limit(1).collect())
    return row[0]["series_id"] if row else None


def inference_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table for unlabelled recordings: no events, so no labels attach."""
    return feature_table(samples_with_repeats(spark, data_dir, UNLABELLED_TABLE), None, P)


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n feature rows in recording and grid order.

    Every recording has a row at least, so only the first n recordings are built.
    """
    first = first_recordings(spark, data_dir, n)
    table = feature_table(samples_with_repeats(spark, data_dir), events_typed(spark, data_dir), P, series=first)
    return table.orderBy("series_id", "index").limit(n)


def first_recordings(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    """The n smallest ids of recordings with a usable sample."""
    ids = samples_with_repeats(spark, data_dir).select("series_id").distinct().orderBy("series_id").limit(n)
    return [row.series_id for row in ids.collect()]


# ---- validation -----------------------------------------------------------------------


def events_off_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.events_off_series(imputed_events(spark, data_dir), samples_with_repeats(spark, data_dir))


# ---- reports --------------------------------------------------------------------------

def clock_offset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clock_offset_changes(raw_samples(spark, data_dir), P)


def step_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.step_gaps(raw_samples(spark, data_dir), P)


def reading_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reading_dropouts(samples_with_repeats(spark, data_dir), P)


def unscored_night_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unscored_night_runs(events_typed(spark, data_dir), P)


def night_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.night_label_coverage(events_typed(spark, data_dir))


def nightly_sleep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nightly_sleep_summary(events_typed(spark, data_dir), P)


def sleep_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sleep_bouts(sleep_state_labels(spark, data_dir), P)


def daily_sleep_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = imputed_events(spark, data_dir)
    rows = label_samples(samples_with_repeats(spark, data_dir), imputed, P)
    return reports.daily_sleep_minutes(rows, P)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.series_summary(raw_samples(spark, data_dir), _clocked(spark, data_dir))


def nonwear_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nonwear_periods(_slots(spark, data_dir), P)


def nonwear_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a wear trial's logged unworn stretches show up as repeated readings."""
    grid = _whole_day_grid(samples_with_repeats(spark, data_dir, TRIAL_TABLE), None, P)
    logged = spark.read.schema(NONWEAR_SCHEMA).parquet(table_path(data_dir, NONWEAR_TABLE))
    return reports.nonwear_recall(slot_stage(grid, None, P), logged, P)


def _of_each_table(spark: SparkSession, data_dir: str, job) -> DataFrame:
    """A job's result on the clocked samples of each of three tables by itself; `source` names the table."""
    tables = [job(_clocked(spark, data_dir, table), P).select(F.lit(table).alias("source"), "*")
              for table in STUDY_TABLES]
    return reduce(DataFrame.unionByName, tables)


def daily_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each wearer's own day, near 24 hours."""
    return _of_each_table(spark, data_dir, activity.daily_period)


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady activity of every recording."""
    return _of_each_table(spark, data_dir, activity.activity_change_points)


def activity_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How active people are at each hour of the week, from a stored summary that the three studies are merged into in turn."""
    folder, stored = scratch_path(spark, "activity-norms"), None
    for table in STUDY_TABLES:
        stored = norms.add_study(spark, _clocked(spark, data_dir, table), stored, f"{folder}/with_{table}", P)
    return norms.activity_norms(spark.read.parquet(stored))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recorded day, the days of other recordings whose activity follows the most similar course."""
    checkpoint_root(spark)
    return similar.similar_days(_of_each_table(spark, data_dir, similar.day_profiles).checkpoint())


def copied_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of readings that occur more than once in any of the sample tables: replayed buffers, double uploads."""
    checkpoint_root(spark)
    pooled = [raw_samples(spark, data_dir, table).select(F.lit(table).alias("source"), "series_id", "step", "anglez")
              for table in ALL_SAMPLE_TABLES]
    return copies.copied_stretches(reduce(DataFrame.unionAll, pooled), P)


def movement(spark: SparkSession, data_dir: str, table: str = SAMPLES_TABLE, labelled: bool = False,
             params: GridParams = P) -> DataFrame:
    """Angle change, mask and state of every sample of a table, with its chunk; unlabelled states are unknown."""
    events = _imputed_events(events_typed(spark, data_dir), params) if labelled else None
    return (label_samples(samples_with_repeats(spark, data_dir, table), events, params)
            .select("series_id", "_chunk", "step", "diff_anglez", "mask", "target"))


def hidden_sleep_states(spark: SparkSession, data_dir: str, params: GridParams = P) -> DataFrame:
    """Awake probability of every sample, scored nights or not, from the movement of its whole recording."""
    checkpoint_root(spark)
    tables = {table: movement(spark, data_dir, table, table == SAMPLES_TABLE, params)
              .select("series_id", "_chunk", "step", "target", hidden_states.movement_symbol().alias("symbol")).checkpoint()
              for table in (SAMPLES_TABLE, UNLABELLED_TABLE)}
    matrices = hidden_states.step_matrices(tables[SAMPLES_TABLE])
    found = [hidden_states.awake_probabilities(rows.drop("target"), matrices)
             .select(F.lit(table).alias("source"), "series_id", "step", F.round("p_awake", 4).alias("p_awake")) for table, rows in tables.items()]
    return found[0].unionAll(found[1])


def sleep_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regular each wearer's sleep is from day to day, and how far it shifts on free days."""
    return nights.sleep_regularity(sleep_state_labels(spark, data_dir), nightly_sleep_summary(spark, data_dir), P)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature is spread differently over labelled and unlabelled recordings."""
    return compare_features(sleep_feature_table(spark, data_dir), inference_feature_table(spark, data_dir))


def daily_wear_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_wear_coverage(_slots(spark, data_dir), P)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_balance(_grid(spark, data_dir, labels=True))


def cohort_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_slot_profile(_slots(spark, data_dir))


def movement_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movement_slot_profile(_clocked(spark, data_dir))


def proximity_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.proximity_score_histogram(event_proximity_scores(spark, data_dir))


def approx_slot_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_slot_change_quantiles(_slots(spark, data_dir))


def approx_series_enmo_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_series_enmo_quantiles(samples_typed(spark, data_dir))


def approx_distinct_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_angles(samples_typed(spark, data_dir))


# ---- models ---------------------------------------------------------------------------


def event_detection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected onsets and wakeups of scored recordings, each with the scored event it matches."""
    from actigrid.plans.backtest import backtest
    return backtest(_clocked(spark, data_dir), events_typed(spark, data_dir), params=P)
