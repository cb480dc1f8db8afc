"""Profiles and diagnostics over samples, events, labels and the grid.

Group-bys here aggregate map-side before the shuffle, so a recording that holds a large
share of all rows costs one partial aggregate per task, not one giant group.  Run
detection (dropouts, bouts, unworn stretches) uses the chunked ordered scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.functions.numeric import ratio
from actigrid.functions.timeparse import instant_seconds, utc_offset_minutes, wall_time
from actigrid.operators.grid import day_label_columns
from actigrid.operators.samples import distinct_steps
from actigrid.operators.sequence import ordered_scan, runs
from actigrid.params import DEFAULT_PARAMS, GridParams

SLOT_GROUPS = 64  # groups of slots that a recording's day matrix is built in


def _step_chunk(params: GridParams):
    return F.floor(F.col("step") / F.lit(params.chunk_steps))


def clock_offset_changes(raw_samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Samples whose UTC offset differs from the previous sample's (daylight-saving switches)."""
    rows = distinct_steps(raw_samples.select("series_id", "step", wall_time("timestamp").alias("event_start"),
                                             utc_offset_minutes("timestamp").alias("offset_min"))
                          .where(F.col("event_start").isNotNull()), params)
    scanned = ordered_scan(rows, ["series_id"], "_chunk", ["step"], lag_cols=["offset_min"])
    return (scanned.where(F.col("prev_offset_min").isNotNull()
                          & (F.col("prev_offset_min") != F.col("offset_min")))
            .select("series_id", "step", "event_start",
                    F.col("prev_offset_min").cast("int").alias("offset_before_minutes"),
                    F.col("offset_min").cast("int").alias("offset_after_minutes")))


def step_gaps(raw_samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of steps never delivered: consecutive steps a < b with b - a > 1."""
    rows = distinct_steps(raw_samples.select("series_id", "step", instant_seconds("timestamp").alias("instant")), params)
    scanned = ordered_scan(rows, ["series_id"], "_chunk", ["step"], lead_cols=["step", "instant"])
    return (scanned.where(F.col("next_step") - F.col("step") > 1)
            .select("series_id", F.col("step").alias("last_step"), F.col("next_step").alias("next_step"),
                    (F.col("next_step") - F.col("step") - 1).alias("missing_steps"),
                    (F.col("next_instant") - F.col("instant")).cast("bigint").alias("elapsed_seconds")))


def reading_dropouts(samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of consecutive samples (in step order) whose anglez is null.

    samples: typed samples, repeats allowed.
    """
    rows = distinct_steps(samples.select("series_id", "step", F.col("anglez").isNull().alias("_missing"),
                                         F.col("enmo").isNull().alias("_no_enmo")), params)
    numbered = runs(rows, ["series_id"], "_chunk", ["step"], flag="_missing")
    return (numbered.where(F.col("run_id").isNotNull())
            .groupBy("series_id", "run_id")
            .agg(F.min("step").alias("start_step"), F.max("step").alias("end_step"),
                 F.count(F.lit(1)).alias("samples"),
                 F.count(F.when(F.col("_no_enmo"), 1)).alias("null_enmo"))
            .select("series_id", "start_step", "end_step", "samples", "null_enmo"))


def sleep_bouts(labels: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Maximal runs of one state label along each recording."""
    rows = labels.select("series_id", "step", "target").withColumn("_chunk", _step_chunk(params))
    numbered = runs(rows, ["series_id"], "_chunk", ["step"], same=["target"])
    return (numbered.groupBy("series_id", "run_id")
            .agg(F.min("step").alias("start_step"), F.max("step").alias("end_step"),
                 F.first("target").alias("target"), F.count(F.lit(1)).alias("samples"))
            .select("series_id", "start_step", "end_step", F.col("target").cast("int"), "samples"))


def nonwear_periods(grid: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of consecutive grid rows that all repeat a reading seen on another day."""
    rows = (grid.select("series_id", "index", "step", "event_start", "anglez_numrepeat")
            .withColumns({"_chunk": F.floor(F.col("index") / F.lit(params.chunk_steps)),
                          "_filler": F.col("anglez_numrepeat") > 0}))
    numbered = runs(rows, ["series_id"], "_chunk", ["index"], flag="_filler", consecutive="index")
    return (numbered.where(F.col("run_id").isNotNull())
            .groupBy("series_id", "run_id")
            .agg(F.min("index").alias("start_index"), F.max("index").alias("end_index"),
                 F.min_by("step", "index").alias("first_step"), F.max_by("step", "index").alias("last_step"),
                 F.min_by("event_start", "index").alias("first_time"),
                 F.max_by("event_start", "index").alias("last_time"))
            .select("series_id", "start_index", "end_index",
                    (F.col("end_index") - F.col("start_index") + 1).alias("grid_rows"),
                    "first_step", "last_step", "first_time", "last_time"))


def night_status(events: DataFrame) -> DataFrame:
    """(series_id, night, scored, unscored): every row has / lacks a step."""
    return (events.groupBy("series_id", "night")
            .agg(F.count(F.lit(1)).alias("_rows"), F.count("step").alias("_steps"))
            .select("series_id", "night",
                    (F.col("_steps") == F.col("_rows")).alias("scored"),
                    (F.col("_steps") == 0).alias("unscored")))


def unscored_night_runs(events: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Runs of consecutive unscored nights (night numbers one apart)."""
    nights = night_status(events).withColumn(
        "_chunk", F.floor(F.col("night") / F.lit(params.chunk_nights)))
    numbered = runs(nights, ["series_id"], "_chunk", ["night"], flag="unscored", consecutive="night")
    return (numbered.where(F.col("run_id").isNotNull())
            .groupBy("series_id", "run_id")
            .agg(F.min("night").alias("first_night"), F.max("night").alias("last_night"))
            .select("series_id", "first_night", "last_night",
                    (F.col("last_night") - F.col("first_night") + 1).alias("nights")))


def night_label_coverage(events: DataFrame) -> DataFrame:
    """Nights per recording scored fully, partly or not at all."""
    return (night_status(events).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.count(F.when(F.col("scored"), 1)).alias("scored"),
                 F.count(F.when(~F.col("scored") & ~F.col("unscored"), 1)).alias("partial"),
                 F.count(F.when(F.col("unscored"), 1)).alias("unscored"))
            .select("series_id", "nights", "scored", "partial", "unscored"))


def nightly_sleep_summary(events: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Fully scored nights: onset and wakeup step and time, and the sleep length in minutes."""
    onset = F.col("event") == "onset"
    wakeup = F.col("event") == "wakeup"
    nights = (events.groupBy("series_id", "night")
              .agg(F.max(F.when(onset, F.col("step"))).alias("onset_step"),
                   F.max(F.when(wakeup, F.col("step"))).alias("wakeup_step"),
                   F.max(F.when(onset, F.col("event_start"))).alias("onset_time"),
                   F.max(F.when(wakeup, F.col("event_start"))).alias("wakeup_time")))
    return (nights.where(F.col("onset_step").isNotNull() & F.col("wakeup_step").isNotNull())
            .select("series_id", "night", "onset_step", "wakeup_step", "onset_time", "wakeup_time",
                    ((F.col("wakeup_step") - F.col("onset_step")).cast("double")
                     * F.lit(params.step_seconds / 60.0)).alias("sleep_minutes")))


def daily_sleep_minutes(labelled: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Samples per state and calendar date (wall clock), with minutes asleep."""
    return (labelled.groupBy("series_id", F.to_date("event_start").alias("date"))
            .agg(F.count(F.when(F.col("target") == 0, 1)).alias("asleep_samples"),
                 F.count(F.when(F.col("target") == 1, 1)).alias("awake_samples"),
                 F.count(F.when(F.col("target") == -1, 1)).alias("unknown_samples"))
            .withColumn("asleep_minutes",
                        F.col("asleep_samples").cast("double") * F.lit(params.step_seconds / 60.0)))


def series_summary(raw_samples: DataFrame, clocked: DataFrame) -> DataFrame:
    """Per recording: size, span, missing and repeated data, days.

    raw_samples: rows as stored; clocked: distinct typed samples with day_index.  A sample
    whose time doesn't parse counts like any other, but has no time and no day.
    """
    steps = raw_samples.groupBy("series_id", "step").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(wall_time("timestamp")).alias("_time"),
        F.first("anglez").alias("anglez"), F.first("enmo").alias("enmo"))
    a = F.col("anglez")
    per_series = (steps.groupBy("series_id")
                  .agg(F.sum("_rows").alias("rows"), F.count("step").alias("samples"),
                       F.min("step").alias("first_step"), F.max("step").alias("last_step"),
                       F.min_by("_time", "step").alias("first_time"),
                       F.max_by("_time", "step").alias("last_time"),
                       F.count(F.when(a.isNull(), 1)).alias("null_anglez"),
                       F.count(F.when(F.isnan(a), 1)).alias("nan_anglez"),
                       F.count(F.when(F.col("enmo").isNull(), 1)).alias("null_enmo")))
    days = clocked.groupBy("series_id").agg(F.count_distinct("day_index").alias("days"))
    return (per_series.join(days, on="series_id", how="left")
            .select("series_id", "rows", "samples",
                    (F.col("rows") - F.col("samples")).alias("repeated_rows"),
                    "first_step", "last_step", "first_time", "last_time",
                    (F.col("last_step") - F.col("first_step") + 1 - F.col("samples")).alias("gap_steps"),
                    "null_anglez", "nan_anglez", "null_enmo",
                    F.coalesce("days", F.lit(0).cast("bigint")).alias("days")))


def nonwear_recall(grid: DataFrame, logged: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Per recording: logged unworn stretches, those found, and their samples.

    grid: slot_stage rows; logged: (series_id, first_step, last_step), both steps included.
    An unworn period is a run of repeated readings, so a sample lies in one exactly when its
    own reading repeats.  A stretch is found when at least half of its samples do.
    """
    stretches = logged.dropDuplicates(["series_id", "first_step", "last_step"])
    day = params.slots_per_day
    spans = (stretches.where("first_step <= last_step")
             .withColumn("_day", F.explode(F.sequence(F.floor(F.col("first_step") / day), F.floor(F.col("last_step") / day)))))
    samples = grid.where(~F.col("is_pad")).select("series_id", F.floor(F.col("step") / day).alias("_day"), "step",
                                                  (F.col("anglez_numrepeat") > 0).cast("bigint").alias("_repeats"))
    inside = (samples.join(spans, ["series_id", "_day"]).where(F.col("step").between(F.col("first_step"), F.col("last_step")))
              .groupBy("series_id", "first_step", "last_step")
              .agg(F.count(F.lit(1)).alias("_samples"), F.sum("_repeats").alias("_caught")))
    return (stretches.join(inside, ["series_id", "first_step", "last_step"], "left").groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("stretches"),
                 F.count(F.when(2 * F.col("_caught") >= F.col("_samples"), 1)).alias("found"),
                 F.coalesce(F.sum("_samples"), F.lit(0)).cast("bigint").alias("samples"),
                 F.coalesce(F.sum("_caught"), F.lit(0)).cast("bigint").alias("caught"))
            .select("series_id", "stretches", "found", ratio("found", "stretches").alias("recall"), "samples", "caught"))


def daily_wear_coverage(grid: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Per recording and day: grid rows, pads, readings, filler, valid readings, absent slots."""
    return (grid.groupBy("series_id", "day_index")
            .agg(F.count(F.lit(1)).alias("grid_rows"),
                 F.count(F.when(F.col("event_start").isNull(), 1)).alias("pad_rows"),
                 F.count(F.when(F.col("mask") == 1, 1)).alias("readings"),
                 F.count(F.when(F.col("anglez_numrepeat") > 0, 1)).alias("filler_rows"),
                 F.count(F.when(F.col("valid") == 1, 1)).alias("valid_rows"))
            .withColumn("absent_slots", F.lit(params.slots_per_day) - F.col("grid_rows")))


def label_balance(grid: DataFrame) -> DataFrame:
    """Per recording: pad rows and the other rows by state, plus unread rows."""
    real = F.col("event_start").isNotNull()
    return (grid.groupBy("series_id")
            .agg(F.count(F.when(~real, 1)).alias("pad_rows"),
                 F.count(F.when(real & (F.col("target") == 0), 1)).alias("asleep_rows"),
                 F.count(F.when(real & (F.col("target") == 1), 1)).alias("awake_rows"),
                 F.count(F.when(real & (F.col("target") == -1), 1)).alias("unknown_rows"),
                 F.count(F.when(real & (F.col("mask") == 0), 1)).alias("unread_rows")))


def cohort_slot_profile(grid: DataFrame) -> DataFrame:
    """Per time-of-day slot across recordings: movement over valid readings only."""
    return (grid.where(F.col("valid") == 1)
            .groupBy("daily_step")
            .agg(F.count_distinct("series_id").alias("series"),
                 F.count(F.lit(1)).alias("valid_rows"),
                 F.avg("diff_anglez").alias("mean_diff_anglez"),
                 F.avg("enmo").alias("mean_enmo")))


def series_days(grid: DataFrame) -> DataFrame:
    """Distinct (recording, day_index, day label) with grid rows per combination.

    Rows are counted by date before they get labels: numbers are summed up in a hash table, text would be sorted.
    """
    dates = grid.groupBy("series_id", "day_index", "year", "month", "day").agg(F.count(F.lit(1)).alias("_rows"))
    return (dates.withColumns(day_label_columns()).groupBy("series_id", "day_index", "time_label")
            .agg(F.first("mask_label").alias("mask_label"), F.first("delta_label").alias("delta_label"),
                 F.sum("_rows").alias("grid_rows")))


def day_slot_matrix(grid: DataFrame) -> DataFrame:
    """Per (recording, slot): the day list and each day's anglez and mask in that slot.

    The day list is copied for each of SLOT_GROUPS groups of slots, so that a long recording's slots can be
    joined with it in as many tasks.
    """
    days = (grid.groupBy("series_id").agg(F.sort_array(F.collect_set("day_index")).alias("days"))
            .withColumn("_group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLOT_GROUPS - 1).cast("bigint")))))
    slots = (grid.groupBy("series_id", "daily_step")
             .agg(F.map_from_entries(F.collect_list(
                 F.struct("day_index", F.struct("anglez", "mask")))).alias("_by_day")))
    joined = slots.withColumn("_group", F.pmod("daily_step", F.lit(SLOT_GROUPS))).join(days, on=["series_id", "_group"], how="inner")
    return joined.select(
        "series_id", "daily_step", "days",
        F.transform("days", lambda d: F.col("_by_day")[d]["anglez"]).alias("anglez_by_day"),
        F.transform("days", lambda d: F.col("_by_day")[d]["mask"]).cast("array<int>").alias("mask_by_day"))


def slot_summary(stats: DataFrame) -> DataFrame:
    """One row per (recording, slot) of the slot statistics (values are slot constants)."""
    return (stats.groupBy("series_id", "daily_step")
            .agg(F.first("anglez_sum").alias("anglez_sum"), F.first("valid_sum").alias("valid_sum"),
                 F.first("anglez_daymean").alias("anglez_daymean"),
                 F.first("anglez_daystd").alias("anglez_daystd")))


def with_equal_readings(clocked: DataFrame) -> DataFrame:
    """Add `repeats`: other samples of the slot with exactly this finite reading; -1 without one.

    Counts samples only, so no pad row of the whole-day grid takes part.
    """
    slot = ["series_id", "daily_step"]
    a = F.col("anglez")
    finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
    same = Window.partitionBy(*slot, F.when(finite, a))
    return clocked.repartition(*slot).withColumn("repeats", F.when(finite, F.count(F.lit(1)).over(same) - 1).otherwise(F.lit(-1)))


def movement_slot_profile(clocked: DataFrame) -> DataFrame:
    """Per (recording, slot) over samples only: valid count, mean and spread of angle change.

    A sample is valid when no other sample of its slot has exactly its finite reading.
    """
    slot = ["series_id", "daily_step"]
    w_slot = Window.partitionBy(*slot)
    rows = (with_equal_readings(clocked).withColumn("valid", F.when(F.col("repeats") == 0, F.lit(1)).otherwise(F.lit(0)))
            .withColumn("anglez_valid", F.col("diff_anglez") * F.col("valid")))
    rows = rows.withColumns({"_sum": F.sum("anglez_valid").over(w_slot),
                             "_n": F.sum("valid").over(w_slot)})
    rows = rows.withColumn("_mean", ratio("_sum", "_n"))
    dev = (F.col("anglez_valid") - F.col("_mean")) * F.col("valid")
    return (rows.groupBy(*slot)
            .agg(F.first("_n").cast("bigint").alias("valid_sum"),
                 F.first("_mean").alias("anglez_daymean"),
                 F.sum(dev * dev).alias("_sq"))
            .select(*slot, "valid_sum", "anglez_daymean",
                    F.sqrt(ratio("_sq", "valid_sum")).alias("anglez_daystd")))


def approx_slot_change_quantiles(grid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per slot across recordings: exact count and approximate quantiles of valid angle change."""
    rows = grid.where((F.col("valid") == 1) & ~F.isnan("diff_anglez"))
    q = F.percentile_approx("diff_anglez", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("daily_step").agg(F.count(F.lit(1)).alias("valid_rows"), q.alias("_q"))
            .select("daily_step", "valid_rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_series_enmo_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per recording: exact count and approximate quantiles of acceleration."""
    rows = samples.where(F.col("enmo").isNotNull() & ~F.isnan("enmo"))
    q = F.percentile_approx("enmo", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("series_id", "samples", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def approx_distinct_angles(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per recording: exact reading count and an estimate of distinct anglez values."""
    rows = samples.where(F.col("anglez").isNotNull())
    return (rows.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("anglez", rsd).alias("_d"))
            .select("series_id", "readings",
                    F.least(F.col("_d"), F.col("readings")).cast("bigint").alias("distinct_anglez")))


def proximity_score_histogram(scores: DataFrame) -> DataFrame:
    """Samples per (recording, closeness score)."""
    return (scores.where(F.col("target_sw").isNotNull())
            .groupBy("series_id", "target_sw").agg(F.count(F.lit(1)).alias("samples")))


def events_off_series(imputed: DataFrame, samples: DataFrame) -> DataFrame:
    """Imputed events that label nothing: unknown step, or no sample at that step.

    samples: typed samples, repeats allowed. Only those at an event's step are kept, before anything is shuffled
    where the events are few.
    """
    steps = imputed.where(F.col("step2").isNotNull()).select("series_id", "step2").distinct()
    keys = samples.select("series_id", F.col("step").alias("step2")).join(steps, ["series_id", "step2"]).distinct()
    null_step = imputed.where(F.col("step2").isNull()).withColumn("reason", F.lit("null_step"))
    missing = (imputed.where(F.col("step2").isNotNull())
               .join(keys, on=["series_id", "step2"], how="left_anti")
               .withColumn("reason", F.lit("no_sample")))
    cols = ["series_id", "night", "event", "step2", "target", "reason"]
    return null_step.select(*cols).unionByName(missing.select(*cols))
