"""Event log -> labelled change points.

The log holds one onset and one wakeup per night.  Unscored nights have no step or
time.  These transforms turn the log into intervals, impute missing bounds, collapse
runs of unscored events to a single "unknown" marker and impute the step each kept
event lands on.  Event order within a recording is night, then onset before wakeup.

The log is small next to the samples (about two rows per recording day), but a
recording can still run for years, so the neighbour lookups use chunked ordered scans
by night rather than one window per recording.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actigrid.functions.timeparse import seconds_since_epoch
from actigrid.operators.sequence import ordered_scan
from actigrid.params import DEFAULT_PARAMS, GridParams

EVENT_ORDER = ["night", "_event_rank", "event"]


def event_rank() -> Column:
    """0 for onset, 1 for anything else: onset sorts first within a night."""
    return F.when(F.col("event") == "onset", F.lit(0)).otherwise(F.lit(1))


def _with_order(events: DataFrame, params: GridParams) -> DataFrame:
    return (events.withColumn("_event_rank", event_rank())
            .withColumn("_night_chunk", F.floor(F.col("night") / F.lit(params.chunk_nights))))


def _hours_between(start, end):
    seconds = seconds_since_epoch(end) - seconds_since_epoch(start)
    return (seconds.cast("double") / F.lit(3600.0)).cast("long")


def _event_scan(events: DataFrame, params: GridParams) -> DataFrame:
    """One ordered scan giving each event its neighbours' start and step."""
    ordered = _with_order(events, params)
    return ordered_scan(ordered, ["series_id"], "_night_chunk", EVENT_ORDER,
                        lag_cols=["night", "step", "event_start"],
                        lead_cols=["step", "event_start"])


def _bounds_columns(start, end, event, params: GridParams) -> dict:
    span = F.make_dt_interval(hours=F.lit(params.impute_hours))
    new_end = F.coalesce(end, start + span)
    new_start = F.coalesce(start, end - span)
    return {
        "event_start": new_start,
        "event_end": new_end,
        "target": F.when(new_start.isNull() & new_end.isNull(), F.lit(-1))
                   .when(event == "onset", F.lit(0)).otherwise(F.lit(1)),
        "offset": _hours_between(new_start, new_end) * F.lit(params.steps_per_hour),
    }


def event_intervals(events: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Add event_end: the next event's start minus one step, null without one.

    Input: typed events (series_id, night, event, step, event_start).
    """
    step = F.make_dt_interval(secs=F.lit(params.step_seconds))
    return (_event_scan(events, params)
            .withColumn("event_end", F.col("next_event_start") - step)
            .select("series_id", "night", "event", "step", "event_start", "event_end"))


def impute_bounds(intervals: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Fill a missing bound from the other one, state code, and interval length in steps.

    event_end = start + impute_hours when missing; event_start = end - impute_hours when
    missing (both read the values from before this step).  target = -1 when both stay
    null, else 0 for an onset and 1 otherwise.  offset = steps_per_hour times the whole
    hours between the bounds, truncated toward zero.
    """
    return intervals.withColumns(
        _bounds_columns(F.col("event_start"), F.col("event_end"), F.col("event"), params))


def imputed_events(events: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed events -> kept events with their imputed step, from one ordered scan.

    Interval end, imputed bounds, state code and offset of a row and of its previous
    row all follow from the neighbours' original start and step: the previous row's
    end is this row's start minus one step.  A row is dropped when both its bounds
    are null and the previous row has no offset (or there is none), so a run of
    unscored nights leaves one -1 marker.  step2 = step, else for an onset previous
    step + previous offset, for a wakeup next step - own offset (neighbours read before
    dropping).  target_sw = the event score.
    """
    one_step = F.make_dt_interval(secs=F.lit(params.step_seconds))
    scanned = _event_scan(events, params)
    own = _bounds_columns(F.col("event_start"), F.col("next_event_start") - one_step, F.col("event"), params)
    has_prev = F.col("prev_night").isNotNull()
    prev_end = F.when(has_prev, F.col("event_start") - one_step)
    prev = _bounds_columns(F.col("prev_event_start"), prev_end, F.lit("onset"), params)
    prev_offset = F.when(has_prev, prev["offset"])
    rows = scanned.select(
        "series_id", "night", "event", "step", "prev_step", "next_step",
        *[c.alias(k) for k, c in own.items()], prev_offset.alias("prev_offset"))
    unknown = F.col("event_start").isNull() & F.col("event_end").isNull()
    kept = rows.where(~(unknown & F.col("prev_offset").isNull()))
    step2 = (F.when(F.col("step").isNotNull(), F.col("step"))
             .when(F.col("event") == "onset", F.col("prev_step") + F.col("prev_offset"))
             .when(F.col("event") == "wakeup", F.col("next_step") - F.col("offset")))
    return kept.select("series_id", "night", "event", "event_start", "event_end",
                       F.col("target").cast("int").alias("target"),
                       step2.alias("step2"),
                       F.lit(params.event_score).cast("int").alias("target_sw"))


def prepare_events(events: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed events -> imputed events, ready to attach to samples."""
    return imputed_events(events, params)
