"""Samples -> clock, event attachment, state labels, angle change and mask.

All of this runs in one shuffle of the samples, hash-partitioned by (series_id, chunk)
where chunk = step div chunk_steps:

* The imputed events are unioned with the samples into the same partitioning.  In the
  order of steps, each row is compared with the one before it.  That drops repeated sample
  rows and attaches the event that lands on each sample (the later one in event order wins),
  so no join against the big table is needed and an event that lands on no sample simply
  disappears.
* A chunked ordered scan then gives each sample its previous reading (angle change),
  the last attached event state (labels), its position in the recording and the
  recording's first time (clock).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actigrid.operators.events import event_rank
from actigrid.operators.sequence import ordered_scan
from actigrid.params import DEFAULT_PARAMS, GridParams

ATTACHED_TYPE = T.StructType([
    T.StructField("event_end", T.TimestampNTZType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("target_sw", T.IntegerType()),
])


def step_chunk(params: GridParams) -> Column:
    return F.floor(F.col("step") / F.lit(params.chunk_steps))


def distinct_steps(samples: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per (series_id, step), with its `_chunk`, hash-partitioned by (series_id, _chunk).

    Repeats are found next to each other, in the order that scans along the recording need too, so
    the samples are shuffled and sorted once for both.
    """
    along = Window.partitionBy("series_id", "_chunk").orderBy("step")
    return (samples.where(F.col("step").isNotNull()).withColumn("_chunk", step_chunk(params))
            .repartition("series_id", "_chunk").withColumn("_step_before", F.lag("step").over(along))
            .where(F.col("_step_before").isNull() | (F.col("_step_before") != F.col("step"))).drop("_step_before"))


def attach_events(samples: DataFrame, events: DataFrame | None,
                  params: GridParams = DEFAULT_PARAMS, whole_rows: bool = False) -> DataFrame:
    """Distinct samples with the event that lands on each (columns ev_end, ev_target, ev_sw).

    samples: typed samples, repeats allowed.  events: imputed events (step2, target,
    target_sw, event_end, night, event) or None for an unlabelled recording.
    Output is hash-partitioned by (series_id, _chunk).

    whole_rows: order the repeats of a step by all their columns. Every branch of a plan then
    keeps the same one and needs the same columns, so that all of them share one scan and one
    shuffle. Jobs that return few columns are better off reading only those.
    """
    s = samples.select("series_id", "step", "event_start", "anglez", "enmo",
                       F.lit(1).alias("_kind"),
                       F.lit(None).cast("struct<night:bigint,r:int,event:string>").alias("_ev_rank"),
                       F.lit(None).cast(ATTACHED_TYPE).alias("_ev"))
    parts = [s]
    if events is not None:
        e = (events.where(F.col("step2").isNotNull())
             .select("series_id", F.col("step2").alias("step"),
                     F.lit(None).cast("timestamp_ntz").alias("event_start"),
                     F.lit(None).cast("double").alias("anglez"),
                     F.lit(None).cast("double").alias("enmo"),
                     F.lit(0).alias("_kind"),
                     F.struct(F.col("night").cast("bigint").alias("night"),
                              event_rank().alias("r"), F.col("event").alias("event")).alias("_ev_rank"),
                     F.struct(F.col("event_end"), F.col("target").cast("int").alias("target"),
                              F.col("target_sw").cast("int").alias("target_sw")).alias("_ev")))
        parts.append(e)
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # Later joins on the chunk imply this filter in some branches; stated here, it is the same in all.
    u = u.withColumn("_chunk", step_chunk(params)).where(F.col("_chunk").isNotNull()).repartition("series_id", "_chunk")
    rest = ["event_start", "anglez", "enmo", "_ev"] if whole_rows else []
    # The events of a step come before its samples, the last one in event order right before the first sample.
    along = Window.partitionBy("series_id", "_chunk").orderBy("step", "_kind", "_ev_rank", *rest)
    marked = u.withColumns({"_same_step": F.coalesce(F.lag("step").over(along) == F.col("step"), F.lit(False)),
                            "_after_event": F.coalesce(F.lag("_kind").over(along) == 0, F.lit(False)),
                            "_before": F.lag("_ev").over(along)})
    return (marked.where((F.col("_kind") == 1) & (~F.col("_same_step") | F.col("_after_event")))
            .withColumn("_att", F.when(F.col("_same_step"), F.col("_before")))
            .select("series_id", "_chunk", "step", "event_start", "anglez", "enmo",
                    F.col("_att.event_end").alias("ev_end"),
                    F.col("_att.target").alias("ev_target"),
                    F.col("_att.target_sw").alias("ev_sw")))


def clock_columns(first_time: Column, params: GridParams = DEFAULT_PARAMS) -> dict[str, Column]:
    """daily_step, day_index and dayofweek from step and the recording's first time.

    offset = the first sample's time of day in steps (seconds since midnight divided by
    step_seconds); steps drive the clock, so clock changes do not move later samples.
    dayofweek is the first day's weekday (Monday 0) plus day_index mod 7, not wrapped.
    """
    s = params.slots_per_day
    seconds = (F.hour(first_time).cast("double") * F.lit(3600.0)
               + F.minute(first_time).cast("double") * F.lit(60.0)
               + F.second(first_time).cast("double"))
    offset = seconds / F.lit(float(params.step_seconds))
    x = F.col("step").cast("double") + offset
    day_index = F.floor(x / F.lit(float(s))).cast("bigint")
    return {
        "daily_step": F.pmod(x, F.lit(float(s))).cast("bigint"),
        "day_index": day_index,
        "dayofweek": (F.weekday(first_time).cast("bigint") + F.pmod(day_index, F.lit(7))).cast("bigint"),
    }


def label_samples(samples: DataFrame, events: DataFrame | None,
                  params: GridParams = DEFAULT_PARAMS, with_chunks: bool = False, whole_rows: bool = False):
    """One row per distinct sample with clock, attached event, state, change and mask.

    Columns: series_id, _chunk, step, event_start, anglez, enmo, daily_step, day_index,
    dayofweek, event_end, target, ev_target, ev_sw, diff_anglez, mask, pos, n_rows.
    pos is the 0-based position in the recording's step order and n_rows its length.
    With with_chunks, returns (rows, chunks): rows also carry chunk_base and chunk_rows,
    and chunks is the per-chunk table (series_id, _chunk, chunk_base, chunk_rows).
    whole_rows: see attach_events.
    """
    attached = attach_events(samples, events, params, whole_rows)
    scanned, chunks = ordered_scan(attached, ["series_id"], "_chunk", ["step"],
                                   lag_cols=["anglez"], ffill_cols=["ev_target"],
                                   first_cols=["event_start"], position="pos", total_rows="n_rows",
                                   chunk_bounds=True)
    cols = clock_columns(F.col("first_event_start"), params)
    cols.update({
        "event_end": F.col("ev_end"),
        "target": F.coalesce(F.col("filled_ev_target"), F.lit(-1)).cast("int"),
        "diff_anglez": F.coalesce(F.abs(F.col("anglez") - F.col("prev_anglez")), F.lit(0.0)),
        "mask": F.when(F.col("anglez").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
    })
    extra = ["chunk_base", "chunk_rows"] if with_chunks else []
    rows = (scanned.withColumns(cols)
            .select("series_id", "_chunk", "step", "event_start", "anglez", "enmo",
                    "daily_step", "day_index", "dayofweek", "event_end", "target",
                    "ev_target", "ev_sw", "diff_anglez", "mask", "pos", "n_rows", *extra))
    return (rows, chunks) if with_chunks else rows
