"""Whole-day grid: pad each recording to whole days and give every row its calendar.

Pad rows run from slot 0 of the first sample's day up to it, and from the last sample
to the last slot of its day; interior gaps stay absent.  The pads are generated by
exploding the first and last sample of each recording in place, so padding costs no
join, union or extra shuffle, and a pad row inherits the calendar day of the sample it
came from (the nearest real row, as the forward/backward fill requires).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actigrid.params import DEFAULT_PARAMS, GridParams

GRID_COLUMNS = ["series_id", "index", "day_index", "daily_step", "step", "event_start", "event_end",
                "anglez", "enmo", "dayofweek", "target", "target_sw", "diff_anglez", "mask"]


def pad_to_whole_days(rows: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Real rows plus pad rows, numbers zero-filled, with index and calendar columns.

    rows: labelled samples with target_sw (see proximity.with_proximity).
    Adds is_pad, index, day, month, year; every null number becomes 0 (NaN stays NaN).
    """
    s = params.slots_per_day
    ds = F.col("daily_step")
    empty = F.array().cast("array<bigint>")
    before = F.when((F.col("pos") == 0) & (ds > 0),
                    F.sequence(F.lit(0).cast("bigint"), ds - 1)).otherwise(empty)
    after = F.when((F.col("pos") == F.col("n_rows") - 1) & (ds < s - 1),
                   F.sequence(ds + 1, F.lit(s - 1).cast("bigint"))).otherwise(empty)
    slots = F.concat(before, F.array(F.lit(-1).cast("bigint")), after)
    exploded = rows.withColumn("_slot", F.explode(slots))
    pad = F.col("_slot") >= 0

    def real(c, zero):
        return F.when(pad, F.lit(zero)).otherwise(F.coalesce(F.col(c), F.lit(zero)))

    out = exploded.withColumns({
        "is_pad": pad,
        "day": F.dayofmonth("event_start"),
        "month": F.month("event_start"),
        "year": F.year("event_start"),
    }).withColumns({
        "daily_step": F.when(pad, F.col("_slot")).otherwise(ds).cast("bigint"),
        "step": real("step", 0).cast("bigint"),
        "event_start": F.when(pad, F.lit(None)).otherwise(F.col("event_start")).cast("timestamp_ntz"),
        "event_end": F.when(pad, F.lit(None)).otherwise(F.col("event_end")).cast("timestamp_ntz"),
        "anglez": real("anglez", 0.0).cast("double"),
        "enmo": real("enmo", 0.0).cast("double"),
        "dayofweek": real("dayofweek", 0).cast("bigint"),
        "target": real("target", 0).cast("int"),
        "target_sw": real("target_sw", 0).cast("bigint"),
        "diff_anglez": real("diff_anglez", 0.0).cast("double"),
        "mask": real("mask", 0).cast("int"),
    })
    return out.withColumn("index", F.col("day_index") * F.lit(s) + F.col("daily_step")).drop("_slot")


def day_label_columns() -> dict:
    """'ts_', 'm_' and 'dt_' + year, month and day without padding or separators."""
    tail = F.concat(F.col("year").cast("string"), F.col("month").cast("string"), F.col("day").cast("string"))
    return {
        "time_label": F.concat(F.lit("ts_"), tail),
        "mask_label": F.concat(F.lit("m_"), tail),
        "delta_label": F.concat(F.lit("dt_"), tail),
    }


def keep_days(grid: DataFrame, days: tuple[int, ...] | list[int] | None) -> DataFrame:
    """Keep grid rows whose calendar day of month is in days (None keeps all)."""
    if days is None:
        return grid
    return grid.where(F.col("day").isin([int(d) for d in days]))
