"""Cross-day repeats and per-slot statistics on the whole-day grid.

Everything here compares a grid row with the rows of the same recording and
time-of-day slot on other days.  The grid is hash-partitioned once by
(series_id, daily_step); every window below is partitioned by those keys (or a
superset of them), so they all reuse that one shuffle.  A slot holds one row per day,
so even a recording that runs for years spreads over 17,280 small groups.

The per-recording maxima needed for normalisation come from a per-slot summary of the
same partitioning, windowed per recording (17,280 rows each) and joined back on
(series_id, daily_step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from actigrid.functions.numeric import ratio
from actigrid.operators.grid import keep_days
from actigrid.params import DEFAULT_PARAMS, GridParams

SLOT = ["series_id", "daily_step"]


def whole_slot(by_day: bool = False) -> WindowSpec:
    """All rows of a slot. In the order of days, such a window shares one sort with running ones."""
    slot = Window.partitionBy(*SLOT)
    return slot.orderBy("day_index").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing) if by_day else slot


def by_slot(grid: DataFrame) -> DataFrame:
    """Hash-partition the grid by recording and slot (one shuffle for all slot work)."""
    return grid.repartition(*SLOT)


def with_slot_counter(grid: DataFrame) -> DataFrame:
    """anglez_counter: readings so far in this slot over days up to this one; 0 on pads."""
    w = Window.partitionBy(*SLOT).orderBy("day_index").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.when(F.col("is_pad"), F.lit(0)).otherwise(F.col("mask"))).over(w)
    return grid.withColumn("anglez_counter",
                           F.when(F.col("is_pad"), F.lit(0)).otherwise(running).cast("bigint"))


def with_repeats(grid: DataFrame, params: GridParams = DEFAULT_PARAMS,
                 with_counter: bool = False, by_day: bool = False) -> DataFrame:
    """anglez_numrepeat, anglez_daycounter, anglez_nancounter and the validity flags.

    numrepeat: other rows of the slot with a reading exactly equal to this one (every
    copy counts); -1 without a finite reading.  daycounter: rows of the slot with a
    reading when this row has one, else 0.  nancounter: rows of the slot up to this day
    whose numrepeat is above 0.  with_counter also adds anglez_counter from the same
    running window (valid when no day filter separates the two). by_day: see whole_slot.
    """
    a = F.col("anglez")
    finite = (F.col("mask") == 1) & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
    w_value = Window.partitionBy(*SLOT, F.when(finite, a))
    w_run = Window.partitionBy(*SLOT).orderBy("day_index").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.withColumn(
        "anglez_numrepeat",
        F.when(finite, F.count(F.lit(1)).over(w_value) - 1).otherwise(F.lit(-1)).cast("bigint"))
    r = F.col("anglez_numrepeat")
    out = out.withColumns({
        "anglez_nanexist": r > 0,
        "maybe_not_nan": r == 0,
        "valid": F.when(r == 0, F.col("mask")).otherwise(F.lit(0)).cast("int"),
        "anglez_valid": F.col("diff_anglez") * F.when(r == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
    })
    out = out.withColumn(
        "anglez_daycounter",
        F.when(F.col("mask") == 1, F.sum("mask").over(whole_slot(by_day))).otherwise(F.lit(0)).cast("bigint"))
    out = out.withColumn("anglez_nancounter",
                         F.sum((r > 0).cast("bigint")).over(w_run).cast("bigint"))
    if with_counter:
        running = F.sum(F.when(F.col("is_pad"), F.lit(0)).otherwise(F.col("mask"))).over(w_run)
        out = out.withColumn("anglez_counter",
                             F.when(F.col("is_pad"), F.lit(0)).otherwise(running).cast("bigint"))
    return out


def with_slot_statistics(grid: DataFrame, by_day: bool = False) -> DataFrame:
    """anglez_sum, valid_sum, anglez_daymean, anglez_dev, anglez_dev_sqr, anglez_daystd.

    Mean and population deviation of the angle change over the slot's valid rows; null
    when the slot has no valid row, NaN when a NaN change is in the slot. by_day: see whole_slot.
    """
    w_slot = whole_slot(by_day)
    out = grid.withColumns({
        "anglez_sum": F.sum("anglez_valid").over(w_slot),
        "valid_sum": F.sum("valid").over(w_slot).cast("bigint"),
    })
    out = out.withColumn("anglez_daymean", ratio("anglez_sum", "valid_sum"))
    out = out.withColumn("anglez_dev", (F.col("anglez_valid") - F.col("anglez_daymean")) * F.col("valid"))
    out = out.withColumn("anglez_dev_sqr", F.sum(F.col("anglez_dev") * F.col("anglez_dev")).over(w_slot))
    return out.withColumn("anglez_daystd", F.sqrt(ratio("anglez_dev_sqr", "valid_sum")))


def slot_stage(grid: DataFrame, days: tuple[int, ...] | list[int] | None = None,
               params: GridParams = DEFAULT_PARAMS, plain_grid: DataFrame | None = None,
               by_day: bool = False) -> DataFrame:
    """Run every slot computation; days restricts the cross-day steps to those days of month.

    plain_grid: the same grid without labels; with it, the recordings' maxima are added.
    by_day: see whole_slot; it pays where the running columns are wanted too.

    anglez_counter is taken over all days first; the day filter then keeps rows whose
    calendar day is in days and every later column is computed over the kept rows.
    """
    partitioned = by_slot(grid)
    if days is None:
        stats = with_slot_statistics(with_repeats(partitioned, params, with_counter=True, by_day=by_day), by_day)
    else:
        scoped = keep_days(with_slot_counter(partitioned), days)
        stats = with_slot_statistics(with_repeats(scoped, params, by_day=by_day), by_day)
    return stats if plain_grid is None else with_series_maxima(stats, keep_days(plain_grid, days))


def with_series_maxima(stats: DataFrame, scoped: DataFrame) -> DataFrame:
    """Add max_daycounter and max_step: maxima over the recording's grid rows in scope.

    The coverage maximum is the largest per-slot reading count, so it comes from a
    per-slot summary of the grid before the slot windows, not from a window over the
    whole recording. Days are summed up before the shuffle.
    """
    per_slot = scoped.groupBy(*SLOT).agg(
        F.sum("mask").cast("bigint").alias("_slot_cover"),
        F.max("step").alias("_slot_max_step"))
    w = Window.partitionBy("series_id")
    maxima = per_slot.select(*SLOT,
                             F.max("_slot_cover").over(w).alias("max_daycounter"),
                             F.max("_slot_max_step").over(w).alias("max_step"))
    return stats.join(maxima, on=SLOT, how="inner")
