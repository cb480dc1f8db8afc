"""Scored nights: how well their times fit the arm's movement, and how regular sleep is from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actigrid.functions.numeric import ratio
from actigrid.params import DEFAULT_PARAMS, GridParams

FREE_DAYS = (5, 6)  # Saturday and Sunday, with Monday 0
HALF_DAY_HOURS = 12


def score_check(nights: DataFrame, periods: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Each scored night beside the sleep period, found from movement, that shares most steps with it.

    `overlap` is the share of steps in both among those in either; 0, with nulls, where no period shares a step. Both
    sides are joined by day of steps, so a recording of many years does not compare all its nights with all its periods.
    """
    def by_day(rows: DataFrame, first: Column, last: Column) -> DataFrame:
        day = lambda step: F.floor(step / F.lit(params.slots_per_day))
        return rows.withColumn("_day", F.explode(F.sequence(day(first), day(last))))

    key = ["series_id", "night"]
    nights = nights.where("sleep_minutes > 0").select(*key, "onset_step", "wakeup_step")
    periods = periods.select("series_id", "start_step", "end_step")
    shared = F.least(F.col("wakeup_step") - 1, "end_step") - F.greatest("onset_step", "start_step") + 1
    best = (by_day(nights, F.col("onset_step"), F.col("wakeup_step") - 1)
            .join(by_day(periods, F.col("start_step"), F.col("end_step")), ["series_id", "_day"])
            .withColumn("shared", shared).where("shared > 0").groupBy(*key)
            .agg(F.max(F.struct("shared", (-F.col("start_step")).alias("_first"), "end_step")).alias("best"))
            .select(*key, (-F.col("best._first")).alias("start_step"), "best.end_step", "best.shared"))
    either = F.col("wakeup_step") - F.col("onset_step") + F.col("end_step") - F.col("start_step") + 1 - F.col("shared")
    minutes = lambda steps: steps * F.lit(params.step_seconds / 60.0)
    return nights.join(best, key, "left").select(
        *key, "onset_step", "wakeup_step", "start_step", "end_step",
        minutes(F.col("start_step") - F.col("onset_step")).alias("onset_shift_minutes"),
        minutes(F.col("end_step") + 1 - F.col("wakeup_step")).alias("wakeup_shift_minutes"),
        F.coalesce(F.col("shared") / either, F.lit(0.0)).alias("overlap"))


def sleep_regularity(labelled: DataFrame, nights: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Per recording, how often the wearer is in the same state a day later, and how far sleep moves on free days.

    `regularity` is 100 if sleep times never change and 0 if they are random. Nights before a Saturday or Sunday morning are
    free; a night's middle is in hours since noon.
    """
    day = params.slots_per_day
    # One group holds the samples of one time of day, a day apart from each other.
    same_time = Window.partitionBy("series_id", F.pmod("step", F.lit(day))).orderBy("step")
    known = F.when(F.col("target") >= 0, F.col("target"))
    before = F.when(F.lag("step").over(same_time) == F.col("step") - day, F.lag(known).over(same_time))
    states = (labelled.select("series_id", (before == known).cast("int").alias("same")).groupBy("series_id")
              .agg(F.count("same").alias("pairs"), F.sum("same").alias("equal")))
    time = F.col("onset_time")
    hours = F.hour(time) + F.minute(time) / 60 + F.second(time) / 3600
    middle = F.pmod(hours - HALF_DAY_HOURS, F.lit(24.0)) + F.col("sleep_minutes") / 120
    free = F.weekday("wakeup_time").isin(*FREE_DAYS)
    timed = (nights.where("sleep_minutes > 0 AND onset_time IS NOT NULL AND wakeup_time IS NOT NULL").groupBy("series_id")
             .agg(F.count(F.when(free, 1)).alias("free_nights"), F.count(F.when(~free, 1)).alias("work_nights"),
                  F.avg(F.when(free, middle)).alias("free_middle"), F.avg(F.when(~free, middle)).alias("work_middle")))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return states.join(timed, "series_id", "left").select(
        "series_id", "pairs", (200 * ratio("equal", "pairs") - 100).alias("regularity"), none("free_nights"), none("work_nights"),
        "free_middle", "work_middle", (F.col("free_middle") - F.col("work_middle")).alias("shift_hours"))
