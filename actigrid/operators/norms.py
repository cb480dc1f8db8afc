"""Norms of activity by hour of the week, kept as summaries that merge.

A summary has one row per weekday and hour: an exact count, a sketch of the recordings and a
sketch of the acceleration's quantiles. Summaries of several studies merge into one without
their samples, and the bounds on the errors hold however many are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.operators.reports import with_equal_readings
from actigrid.params import DEFAULT_PARAMS, GridParams

HOUR_OF_WEEK = ["weekday", "hour"]
QUANTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_SIZE = 2000  # ranks are off by about 0.002 of the count at most; a sketch takes some 50 kB
DISTINCT_BITS = 13  # numbers of recordings are off by about 1% as a rule


def study_summary(clocked: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Summary of one study's clocked samples: genuine readings with a finite acceleration."""
    enmo = F.col("enmo").cast("double")
    used = with_equal_readings(clocked).where((F.col("repeats") == 0) & enmo.isNotNull() & ~F.isnan(enmo) & (F.abs(enmo) != F.lit(float("inf"))))
    return used.groupBy(F.pmod("dayofweek", F.lit(7)).cast("int").alias("weekday"),
                        F.floor(F.col("daily_step") / params.steps_per_hour).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.hll_sketch_agg("series_id", DISTINCT_BITS).alias("recordings"),
        F.kll_sketch_agg_double(enmo, QUANTILE_SIZE).alias("enmo"))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary of all rows of several."""
    return summaries.groupBy(*HOUR_OF_WEEK).agg(
        F.sum("samples").alias("samples"), F.hll_union_agg("recordings").alias("recordings"),
        F.kll_merge_agg_double("enmo", QUANTILE_SIZE).alias("enmo"))


def add_study(spark: SparkSession, clocked: DataFrame, stored: str | None, path: str, params: GridParams = DEFAULT_PARAMS) -> str:
    """Merge a study into the summary stored at `stored`, if any, and write the result to the new folder `path`.

    The earlier summary stays as it is, so a job that fails can simply be run again.
    """
    summary = study_summary(clocked, params)
    if stored is not None:
        summary = merged(summary.unionByName(spark.read.parquet(stored)))
    summary.coalesce(1).write.parquet(path)  # at most 168 rows
    return path


def activity_norms(summary: DataFrame) -> DataFrame:
    """Samples, recordings and quantiles of acceleration for every hour of the week that has samples."""
    return summary.select(*HOUR_OF_WEEK, "samples", F.hll_sketch_estimate("recordings").alias("recordings"),
                          *[F.kll_sketch_get_quantile_double("enmo", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
