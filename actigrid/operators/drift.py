"""Compare how features are spread over two tables, before a model trained on one scores the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.session import checkpoint_root

MODEL_FEATURES = ("daily_step", "dayofweek", "anglez", "enmo", "diff_anglez", "anglez_daymean", "anglez_daystd",
                  "anglez_daycounter", "anglez_nancounter", "anglez_nanexist", "step_count", "axay", "az")
# Shares are compared at this many quantiles of each side, so a distance is at most 1/QUANTILES too small.
QUANTILES = 400
ACCURACY = 10_000


def compare_features(labelled: DataFrame, unlabelled: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature: finite values and their mean on each side, and the distance between the distributions.

    The distance is that of Kolmogorov and Smirnov: the greatest difference between the shares
    of values below any number.  Counts and means are exact.  The driver holds only the
    quantiles, two short lists for each feature.  Rows without a reading (mask 0) are left out.
    """
    def finite(name: str):
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value).alias(name)

    def side(table: DataFrame, number: int) -> DataFrame:
        return table.where("mask = 1").select(F.lit(number).alias("side"), *[finite(f) for f in features])

    checkpoint_root(labelled.sparkSession)
    rows = side(labelled, 0).unionByName(side(unlabelled, 1)).checkpoint()
    at = [k / QUANTILES for k in range(QUANTILES + 1)]
    cuts = rows.groupBy("side").agg(*[F.percentile_approx(f, at, ACCURACY).alias(f) for f in features]).collect()
    inf = float("inf")
    splits = [[-inf, *(sorted({x for row in cuts for x in row[f] or ()}) or [0.0]), inf] for f in features]
    # Rows without a value land in a bucket of their own, after the others.
    binned = Bucketizer(inputCols=list(features), outputCols=[f"{f}_bin" for f in features], splitsArray=splits,
                        handleInvalid="keep").transform(rows.fillna(float("nan"), list(features)))
    values = binned.select("side", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}_bin").alias("bin"), F.nanvl(f, F.lit(None).cast("double")).alias("value"))
        for f in features])).alias("v")).select("side", "v.*")
    first, second = F.when(F.col("side") == 0, F.col("value")), F.when(F.col("side") == 1, F.col("value"))
    bins = values.groupBy("feature", "bin").agg(
        F.count(first).alias("n0"), F.count(second).alias("n1"), F.sum(first).alias("s0"), F.sum(second).alias("s1"))
    # At most 2 * QUANTILES + 4 rows for each feature from here on.
    so_far, whole = Window.partitionBy("feature").orderBy("bin"), Window.partitionBy("feature")
    gap = F.abs(F.try_divide(F.sum("n0").over(so_far), F.sum("n0").over(whole))
                - F.try_divide(F.sum("n1").over(so_far), F.sum("n1").over(whole)))
    found = bins.withColumn("gap", gap).groupBy("feature").agg(
        F.sum("n0").alias("labelled_rows"), F.sum("n1").alias("unlabelled_rows"),
        F.try_divide(F.sum("s0"), F.sum("n0")).alias("labelled_mean"),
        F.try_divide(F.sum("s1"), F.sum("n1")).alias("unlabelled_mean"), F.max("gap").alias("distance"))
    every = labelled.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none = F.lit(0).cast("bigint")
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("labelled_rows", none).alias("labelled_rows"),
        F.coalesce("unlabelled_rows", none).alias("unlabelled_rows"), "labelled_mean", "unlabelled_mean", "distance")
