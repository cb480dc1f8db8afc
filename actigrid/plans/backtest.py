"""Backtest event detection on scored recordings: candidates, matches and average precision.

Candidate onsets and wakeups are the ends of long calm periods.  How sure each one is comes
from a small model of which candidates proved right in other recordings.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actigrid.operators.rhythm import calm_periods
from actigrid.operators.sequence import ordered_scan
from actigrid.params import DEFAULT_PARAMS, GridParams
from actigrid.session import checkpoint_root

INPUTS = ["log_span", "longest", "at_edge"]
TOLERANCES = (12, 36, 60, 90, 120, 150, 180, 240, 300, 360)
CANDIDATE = "series_id string, event string, step bigint, score double, within int, hit_step bigint"
SCORE_CHUNKS = 4096


def scored_events(events: DataFrame, clocked: DataFrame) -> DataFrame:
    """Distinct onsets and wakeups whose step was delivered."""
    return (events.where(F.col("event").isin("onset", "wakeup") & F.col("step").isNotNull())
            .select("series_id", "event", "step").distinct()
            .join(clocked.select("series_id", "step"), ["series_id", "step"]).select("series_id", "event", "step"))


def candidates(clocked: DataFrame, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Both ends of every calm period, with what tells sure candidates from doubtful ones."""
    night, span = Window.partitionBy("series_id", "night"), F.col("end_step") - F.col("start_step") + 1
    ends = clocked.groupBy("series_id").agg(F.min("step").alias("_first"), F.max("step").alias("_last"))
    periods = calm_periods(clocked, params).withColumn("_span", span).join(ends, "series_id")
    kinds = F.array(F.struct(F.lit("onset").alias("event"), F.col("start_step").alias("step")),
                    F.struct(F.lit("wakeup").alias("event"), F.col("end_step").alias("step")))
    return (periods.withColumns({"log_span": F.log(F.col("_span").cast("double")),
                                 "longest": (F.col("_span") == F.max("_span").over(night)).cast("double")})
            .select("*", F.explode(kinds).alias("c")).select("series_id", "c.*", "log_span", "longest", "_first", "_last")
            .withColumn("at_edge", F.col("step").isin(F.col("_first"), F.col("_last")).cast("double")).drop("_first", "_last"))


def match(rows: pd.DataFrame) -> pd.DataFrame:
    """Match one recording's candidates of one kind, the surest first, with the nearest free event.

    Rows without a score are the events.  Of two events equally near, the earlier is taken.
    """
    free = sorted(rows.loc[rows["score"].isna(), "step"])
    found = rows[rows["score"].notna()].sort_values(["score", "step"], ascending=[False, True])
    hits = []
    for step, within in zip(found["step"], found["within"], strict=True):
        near = min(free, key=lambda event: (abs(event - step), event), default=None)
        hit = near is not None and abs(near - step) <= within
        hits.append(near if hit else None)
        if hit:
            free.remove(near)
    return found.assign(hit_step=pd.array(hits, "Int64"))[["series_id", "event", "step", "score", "within", "hit_step"]]


def matched(scored: DataFrame, events: DataFrame, tolerances: tuple[int, ...] = TOLERANCES[-1:]) -> DataFrame:
    """Each candidate with the event it matches, for each tolerance in steps (`within`)."""
    columns = ["series_id", "event", "step", "score"]
    both = scored.select(*columns).unionByName(events.withColumn("score", F.lit(None).cast("double")).select(*columns))
    each = both.withColumn("within", F.explode(F.array(*[F.lit(t) for t in tolerances])))
    return each.groupBy("series_id", "event", "within").applyInPandas(match, CANDIDATE)


def backtest(clocked: DataFrame, events: DataFrame, folds: int = 4, params: GridParams = DEFAULT_PARAMS) -> DataFrame:
    """Candidates in every recording with scored events, and the event that each one matches.

    clocked: labelled samples without events; events: typed events.  Recordings are dealt into
    folds, and a candidate's score comes from a model fitted on the other folds.  Where those
    hold no scored event, longer periods are surer.
    """
    checkpoint_root(clocked.sparkSession)
    truth = scored_events(events, clocked).checkpoint()
    found = candidates(clocked, params).join(truth.select("series_id").distinct(), "series_id", "left_semi")
    found = found.withColumn("score", F.col("log_span") / (F.col("log_span") + 1) * (1 - F.col("at_edge") / 2)).checkpoint()
    label = matched(found, truth).select("series_id", "event", "step", F.col("hit_step").isNotNull().cast("double").alias("label"))
    rows = (found.join(label, ["series_id", "event", "step"])
            .withColumn("_fold", F.pmod(F.xxhash64("series_id"), F.lit(folds))).checkpoint())
    parts = []
    for k in range(folds):
        train, test = rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k)
        if train.select("label").distinct().count() == 2:
            model = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"),
                                     LogisticRegression(regParam=0.01)]).fit(train)
            test = model.transform(test.drop("score")).withColumn("score", vector_to_array("probability")[1])
        parts.append(test.select("series_id", "event", "step", "score"))
    return matched(reduce(DataFrame.unionByName, parts), truth).drop("within")


def average_precision(found: DataFrame, events: DataFrame, tolerances: tuple[int, ...] = TOLERANCES) -> DataFrame:
    """(event, within, average_precision): how well falling scores rank the right candidates of all recordings."""
    ranked = (matched(found, events, tolerances)
              .withColumns({"_hit": F.col("hit_step").isNotNull().cast("bigint"), "_doubt": -F.col("score"),
                            "_chunk": F.floor((1 - F.col("score")) * SCORE_CHUNKS)}))
    ranked = ordered_scan(ranked, ["event", "within"], "_chunk", ["_doubt", "series_id", "step"], sum_cols=["_hit"], position="_rank")
    gained = (ranked.where("_hit = 1").groupBy("event", "within")
              .agg(F.sum(F.col("cum__hit") / (F.col("_rank") + 1)).alias("_gain")))
    every = (events.groupBy("event").agg(F.count(F.lit(1)).alias("_events"))
             .withColumn("within", F.explode(F.array(*[F.lit(t) for t in tolerances]))))
    return every.join(gained, ["event", "within"], "left").select(
        "event", "within", (F.coalesce("_gain", F.lit(0.0)) / F.col("_events")).alias("average_precision"))
