"""The feature job stays inside the JVM and reads only what it needs."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from actigrid.plans import queries as q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_feature_table_has_no_python_udf(spark, small_dir):
    plan = _plan(q.sleep_feature_table(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_feature_table_reads_the_samples_once(spark, medium_dir):
    table = q.sleep_feature_table(spark, medium_dir)
    rows = table.agg(*[F.max(c) for c in table.columns])
    assert rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Scan parquet.*accel_samples", final)) == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(q.sample_clock(spark, small_dir))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("enmo" not in line for line in read_schemas)


def test_series_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(q.series_filter(spark, small_dir, ["abc"]))
    assert "PushedFilters: [IsNotNull(series_id), In(series_id" in plan or "EqualTo(series_id" in plan


def test_building_a_plan_runs_no_job(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    q.sleep_feature_table(spark, small_dir)
    assert len(tracker.getJobIdsForGroup(None)) == before
