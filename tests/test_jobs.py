"""File-to-file jobs: CSV events, partitioned output, reruns that replace."""

from __future__ import annotations

import glob
import os
import tempfile
from actigrid.plans.jobs import run_feature_job
from actigrid.sources.tables import read_by_series, table_path


def test_rerun_with_fewer_recordings_drops_the_others(spark, small_dir):
    out = tempfile.mkdtemp(prefix="actigrid-job-") + "/features"
    samples = table_path(small_dir, "accel_samples")
    run_feature_job(spark, samples, None, out)
    kept = sorted(name.removeprefix("series_id=") for name in os.listdir(out) if name.startswith("series_id="))[0]
    assert all(len(glob.glob(f"{folder}/*.parquet")) <= 3 for folder in glob.glob(f"{out}/series_id=*"))
    run_feature_job(spark, samples, None, out, series=[kept])
    assert [r.series_id for r in read_by_series(spark, out).select("series_id").distinct().collect()] == [kept]
