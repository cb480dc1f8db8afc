"""File-to-file jobs: read raw inputs, build a table, write it as Parquet.

Every run replaces the whole output, so a rerun after a stop never duplicates rows, and
recordings or reasons that no longer occur disappear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from actigrid.operators.quality import event_rule_violations, sample_rule_violations
from actigrid.operators.samples import label_samples
from actigrid.params import DEFAULT_PARAMS, GridParams
from actigrid.plans.backtest import average_precision, backtest, scored_events
from actigrid.plans.feature_table import feature_table
from actigrid.sources.sinks import by_recording, replace_table
from actigrid.sources.tables import read_raw_events, read_raw_samples, type_samples, typed_events


def run_feature_job(spark: SparkSession, samples_path: str, events_path: str | None, output_path: str,
                    params: GridParams = DEFAULT_PARAMS, events_format: str = "csv",
                    days: Sequence[int] | None = None, series: Sequence[str] | None = None) -> None:
    """Build the feature table from raw samples (Parquet) and events (CSV or Parquet).

    events_path None builds the table for unlabelled recordings.
    """
    samples = type_samples(read_raw_samples(spark, samples_path))
    events = typed_events(read_raw_events(spark, events_path, events_format)) if events_path else None
    table = feature_table(samples, events, params, days=days, series=series)
    replace_table(by_recording(table), output_path, "series_id")


def run_quarantine_job(spark: SparkSession, samples_path: str, events_path: str, output_path: str,
                       events_format: str = "csv") -> None:
    """Write the sample and event rows that break validation rules, with their reasons."""
    raw_samples = read_raw_samples(spark, samples_path)
    raw_events = read_raw_events(spark, events_path, events_format)
    replace_table(sample_rule_violations(raw_samples), f"{output_path}/samples", "reason")
    replace_table(event_rule_violations(raw_events, raw_samples), f"{output_path}/events", "reason")


def run_backtest_job(spark: SparkSession, samples_path: str, events_path: str, output_path: str,
                     params: GridParams = DEFAULT_PARAMS, events_format: str = "csv") -> None:
    """Write the candidates of a detection backtest, and their average precision by kind and tolerance."""
    clocked = label_samples(type_samples(read_raw_samples(spark, samples_path)), None, params)
    events = typed_events(read_raw_events(spark, events_path, events_format))
    replace_table(backtest(clocked, events, params=params), f"{output_path}/candidates", "event")
    found = spark.read.parquet(f"{output_path}/candidates")
    replace_table(average_precision(found, scored_events(events, clocked)), f"{output_path}/precision", "event")
