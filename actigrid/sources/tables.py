"""Fixed-schema readers.

Raw files are read with declared schemas (never inferred), so a drifting file fails
loudly instead of changing types, and Parquet scans get column pruning and filter
pushdown.  Repeated rows are removed later, where the data is already partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actigrid.functions.timeparse import wall_time

SAMPLES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("anglez", T.FloatType()),
    T.StructField("enmo", T.FloatType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("night", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("timestamp", T.StringType()),
])

# Stretches logged as unworn, both steps included.
NONWEAR_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("first_step", T.LongType()),
    T.StructField("last_step", T.LongType()),
])

SAMPLES_TABLE = "accel_samples"
EVENTS_TABLE = "sleep_events"
UNLABELLED_TABLE = "test_samples"
TRIAL_TABLE = "trial_samples"
NONWEAR_TABLE = "trial_nonwear"
REPLAY_TABLE = "replay_samples"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw_samples(spark: SparkSession, path: str) -> DataFrame:
    """Samples as stored: series_id, step, timestamp text, anglez, enmo (float)."""
    return spark.read.schema(SAMPLES_SCHEMA).parquet(path)


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Event log as stored, from Parquet or from CSV with a header (empty field = null)."""
    if fmt == "parquet":
        return spark.read.schema(EVENTS_SCHEMA).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(EVENTS_SCHEMA)
                .option("header", "true")
                .option("enforceSchema", "false")  # columns in another order are an error, not a swap
                .option("mode", "FAILFAST")
                .option("nullValue", "")
                .option("emptyValue", None)
                .csv(path))
    raise ValueError(f"unsupported event log format: {fmt}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at `path`, on whatever file system it is."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_by_series(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table partitioned by series_id; ids stay text even where all are digits."""
    found = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType()) if f.name == "series_id" else f for f in found]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def type_samples(raw: DataFrame) -> DataFrame:
    """Typed samples, one row per delivered row (repeats are still present).

    event_start is the local wall-clock time with the UTC offset dropped.  Rows whose
    time text does not parse are left out; readings are widened to double unchanged.
    """
    return (raw
            .withColumn("event_start", wall_time("timestamp"))
            .where(F.col("event_start").isNotNull() & F.col("series_id").isNotNull()
                   & F.col("step").isNotNull())
            .select("series_id", "step", "event_start",
                    F.col("anglez").cast("double").alias("anglez"),
                    F.col("enmo").cast("double").alias("enmo")))


def type_events(raw: DataFrame) -> DataFrame:
    """Typed event log: series_id, night, event, step, event_start (wall clock)."""
    return raw.select("series_id", "night", "event", "step",
                      wall_time("timestamp").alias("event_start"))


def typed_samples(raw: DataFrame) -> DataFrame:
    """Distinct typed samples, one per (series_id, step)."""
    return type_samples(raw).dropDuplicates(["series_id", "step"])


def typed_events(raw: DataFrame) -> DataFrame:
    """Distinct typed events, one per (series_id, night, event)."""
    return type_events(raw).dropDuplicates(["series_id", "night", "event"])


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return typed_samples(read_raw_samples(spark, path))


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return typed_events(read_raw_events(spark, path, fmt))


def filter_series(df: DataFrame, ids: list[str] | None) -> DataFrame:
    """Keep the given recordings (exact string match); None keeps all.

    Applied directly on a scan, the predicate is pushed into the Parquet reader.
    """
    if ids is None:
        return df
    return df.where(F.col("series_id").isin(list(ids)))
