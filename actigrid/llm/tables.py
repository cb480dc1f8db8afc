"""Readers and small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.session import checkpoint_root

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SMALL_ROWS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store `df` in the cluster's shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Store a table of a few numbers or names a row, and broadcast it if it has at most `SMALL_ROWS` rows.

    The large side of a join then needs no shuffle; beyond that size, both sides are shuffled as usual.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= SMALL_ROWS else stored


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo `modulus`: a stable split into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate rows, on whatever file system it is. Only for folders that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
