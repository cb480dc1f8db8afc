"""Turn a crawled corpus into a training mix: each stage is written and read again as the next one's input.

The stages drop toxic documents, keep one document of each group of near copies, drop documents
that hold benchmark passages, blank out secrets, and repeat what is left by source weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrid.llm.decontamination import decontamination_stage
from actigrid.llm.mixing import mix_stage
from actigrid.llm.near_duplicates import near_duplicates_stage
from actigrid.llm.secrets import secrets_stage
from actigrid.llm.tables import drop_folder, read_table
from actigrid.llm.toxicity import toxicity_stage
from actigrid.session import scratch_path

STAGES = [
    ("toxicity", toxicity_stage),
    ("near_duplicates", near_duplicates_stage),
    ("decontamination", decontamination_stage),
    ("secrets", secrets_stage),
    ("mixing", mix_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result is the last stage's table, and the earlier ones are deleted."""
    docs, folder, before = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus"), None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            drop_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
