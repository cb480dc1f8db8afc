"""Mix text sources to target weights by capped water-filling.

A source's target is its weight's share of the budget, but at most `max_epochs` times its
own words; what a capped source cannot take goes to the others in proportion to their
weights. Within a source, every document is repeated a whole number of times, and a seeded
random order decides which documents get one repetition more. The last of these is taken in
part, so that each source meets its target to within a few words.

Everything is built from DataFrame expressions. The only global ordering is over one row for
each source; the order within a source is found from sums over hash ranges, never by sorting
a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.llm.tables import DOCUMENT_COLUMNS, broadcast_if_small, cut_lineage, read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
# A source's documents fall into 2**HASH_RANGE_BITS ranges of their random order.
HASH_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight_cycle=WEIGHT_CYCLE, budget_share: float = BUDGET_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Targets in words for `sizes` (no_source, source, source_size), one row for each source.

    Sources in code-point order, null last, get the weights of `weight_cycle` in turn.
    Filling all sources in proportion to their weights, a source is capped if the budget
    still suffices when the level reaches its cap; the rest share what is left.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    place = F.row_number().over(Window.orderBy("no_source", "source"))
    by_level = Window.orderBy("level", "no_source", "source")
    up_to, after = by_level.rowsBetween(Window.unboundedPreceding, 0), by_level.rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    filled = (sizes
              .withColumn("weight", F.element_at(cycle, ((place - 1) % len(weight_cycle) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
              .withColumn("capped", F.sum("cap").over(up_to)
                          + F.col("level") * F.coalesce(F.sum("weight").over(after), F.lit(0.0)) <= F.col("budget")))
    spent = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    share = (F.col("budget") - spent) * F.col("weight") / open_weight
    return filled.select("no_source", "source", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(F.least(share, F.col("cap"))).alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = SEED, **limits) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and one row for each source that says what to take of them.

    Documents (id, size, no_source, source, place): `place` is the seeded random place of a document
    in its source. Plan: source_size, target, `whole` repetitions of every document, and one
    more for documents placed before `last_place`; those at `last_place` get `part` of one.
    """
    source = F.col(source_col).cast("string")
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"), source.isNull().alias("no_source"),
        F.coalesce(source, F.lit("")).alias("source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("place")))
    key = ["no_source", "source"]
    ranges = (sized.groupBy(*key, F.shiftright("place", 64 - HASH_RANGE_BITS).alias("range"))
              .agg(F.sum("size").alias("range_size")))
    targets = source_targets(ranges.groupBy(*key).agg(F.sum("range_size").alias("source_size")), **limits)
    quota = F.round("target").cast("long")
    targets = (targets
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0))
               .withColumn("more", quota - F.col("whole") * F.col("source_size")))
    before = F.sum("range_size").over(Window.partitionBy(*key).orderBy("range")) - F.col("range_size")
    last_range = (ranges.withColumn("before", before).join(targets.select(*key, "more"), key)
                  .where((F.col("before") <= F.col("more")) & (F.col("more") < F.col("before") + F.col("range_size")))
                  .select(*key, "range", "before", "more"))
    # One hash range for each source: its documents are few enough to put in order.
    inside = (sized.withColumn("range", F.shiftright("place", 64 - HASH_RANGE_BITS)).join(last_range, [*key, "range"])
              .groupBy(*key, "place").agg(F.sum("size").alias("size"), F.first("before").alias("before"),
                                          F.first("more").alias("more")))
    start = F.col("before") + F.sum("size").over(Window.partitionBy(*key).orderBy("place")) - F.col("size")
    last = (inside.withColumn("start", start)
            .where((F.col("start") <= F.col("more")) & (F.col("more") < F.col("start") + F.col("size")))
            .select(*key, F.col("place").alias("last_place"), ((F.col("more") - F.col("start")) / F.col("size")).alias("part")))
    # Joined by source, all texts of a large source would meet in one task.
    return sized, broadcast_if_small(targets.join(last, key, "left").drop("more"))


def taken_words() -> Column:
    """Words taken of a document that is joined with its source's plan."""
    more = (F.when(F.col("place") < F.col("last_place"), F.col("size"))
            .when(F.col("place") == F.col("last_place"), F.floor(F.col("size") * F.col("part")))
            .otherwise(F.lit(0)))
    return (F.col("whole") * F.col("size") + more).cast("long")


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """For each document: its size, its source's size and target, and the words the mix takes of it.

    A null text has size 0 and nothing is taken of it; a null source is a source of its own.
    Rows with the same id share one place in the order, so each gets the same part. An empty
    table gives an empty result. Other columns are ignored.
    """
    sized, plan = mix_plan(docs, **options)
    return (sized.join(plan, ["no_source", "source"])
            .select("id", "size", "source_size", F.col("target").cast("double").alias("target"), taken_words().alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = SEED, **limits) -> DataFrame:
    """The mix itself: `docs` with every document repeated as planned, numbered by `repetition`.

    A document taken in part keeps its first words, joined by single spaces, in its last repetition.
    """
    _, plan = mix_plan(docs, seed=seed, **limits)
    plan = plan.select("no_source", F.col("source").alias("plan_source"), "whole", "last_place", "part")
    own = list(docs.columns)
    joined = (docs.withColumns({"place": F.xxhash64(F.lit(seed), F.col("doc_id")), "size": word_count(F.col("text"))})
              .join(plan, (F.col("source").isNull() == F.col("no_source"))
                    & (F.coalesce("source", F.lit("")) == F.col("plan_source")))
              .withColumn("taken", taken_words()).where("taken > 0"))
    repeated = joined.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    words = F.filter(F.split("text", WORD_BREAK), lambda w: w != "")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), " "))
    return (repeated.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(*own, "repetition"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of each document of the corpus."""
    return mix_report(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")).withColumnRenamed("id", "doc_id")


def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents of the training mix, repeated as planned."""
    return mixed_documents(docs.select(*DOCUMENT_COLUMNS))
