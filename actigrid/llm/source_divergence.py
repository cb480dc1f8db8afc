"""How far the sources of each language differ in their words, and which words set a source apart.

Every source of a language is a row of smoothed term shares. The distance of two rows is the sum
of their absolute differences over all common terms of the language. Tasks take a block of terms
each: a source's terms are scattered through the block's term-major index into one sum for each
other source, so that no pair of entries is ever written out. Terms that a source lacks
have one and the same share in it, which is accounted for once for each pair.

All arithmetic is on whole numbers, so results don't depend on the order of the work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actigrid.llm.tables import cut_lineage, read_table

LEAST_TEXTS = 30  # documents of its language that must hold a term
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Entries of a term block, and pairs of sources that one task compares.
BLOCK_ENTRIES, BLOCK_PAIRS = 1 << 20, 1 << 20
COUNTERS_AT_ONCE = 1 << 19
# Letters, A-Z in lower case, and bytes of characters beyond ASCII stay; all else parts terms.
KEPT_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each source's terms, and an empty term for each source."""
    occurrences: dict[tuple, Counter] = {}
    texts: dict[tuple, Counter] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), terms in occurrences.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in terms], "n": terms.values(),
                                "texts": [texts[lang, source][t] for t in terms]})
        occurrences.clear()
        texts.clear()

    held = 0
    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"], strict=True):
            terms = text.encode().translate(KEPT_BYTES).split()
            distinct = set(terms)
            occurrences.setdefault((lang, source), Counter({b"": 0})).update(terms)
            texts.setdefault((lang, source), Counter()).update(distinct)
            held += len(distinct)
            if held > COUNTERS_AT_ONCE:
                yield from counted()
                held = 0
    yield from counted()


def common_terms(docs: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """(lang, source, term, n, everywhere): occurrences in the source and in its language, of terms common there.

    Every source also has a row with an empty term.
    """
    found = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (found.mapInPandas(count_terms, "lang string, source string, term string, n long, texts long")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    same_term = Window.partitionBy("lang", "term")
    return cut_lineage(counts.withColumns({"everywhere": F.sum("n").over(same_term), "holders": F.sum("texts").over(same_term),
                                           "first": F.row_number().over(same_term.orderBy("source")) == 1})
                       .where((F.col("holders") >= least_texts) | (F.col("term") == "")).drop("texts", "holders"))


def share(count: Column | str, total: str) -> Column:
    """Smoothed share of a term in a total, in billionths and at least 1; exact at any size."""
    count = F.col(count) if isinstance(count, str) else count
    whole = (count.cast("decimal(19,0)") + F.lit(SMOOTHING).cast("decimal(1,0)")) * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", whole, (F.col(total) + SMOOTHING * F.col("terms")).cast("decimal(19,0)")) + 1


def distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, the sum of its distances to all values."""
    values = np.sort(values)
    sums = np.append(0, np.cumsum(values))
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def compare_sources(entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances over one block of terms, from each of the task's own sources to every other one."""
    names, zero = pd.Index(sources["source"]), sources["zero"].to_numpy(np.int64)
    own = np.flatnonzero(sources["own"])
    entries = entries.sort_values("term", kind="stable")
    holder, value = names.get_indexer(entries["source"]), entries["share"].to_numpy(np.int64)
    term = pd.factorize(entries["term"])[0]
    starts = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    of_source = np.argsort(holder, kind="stable")
    bounds = np.searchsorted(holder[of_source], np.arange(len(names) + 1))
    held = [of_source[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    size = np.diff(bounds)
    to_own = np.array([distances(value[rows], zero[own]) for rows in held])
    found = np.zeros((len(own), len(names)), np.int64)
    for column, me in enumerate(own):
        # Each of the source's terms leads to a run of the index, one entry for each source that has the term.
        first, length = starts[term[held[me]]], np.diff(starts)[term[held[me]]]
        entry = np.arange(length.sum()) + np.repeat(first - np.append(0, np.cumsum(length)[:-1]), length)
        mine, peer, theirs = np.repeat(value[held[me]], length), holder[entry], value[entry]
        total = distances(value[held[me]], zero) + to_own[:, column] + (len(starts) - 1 - size - size[me]) * np.abs(zero - zero[me])
        np.add.at(total, peer, np.abs(mine - theirs) - np.abs(mine - zero[peer]) - np.abs(theirs - zero[me]) + np.abs(zero[peer] - zero[me]))
        found[column] = total
    row, item = np.nonzero(own[:, None] != np.arange(len(names)))
    labels = names.to_numpy(object)
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": labels[own[row]], "item": labels[item], "value": found[row, item]})


def source_distances(entries: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each ordered pair of sources of a language."""
    blocks, parts = (F.greatest(F.lit(1), F.ceil(size)).cast("int") for size in
                     (F.col("entries") / BLOCK_ENTRIES, F.col("sources") * F.col("sources") / BLOCK_PAIRS))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    placed = (entries.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), parts.alias("parts"))
              .withColumn("part", every(F.col("parts"))).drop("parts"))
    peers = (sources.withColumns({"parts": parts, "block": every(blocks)}).withColumn("part", every(F.col("parts")))
             .select("lang", "source", "zero", "block", "part", (F.pmod(F.xxhash64("source"), "parts") == F.col("part")).alias("own"))
             .toDF("lang", "source", "zero", "block", "part", "own"))  # columns of its own, as both sides come from one table
    key = ["lang", "block", "part"]
    return (placed.groupBy(*key).cogroup(peers.groupBy(*key)).applyInPandas(compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_texts: int = LEAST_TEXTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what each source of a language is far from, and by which terms.

    Terms are runs of letters, where any character beyond ASCII is a letter; those in at least `least_texts` documents of
    the language count. Part `pair` gives the distance to every other source; part `term` the `top_terms` terms that are
    more common in the source than in its language, by the difference. Shares are in billionths.

    Null texts, languages and sources are taken as empty ones. A source without common terms has equal shares of all
    of them; in a language without any, all distances are 0. Repeated rows count each. Other columns are ignored.
    """
    found = common_terms(docs, least_texts)
    real = F.col("term") != ""
    langs = found.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_if(real & F.col("first")).alias("terms"),
                                      F.count_if(real).alias("entries"), F.count_if(~real).alias("sources"))
    sources = found.groupBy("lang", "source").agg(F.sum("n").alias("words")).join(langs, "lang")
    entries = found.where(real).join(sources, ["lang", "source"]).withColumn("share", share("n", "words"))
    pairs = source_distances(entries, sources.withColumn("zero", F.when(F.col("terms") > 0, share(F.lit(0), "words")).otherwise(0)))
    terms = (entries.select("lang", "source", F.col("term").alias("item"), (F.col("share") - share("everywhere", "lang_words")).alias("value"))
             .where("value > 0"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
              for part, df in (("pair", pairs), ("term", terms))]
    return ranked[0].unionAll(ranked[1].where(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the corpus's sources in each language, and the terms that set them apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
