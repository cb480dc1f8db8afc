"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

A bounded sample of labelled texts is indexed by the terms that tell its classes apart. For
every text, the nearest examples vote with their similarity as weight. The index keeps, for
each term and block of examples, the largest weight; blocks whose best possible similarity is
below that of the neighbours already found are skipped, which changes no result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import DOCUMENT_COLUMNS, cut_lineage, id_remainder, read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (5, 7)  # a word's first letters count as terms of their own, for inflected forms
REPEATS = (2, 4)  # a term that occurs this often is a term of its own: repetition can be what tells
SAMPLE_TEXTS = 8000  # labelled texts used as examples
MAX_TERMS = 2000  # terms kept, those that tell the classes apart best
# Likelihood-ratio statistic from which a term's link to a class is taken as real (p below 1e-7).
LEAST_LINK = 30.0
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5  # weight of the sample's share of toxic texts among the votes
BLOCK = 64
THRESHOLD = 0.7
SEED = 3


def term_counts(text: str | None) -> Counter:
    """Words, word beginnings (marked by *) and repeated ones of both (by # and a number), in lower case."""
    words = Counter(WORD.findall((text or "").lower()))
    terms = Counter(words)
    for size in PREFIXES:
        for word, n in words.items():
            if len(word) > size:
                terms[word[:size] + "*"] += n
    return with_repeats(terms)


def with_repeats(terms: Counter) -> Counter:
    return terms + Counter({f"{term}#{least}": 1 for term, n in terms.items() for least in REPEATS if n >= least})


def link(toxic_with: int, with_term: int, toxic: int, total: int) -> float:
    """Likelihood-ratio statistic between a term's presence and the label."""
    cells = ((toxic_with, with_term, toxic), (with_term - toxic_with, with_term, total - toxic),
             (toxic - toxic_with, total - with_term, toxic), (total - toxic - with_term + toxic_with, total - with_term, total - toxic))
    return 2 * sum(n * math.log(n * total / (row * column)) for n, row, column in cells if n > 0)


class ExampleIndex:
    """Inverted lists of the examples' TF-IDF weights, with the largest weight of each block."""

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], frequency: dict[str, int]) -> None:
        total = len(examples)
        self.weight = {term: 1 + math.log((1 + total) / (1 + n)) for term, n in frequency.items()}
        silent = [label for _, label, counts in examples if not counts]
        self.prior = (sum(label for _, label, _ in examples) + 0.5) / (total + 1)
        self.silent_score = (sum(silent) + self.prior) / (len(silent) + 1)
        vectors = [(self.vector(tuple(sorted(counts.items()))), example, label) for example, label, counts in examples if counts]
        # Examples with the same main term lie together, which keeps the blocks' bounds tight.
        vectors.sort(key=lambda v: (max(v[0], key=lambda x: (x[1], x[0])), v[1]))
        self.ids = np.array([example for _, example, _ in vectors], np.int64)
        self.labels = np.array([label for _, _, label in vectors], np.float64)
        lists: dict[str, list] = {}
        for place, (vector, _, _) in enumerate(vectors):
            for term, weight in vector:
                lists.setdefault(term, []).append((place, weight))
        self.lists, self.blocks = {}, -(-len(vectors) // BLOCK)
        for term, entries in lists.items():
            places, weights = np.array([p for p, _ in entries]), np.array([w for _, w in entries])
            largest = np.zeros(self.blocks)
            np.maximum.at(largest, places // BLOCK, weights)
            starts = np.searchsorted(places, np.arange(self.blocks + 1) * BLOCK)
            self.lists[term] = places, weights, largest, starts

    def vector(self, counts: tuple[tuple[str, int], ...]) -> list[tuple[str, float]]:
        weights = [(term, (1 + math.log(n)) * self.weight[term]) for term, n in counts]
        length = math.sqrt(sum(w * w for _, w in weights))
        return [(term, w / length) for term, w in weights]

    def nearest(self, counts: tuple[tuple[str, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples; of equals, those that come first."""
        query = [(weight, *self.lists[term]) for term, weight in self.vector(counts) if term in self.lists]
        bound = sum((w * largest for w, _, _, largest, _ in query), np.zeros(self.blocks))
        best, similar = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] < similar[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for w, places, weights, _, starts in query:
                own = slice(starts[block], starts[block + 1])
                scores[places[own] - block * BLOCK] += w * weights[own]
            found = np.flatnonzero(scores > 0)
            best, similar = np.append(best, found + block * BLOCK), np.append(similar, scores[found])
            order = np.lexsort((best, -similar.round(9)))[:NEIGHBOURS]
            best, similar = best[order], similar[order]
        return best, similar

    def score(self, counts: tuple[tuple[str, int], ...]) -> tuple[float, list[int]]:
        """Share of toxic votes, and the ids of the three nearest examples."""
        best, similar = self.nearest(counts) if counts else ([], [])
        if not len(best):
            return self.silent_score, []
        votes = float(similar @ self.labels[best]) + PRIOR_WEIGHT * self.prior
        return votes / (float(similar.sum()) + PRIOR_WEIGHT), self.ids[best[:3]].tolist()


def fit_examples(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ExampleIndex:
    """Index the `sample_texts` labelled texts with the smallest id hashes.

    `labels` has doc_id and toxic; rows with a null label are left out, and a text with several
    labels counts as toxic if one of them says so. Without examples, every score is 0.5.
    """
    chosen = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(sample_texts))
    # At most `sample_texts` rows of two numbers are broadcast.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(cut_lineage(chosen)), "doc_id").dropDuplicates(["doc_id"]))
    kinds = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, total = kinds.get(1, 0), sum(kinds.values())
    list_terms = F.udf(lambda text: list(term_counts(text)), "array<string>")
    by_term = (sample.select("toxic", F.explode(list_terms("text")).alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")))
    strength = F.udf(lambda a, b: link(a, b, toxic, total), "double")
    chosen_terms = (by_term.where("texts >= 5").withColumn("link", strength("toxic", "texts")).where(F.col("link") >= LEAST_LINK)
                    .orderBy(F.desc("link"), "term").limit(MAX_TERMS).collect())
    frequency = {row.term: row.texts for row in chosen_terms}
    keep = F.udf(lambda text: {t: n for t, n in term_counts(text).items() if t in frequency}, "map<string,int>")
    examples = [(row.doc_id, row.toxic, row.counts) for row in sample.select("doc_id", "toxic", keep("text").alias("counts")).collect()]
    return ExampleIndex(sorted(examples, key=lambda e: e[0]), frequency)


def score_texts(spark: SparkSession, index: ExampleIndex):
    """A column function: score and nearest examples of each text; null and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = shared.value
        plain = {term.split("#")[0] for term in found.weight}
        terms_of = lru_cache(1 << 16)(lambda word: tuple(
            t for t in (word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)) if t in plain))
        judged = lru_cache(1 << 12)(found.score)
        for batch in texts:
            rows = []
            for text in batch:
                counts: Counter = Counter()
                for word, n in Counter(WORD.findall((text or "").lower())).items():
                    for term in terms_of(word):
                        counts[term] += n
                rows.append(judged(tuple(sorted((t, n) for t, n in with_repeats(counts).items() if t in found.weight))))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return score


def score_documents(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Score and evidence for every text, learned from the labels for which `training` is true.

    Repeated rows are each reported; other columns are ignored.
    """
    index = fit_examples(docs, labels.where(training))
    found = score_texts(docs.sparkSession, index)(F.col("text"))
    return docs.select("doc_id", found.alias("x")).select("doc_id", "x.score", "x.evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    held_out = id_remainder("doc_id", 3) == 1
    scored = score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")


def toxicity_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that are not toxic."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    index = fit_examples(docs, read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 3) != 1))
    return docs.where(score_texts(spark, index)(F.col("text"))["score"] < THRESHOLD)
