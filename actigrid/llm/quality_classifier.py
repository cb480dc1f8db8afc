"""Text quality learned from labelled texts: naive Bayes features under a linear support vector machine.

A text is the set of its character n-grams, and of the longest runs of one repeated word. Each
n-gram weighs as much as the logarithm of its share in good texts over its share in bad ones. A hinge-loss model
over these weights is fitted by dual coordinate descent, which visits one text at a time. Margins become
probabilities by a logistic curve, fitted on texts that the model in question did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import cut_lineage, id_remainder, read_table

SAMPLE_TEXTS = 4000  # labelled texts that the model is fitted on, half of each class where there are enough
NGRAM_BYTES = 3
FEATURE_BITS = 16
RUNS = (2, 4, 8, 16)  # a word repeated this often in a row is a feature of its own
COST = 1.0
EPOCHS = 20
THRESHOLD = 0.5
SEED = 5
PIECE_BYTES = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """One flag for each feature, true if the text has it. An empty text has none."""
    has = np.zeros((1 << FEATURE_BITS) + len(RUNS), bool)
    codes = np.frombuffer((text or "").encode(), np.uint8)
    for start in range(0, len(codes), PIECE_BYTES):
        piece = codes[start:start + PIECE_BYTES + NGRAM_BYTES - 1].astype(np.uint32)
        key = np.zeros(len(piece), np.uint32)
        for size in range(1, min(NGRAM_BYTES, len(piece)) + 1):
            key = key[:len(piece) - size + 1] * np.uint32(257) + piece[size - 1:] + np.uint32(1)
            has[(key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)] = True
    words = (text or "").split()
    ends = np.flatnonzero([*(a != b for a, b in zip(words, words[1:])), True]) if words else np.empty(0, int)
    longest = np.diff(ends, prepend=-1).max(initial=0)
    has[1 << FEATURE_BITS:] = [longest >= run for run in RUNS]
    return has


def count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share in good texts over its share in bad ones; 0 for features that no text has."""
    counts = np.ones((2, (1 << FEATURE_BITS) + len(RUNS)))
    for features, label in zip(texts, good, strict=True):
        counts[int(label), features] += 1
    shares = np.log(counts / counts.sum(1, keepdims=True))
    return np.where(counts.sum(0) > 2, shares[1] - shares[0], 0.0)


def fit_weights(texts: list[np.ndarray], good: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray, float]:
    """Count ratios, weights and bias of the hinge-loss model (squared-norm penalty, dual coordinate descent).

    `texts` holds the numbers of each text's features. Scaled vectors have length 1, and the bias is the weight of a
    feature that is 1 in every text. Classes count alike, however many texts they have.
    """
    ratio = count_ratios(texts, good)
    vectors = [unit(ratio[features]) for features in texts]
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(good) / (2 * np.maximum(1, np.where(good, good.sum(), (~good).sum())))
    weights, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(good))
    draw = np.random.default_rng(SEED)
    for _ in range(epochs):
        for i in draw.permutation(len(good)):
            margin = sign[i] * (weights[texts[i]] @ vectors[i] + bias)
            new = min(max(alpha[i] + (1 - margin) / (vectors[i] @ vectors[i] + 1), 0.0), limit[i])
            change, alpha[i] = (new - alpha[i]) * sign[i], new
            weights[texts[i]] += change * vectors[i]
            bias += change
    return ratio, weights, bias


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(np.sqrt(vector @ vector), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Margin of a text, and the logistic curve (slope, offset) that makes a probability of it."""

    ratio: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ unit(self.ratio[features]) + self.bias)

    def score(self, margin: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of the good class, by Newton's method on slightly softened labels."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, curve = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (target - chance) - 1e-3 * curve
        curve += np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def fit_model(texts: list[np.ndarray], good: np.ndarray, good_share: float = 0.5) -> QualityModel | None:
    """The model of labelled texts; none if there are fewer than two texts of either class.

    good_share: share of good texts where the model will be used, which moves the probabilities.
    """
    if min(good.sum(), (~good).sum()) < 2:
        return None
    margins, fold = np.zeros(len(good)), np.zeros(len(good), int)
    for label in (True, False):
        fold[good == label] = np.arange((good == label).sum()) % 2
    for part in (0, 1):
        seen = np.flatnonzero(fold != part)
        half = QualityModel(*fit_weights([texts[i] for i in seen], good[seen]))
        for i in np.flatnonzero(fold == part):
            margins[i] = half.margin(texts[i])
    slope, offset = logistic_curve(margins, good)
    log_odds = lambda share: np.log(share / (1 - share))
    return QualityModel(*fit_weights(texts, good), slope, float(offset + log_odds(good_share) - log_odds(good.mean())))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_texts: int) -> tuple[DataFrame, float | None]:
    """About `sample_texts` labelled texts, half of each class where there are enough, and the share of good ones in all labels."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    totals = {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    place = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 30))
    limit = sum((F.when(F.col("good") == label, F.lit(int((1 << 30) * min(1.0, sample_texts / 2 / n)))).otherwise(0)
                 for label, n in totals.items()), F.lit(0))
    # About `sample_texts` rows of two numbers are broadcast, whatever the number of labels.
    chosen = F.broadcast(cut_lineage(known.where(place < limit)))
    share = totals.get(1, 0) / sum(totals.values()) if totals else None
    return docs.select("doc_id", "text").join(chosen, "doc_id"), share


def learn_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel | None:
    """Fit the model on a sample of the labelled texts; `labels` has doc_id and quality (1 good, 0 bad).

    Rows with a null label are left out, and a text with several labels is bad if one of them says so.
    """
    pack = F.pandas_udf(lambda texts: texts.map(lambda text: np.packbits(text_features(text)).tobytes()), "binary")
    sample, share = labelled_sample(docs, labels, sample_texts)
    rows = sorted(tuple(row) for row in sample.select("doc_id", pack("text"), "good").distinct().collect())
    texts = [np.flatnonzero(np.unpackbits(np.frombuffer(flags, np.uint8))) for _, flags, _ in rows]
    return fit_model(texts, np.array([good == 1 for *_, good in rows], bool), share or 0.5)


def quality_score(spark: SparkSession, model: QualityModel | None, text: Column) -> Column:
    """Probability that a text is good; 0.5 for all texts without a model. Null is an empty text."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in texts:
            yield pd.Series([known.score(known.margin(np.flatnonzero(text_features(text)))) for text in batch], dtype="float64")

    return score(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training."""
    docs, labels, held_out = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), id_remainder("doc_id", 3) == 1
    model = learn_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
