"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each text in short windows, forwards and backwards, labels every byte
position, and averages the positions' log probabilities over the document. It is trained in
numpy by backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import id_remainder, read_table

UNKNOWN = "und"
WINDOW = 48  # bytes that the network reads in one go
UNITS = 8
SAMPLE_TEXTS = 2000  # labelled texts used for training, over all languages
SAMPLE_WINDOWS = 4  # windows taken of each, spread over the whole text
STEPS = 400
BATCH = 192
RATE = 0.02
SEED = 5
PLACES = 1 << 40  # range of the hashes by which texts are sampled
WINDOWS_AT_ONCE = 4096
EVIDENCE = 8


def windows(data: bytes) -> np.ndarray:
    """The bytes in rows of WINDOW; the last row is filled up with spaces."""
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW, b" "), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Weights of both directions; arrays hold units in rows and windows in columns.

    Rows of the gates: update, reset, candidate. Sigmoids are taken as shifted tanh.
    """

    def __init__(self, languages: list[str], seed: int = SEED) -> None:
        draw, n = np.random.default_rng(seed), UNITS
        self.languages = languages
        self.p = {}
        for d in "fb":
            self.p[f"input_{d}"] = draw.normal(0, 0.3, (256, 3 * n)).astype("f4")
            self.p[f"gates_{d}"] = draw.normal(0, 0.3, (2 * n, n)).astype("f4")
            self.p[f"state_{d}"] = draw.normal(0, 0.3, (n, n)).astype("f4")
            self.p[f"label_{d}"] = draw.normal(0, 0.3, (len(languages), n)).astype("f4")
        self.p["bias"] = np.zeros((len(languages), 1), "f4")

    def run(self, rows: np.ndarray, d: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Position and state, in reading order; `keep` collects what training needs."""
        p, n = self.p, UNITS
        h = np.zeros((n, len(rows)), "f4")
        for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
            x = p[f"input_{d}"].take(rows[:, t], 0).T
            gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:2 * n] + p[f"gates_{d}"] @ h))
            z, r = gates[:n], gates[n:]
            c = np.tanh(x[2 * n:] + p[f"state_{d}"] @ (r * h))
            new = h + z * (c - h)
            if keep is not None:
                keep.append((t, h, z, r, c, new))
            h = new
            yield t, h

    def position_log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """(position, language, window)"""
        scores = np.empty((WINDOW, len(self.languages), len(rows)), "f4")
        for t, h in self.run(rows, "f"):
            np.matmul(self.p["label_f"], h, out=scores[t])
        for t, h in self.run(rows, "b"):
            scores[t] += self.p["label_b"] @ h
        scores += self.p["bias"]
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all positions, by backpropagation through time."""
        p, n = self.p, UNITS
        kept: dict[str, list] = {"f": [], "b": []}
        scores = np.zeros((WINDOW, len(self.languages), len(rows)), "f4") + p["bias"]
        for d in "fb":
            for t, h in self.run(rows, d, kept[d]):
                scores[t] += p[f"label_{d}"] @ h
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[:, labels, np.arange(len(rows))] -= 1
        error /= len(rows) * WINDOW
        out = {k: np.zeros_like(v) for k, v in p.items()}
        out["bias"] = error.sum((0, 2))[:, None]
        for d in "fb":
            back = np.zeros((n, len(rows)), "f4")
            for t, h, z, r, c, new in reversed(kept[d]):
                out[f"label_{d}"] += error[t] @ new.T
                back = back + p[f"label_{d}"].T @ error[t]
                of_c = back * z * (1 - c * c)
                of_rh = p[f"state_{d}"].T @ of_c
                of_gates = np.concatenate([back * (c - h) * z * (1 - z), of_rh * h * r * (1 - r)])
                out[f"state_{d}"] += of_c @ (r * h).T
                out[f"gates_{d}"] += of_gates @ h.T
                np.add.at(out[f"input_{d}"], rows[:, t], np.concatenate([of_gates, of_c]).T)
                back = back * (1 - z) + of_rh * r + p[f"gates_{d}"].T @ of_gates
        return out

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = SEED) -> None:
        """Adam over random batches, with every language drawn equally often."""
        draw = np.random.default_rng(seed)
        chance = 1 / np.bincount(labels, minlength=len(self.languages))[labels]
        chance /= chance.sum()
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = draw.choice(len(rows), BATCH, p=chance)
            rate = RATE * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in self.gradients(rows[pick], labels[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.p[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype("f4")

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean log probabilities over all positions of each text: (text, language)."""
        total = np.zeros((len(texts), len(self.languages)))
        blocks, owners, held = [], [], 0

        def flush() -> None:
            nonlocal blocks, owners, held
            if held:
                by_window = self.position_log_probabilities(np.concatenate(blocks)).sum(0).T
                np.add.at(total, np.concatenate(owners), by_window)
            blocks, owners, held = [], [], 0

        for i, data in enumerate(texts):
            rows = windows(data)
            for at in range(0, len(rows), WINDOWS_AT_ONCE):
                part = rows[at:at + WINDOWS_AT_ONCE]
                blocks.append(part)
                owners.append(np.full(len(part), i))
                held += len(part)
                if held >= WINDOWS_AT_ONCE:
                    flush()
        flush()
        return total / np.array([max(1, -(-len(t) // WINDOW)) * WINDOW for t in texts])[:, None]


def train_network(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Train on about `sample_texts` labelled texts, equally many of each language, or all of a rare one; None without any.

    Which texts are taken follows from their hashes alone, so what the tasks send does not grow with their number. Of
    each text only SAMPLE_WINDOWS stretches reach the driver, taken at even distances.
    """
    text, label = F.lower(text_col), F.col(label_col).cast("string")
    stretch = lambda i: F.substring(text, (F.length(text) * i / SAMPLE_WINDOWS + 1).cast("int"), F.lit(WINDOW))
    totals = docs.where(label.isNotNull()).groupBy(label.alias("label")).count().collect()
    place = F.pmod(F.xxhash64(F.lit(SEED), F.col(id_col), F.crc32(F.encode(F.left(text_col, F.lit(WINDOW)), "UTF-8"))), F.lit(PLACES))
    taken = F.lit(False)
    for row in totals:
        taken |= (label == row.label) & (place < math.ceil(PLACES * min(1.0, sample_texts / len(totals) / row["count"])))
    rows = sorted(docs.where(taken).where(F.col(text_col).rlike(r"\p{L}"))
                  .select(place.alias("place"), label.alias("label"), *[stretch(i).alias(f"part{i}") for i in range(SAMPLE_WINDOWS)]).collect())
    if not rows:
        return None
    languages = sorted({row.label for row in rows})
    parts = [(row[f"part{i}"].encode()[:WINDOW], languages.index(row.label)) for row in rows for i in range(SAMPLE_WINDOWS)]
    parts = [(part, label) for part, label in parts if len(part) > WINDOW // 4] or parts
    network = ByteNetwork(languages)
    network.train(np.concatenate([windows(part or b" ") for part, _ in parts]), np.array([label for _, label in parts]))
    return network


def identify(network: ByteNetwork | None) -> callable:
    """A column function: the language of each text and its probability."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            texts_now = [(text or "").lower() for text in batch]
            known = np.array([network is not None and any(map(str.isalpha, text)) for text in texts_now], bool)
            languages, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known.any():
                # Neighbouring positions agree by nature, so a text counts as EVIDENCE independent ones.
                pooled = network.pooled([t.encode("utf-8", "replace") for t, k in zip(texts_now, known, strict=True) if k])
                odds = np.exp((pooled - pooled.max(1, keepdims=True)) * EVIDENCE)
                languages[known] = np.array(network.languages, object)[odds.argmax(1)]
                scores[known] = odds.max(1) / odds.sum(1)
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return predict


def predict_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "lang") -> DataFrame:
    """Language and score of every text, learned from the rows for which `training` is true.

    A text that is null or has no letter is `und` with score 0, and so is every text if no row
    is labelled. Repeated rows are each reported; other columns are ignored.
    """
    network = train_network(docs.where(training), id_col, text_col, label_col)
    return docs.select(F.col(id_col), identify(network)(F.col(text_col)).alias("x")).select(id_col, "x.lang_pred", "x.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    held_out = id_remainder("doc_id", 4) == 2
    found = predict_languages(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
