"""Find benchmark passages in documents by the q-gram lemma.

If a passage of m characters occurs with at most e edits, then at least m + 1 - q(e + 1) of its
character q-grams occur too, near one diagonal of the alignment. Shared q-grams are counted in
overlapping bands of diagonals; only bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import DOCUMENT_COLUMNS, cut_lineage, read_table

Q = 12
EDITS = 0.05  # edits allowed for each character of a passage
PIECE = 160  # longer passages are searched in overlapping pieces of this many characters
LEAST_CHARS = 40  # shorter passages must occur without edits, as words of their own
LEAST_EXACT = 5  # and below this they are single words, which say nothing
BAND = 16  # diagonals between the starts of neighbouring bands, each of which is twice as wide
PATTERN_CHARS = 20_000_000  # characters of passages searched in one pass; more take more passes
TEXT_CHARS = 1 << 20  # characters of texts read in one go
FACTOR = 0x9E3779B97F4A7C15
FILTER_BITS = 22


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every q-gram; twelve characters are put together from eight and four."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(h) < Q:
        return np.empty(0, np.uint64)
    power = [np.uint64(pow(FACTOR, n, 1 << 64)) for n in (1, 2, 4)]
    two = h[:-1] * power[0] + h[1:]
    four = two[:-2] * power[1] + two[2:]
    eight = four[:-4] * power[2] + four[4:]
    h = eight[:-4] * power[2] + four[8:]
    return h ^ (h >> np.uint64(29))


def edits_within(piece: str, region: str, most: int) -> int | None:
    """Fewest edits that turn `piece` into a part of `region`, if at most `most`.

    Only the first diagonals of the alignment are computed: those of a band, and `most` on each side.
    """
    width = 2 * (BAND + most) + 1
    other = np.full(len(piece) + width + 1, -1, np.int64)
    codes = np.array(list(map(ord, region[:len(other)])), np.int64)
    other[:len(codes)] = codes
    inside = len(codes)
    steps = np.arange(width)
    row = np.where(steps <= inside, 0, most + 1)
    for i, c in enumerate(map(ord, piece)):
        at = i + steps  # the character of the region on each diagonal
        same = other[np.clip(at, 0, len(other) - 1)] == c
        best = np.minimum(row + ~same, np.append(row[1:], most + 1) + 1)
        row = np.minimum.accumulate(best - steps) + steps  # characters of the region that are left out
        if row.min() > most:
            return None
    found = int(row[steps + len(piece) <= inside].min(initial=most + 1))
    return found if found <= most else None


class PassageIndex:
    """Pieces of the passages, and where each q-gram stands in them."""

    def __init__(self, passages: list[tuple[int, str]]) -> None:
        self.pieces, short = [], {}
        for item, text in passages:
            text = normal(text)
            if LEAST_EXACT <= len(text) < LEAST_CHARS:
                short.setdefault(text, set()).add(item)
            if len(text) >= LEAST_CHARS:
                starts = range(0, max(1, len(text) - PIECE // 2), PIECE // 2) if len(text) > PIECE else [0]
                self.pieces += [(item, text[min(s, max(0, len(text) - PIECE)):][:PIECE]) for s in starts]
        self.most = np.array([min(math.floor(EDITS * len(p)), (len(p) + 1) // Q - 2) for _, p in self.pieces], np.int64)
        self.bound = np.array([len(p) + 1 for _, p in self.pieces], np.int64) - Q * (self.most + 1)
        hashes = [gram_hashes(p) for _, p in self.pieces] or [np.empty(0, np.uint64)]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.piece = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.short = ahocorasick.Automaton() if short else None
        for text, items in short.items():
            self.short.add_word(text, (text, items))
        if short:
            self.short.make_automaton()
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def short_leaks(self, text: str) -> set[int]:
        """Items whose short passage stands in the text and doesn't begin or end inside a word."""
        found = set()
        for end, (passage, items) in self.short.iter(text) if self.short else ():
            start = end - len(passage)
            inside = start >= 0 and text[start].isalnum() and passage[0].isalnum() or passage[-1].isalnum() and text[end + 1:end + 2].isalnum()
            found |= set() if inside else items
        return found

    def leaks(self, text: str) -> dict[int, int]:
        """Fewest edits for each item of which a piece stands in the (normal) text."""
        hashes, found = gram_hashes(text), dict.fromkeys(self.short_leaks(text), 0)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        times = np.searchsorted(self.hashes, hashes[at], "right") - low
        if not times.any():
            return found
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece, diagonal = self.piece[entry], np.repeat(at, times) - self.place[entry] + PIECE
        key = piece * (len(text) // BAND + PIECE) + diagonal // BAND
        bands, count = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        bands = bands[count >= self.bound[np.clip(bands // (len(text) // BAND + PIECE), 0, len(self.pieces) - 1)]]
        for band in bands.tolist():
            number, start = divmod(band, len(text) // BAND + PIECE)
            (item, pattern), start, most = self.pieces[number], start * BAND - PIECE, int(self.most[number])
            if found.get(item) == 0:
                continue
            begin = start - most
            region = "\0" * -begin + text[max(0, begin):start + 2 * BAND + len(pattern) + 2 * most + 1]
            edits = 0 if pattern in region else edits_within(pattern, region, most)
            if edits is not None:
                found[item] = min(edits, found.get(item, edits))
        return found


def find_leaks(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with `leaks`: the passages (item_id, text) in each text, with the edits of the best piece.

    Case and spacing don't count. A null or empty text has no leaks, and null and empty passages are not searched.
    Passages shorter than LEAST_CHARS are found where they occur unchanged. Passages go to all executors,
    PATTERN_CHARS at a time; the hits of one pass are stored before the next, so that only one index is held.
    Repeated passages are reported once for each item_id. An input column named `leaks` is replaced.
    """
    passages = passages.where(F.length("text") >= LEAST_EXACT).select(F.col("item_id").cast("long"), "text")
    total = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(total / PATTERN_CHARS) or 1
    found = None
    for part in range(parts):
        chosen = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        leaks = leak_finder(docs.sparkSession, PassageIndex([(row.item_id, row.text) for row in chosen]))(F.col(text_col))
        found = docs.withColumn("leaks", leaks) if found is None else cut_lineage(found).withColumn("leaks", F.concat("leaks", leaks))
    return found


def leak_finder(spark: SparkSession, index: PassageIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = []
            for text in map(normal, batch):
                found: dict[int, int] = {}
                overlap = 2 * (PIECE + 2 * BAND)
                for start in range(0, len(text), TEXT_CHARS):
                    for item, edits in shared.value.leaks(text[start:start + TEXT_CHARS + overlap]).items():
                        found[item] = min(edits, found.get(item, edits))
                rows.append([{"item_id": item, "edits": edits} for item, edits in sorted(found.items())])
            yield pd.Series(rows)

    return find


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document of the corpus: one row for each of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("x")).select("doc_id", "x.*")


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that hold no benchmark passage."""
    found = find_leaks(docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).drop("leaks")
