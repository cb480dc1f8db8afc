"""Similarity join of documents on word shingles, with Bayesian pruning of candidate pairs.

Texts with equal shingle sets are one set. Sets that agree in a band of MinHash values are
candidates. Their MinHash values are compared a few at a time, and a pair is dropped as soon
as the probability that it reaches the threshold falls below a tolerance. The pairs that remain
only serve to form clusters; inside each cluster all pairs are then compared exactly.

No step writes one row for each pair: tasks compare blocks of rows and return, for each row,
its number of links and one edge towards its group. Large buckets and clusters are split into
blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import DOCUMENT_COLUMNS, broadcast_if_small, cut_lineage, read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# With 28 bands of 5 values, a pair at the threshold is missed with probability 1.5e-5.
BANDS, BAND_VALUES = 28, 5
TOLERANCE = 1e-6  # a pair is dropped below this probability of reaching the threshold
VALUES_AT_ONCE = 20
# Rows that are compared as one block: of a bucket by MinHash values, of a cluster by whole texts.
BUCKET_BLOCK, CLUSTER_BLOCK = 1024, 1024
CLUSTER_BYTES = 1 << 22  # and the most text of a cluster's block, unless one text alone is longer
PAIRS_AT_ONCE = 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNFACTOR = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, BANDS * BAND_VALUES), np.uint64) | np.uint64(1)
PIECE_CHARS = 1 << 16


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, UNPOWERS = powers(FACTOR, PIECE_CHARS + 1), powers(UNFACTOR, PIECE_CHARS + 1)


def word_hashes(words: str) -> np.ndarray:
    """Hashes of words joined by single spaces, from sums over the text up to each word's ends."""
    out = []
    while words:
        piece = words
        if len(words) > PIECE_CHARS:
            end = words.rfind(" ", 0, PIECE_CHARS)
            if end < 0:  # a word longer than a piece
                end = words.find(" ") if " " in words else len(words)
                out.append(np.frombuffer(hashlib.blake2b(words[:end].encode("utf-8", "surrogatepass"), digest_size=8).digest(), np.uint64))
                words = words[end + 1:]
                continue
            piece = words[:end]
        words = words[len(piece) + 1:]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * POWERS[:len(codes)], out=sums[1:])
        ends = np.append(np.flatnonzero(codes == 32), len(codes))
        starts = np.append(0, ends[:-1] + 1)
        out.append(mixed((sums[ends] - sums[starts]) * UNPOWERS[starts]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of runs of five words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(" ".join((text or "").lower().split()))
    size = max(1, min(SHINGLE_WORDS, len(words)))
    runs = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for k in range(size):
        runs = runs * FACTOR + words[k:k + len(runs)]
    return np.unique(mixed(runs))


def min_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest of all shingles' hashes, for each of the hash functions."""
    least = np.full(SEEDS.shape[1], np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 2048):
        part = values[start:start + 2048, None] * SEEDS[0] + SEEDS[1]
        np.minimum(least, part.min(0), out=least)
    return mixed(least)


def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Digest of the shingle set, one key for each band, and the MinHash values cut to 16 bits."""
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in texts:
        rows = []
        for text in batch:
            values = shingles(text)
            least = min_hashes(values)
            keys = band.copy()
            for k in range(BAND_VALUES):
                keys = mixed(keys * FACTOR + least[k::BAND_VALUES])
            rows.append((hashlib.blake2b(values.tobytes(), digest_size=16).digest(), keys.view(np.int64) if len(values) else [],
                         least.astype(np.uint16).tobytes()))
        yield pd.DataFrame(rows, columns=["digest", "bands", "values"])


def least_matches(n: int) -> int:
    """Fewest equal values among `n` with which a pair is kept.

    With all similarities equally likely beforehand, the probability of reaching the threshold
    after m matches is that of at most m successes in n + 1 trials at the threshold.
    """
    chance, total = (1 - THRESHOLD) ** (n + 1), 0.0
    for m in range(n + 1):
        total += chance
        if total >= TOLERANCE:
            return m
        chance *= (n + 1 - m) / (m + 1) * THRESHOLD / (1 - THRESHOLD)
    return n


CHECKS = [(n, least_matches(n)) for n in range(VALUES_AT_ONCE, BANDS * BAND_VALUES + 1, VALUES_AT_ONCE)]


def whole_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by `part`, handed on so that no part is torn."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if len(frame) and held and frame["part"].iloc[-1] == held[0]["part"].iloc[-1]:
            held.append(frame)  # still the same part
            continue
        if len(frame):
            cut = int(np.searchsorted(frame["part"].to_numpy(), frame["part"].iloc[-1]))
            yield pd.concat([*held, frame.iloc[:cut]])
            held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held)


def pairs_of(part: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare: within a part, or between its sides 1 and 2 if it has two."""
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    ends = np.append(starts[1:], len(part))
    first, second, held = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if side[start] == 0:
            a, b = np.triu_indices(end - start, 1)
        else:
            left, right = np.flatnonzero(side[start:end] == 1), np.flatnonzero(side[start:end] == 2)
            a, b = np.repeat(left, len(right)), np.tile(right, len(left))
        first.append(a + start)
        second.append(b + start)
        held += len(a)
        if held >= PAIRS_AT_ONCE:
            yield np.concatenate(first), np.concatenate(second)
            first, second, held = [], [], 0
    if held:
        yield np.concatenate(first), np.concatenate(second)


def joined_rows(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` rows, the first row that it is connected with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def likely_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare MinHash values within parts; one edge for each row that has a likely partner."""
    for frame in whole_parts(frames):
        if not len(frame):
            continue
        values = np.frombuffer(b"".join(frame["values"]), np.uint16).reshape(len(frame), -1)
        node = frame["node"].to_numpy()
        for a, b in pairs_of(frame["part"].to_numpy(), frame["side"].to_numpy()):
            same = np.zeros(len(a), np.int64)
            for n, least in CHECKS:
                columns = slice(n - VALUES_AT_ONCE, n)
                same += (values[a, columns] == values[b, columns]).sum(1)
                keep = same >= least
                a, b, same = a[keep], b[keep], same[keep]
            root = joined_rows(len(frame), a, b)
            linked = np.flatnonzero(root != np.arange(len(frame)))
            yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of 0/1 matrices over the shingles held twice or more."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[own], column[own] - start] = 1
        total += holds @ holds.T
    return total


def exact_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare shingle sets within parts: each row's number of linked documents, and an edge to its group."""
    for frame in whole_parts(frames):
        for _, rows in frame.groupby("part", sort=False):
            sets = [shingles(text) for text in rows["text"]]
            size, side = np.array([len(s) for s in sets], np.float64), rows["side"].to_numpy()
            shared = shared_shingles(sets)
            linked = shared >= THRESHOLD * (size[:, None] + size - shared) - 1e-6
            linked &= (side[:, None] != side) if side[0] else ~np.eye(len(rows), dtype=bool)
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"a": node, "b": node[joined_rows(len(rows), *np.nonzero(linked))],
                                "links": (linked @ rows["copies"].to_numpy()).astype(np.int64)})


def compared(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Rows with `part` and `side`, sorted, so that tasks see every pair of a group once.

    A group is cut into as many blocks as its column `blocks` says; each row goes to the parts of its block with
    itself (side 0) and with every other block (sides 1 and 2).
    """
    blocks, dropped = F.col(blocks), (group, blocks)
    block = F.pmod(F.xxhash64("node"), blocks)
    places = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.xxhash64(F.col(group), F.least(block, other), F.greatest(block, other)).alias("part"),
        F.when(other == block, 0).when(other > block, 1).otherwise(2).alias("side")))
    return (rows.withColumn("place", F.explode(places)).select(*[c for c in rows.columns if c not in dropped], "place.*")
            .repartition("part").sortWithinPartitions("part"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with: (node, root), without the roots themselves.

    Alternates between hanging all larger neighbours of a node, and all its smaller ones, below its
    smallest neighbour. Edges are stored after each round; the driver only sees two sums.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return pairs.join(least, "a")

    edges, before = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smaller = hang(larger)
        edges = cut_lineage(smaller.select("a", F.col("root").alias("b")).unionAll(
            smaller.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def row_key(id_col: str, text_col: str) -> Column:
    """A key that only rows with the same id and text share; ids alone may be null or repeated."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document, `class_id` and `links`.

    Two documents are linked if they share at least 0.8 of their distinct five-word shingles. A
    class holds all documents connected by links and is named by its smallest id; `links` counts
    the other documents that a document is linked with, copies included. Texts without words are copies
    of each other, and a text of fewer than five words is one shingle. Rows with a null
    or repeated id are documents of their own; a class without any id is named by a row's key. Other columns
    are ignored.
    """
    found = document_classes(docs, id_col, text_col)
    return found.select(F.col("id").alias(id_col), F.coalesce("first.id", "first.key").alias("class_id"), "links")


def document_classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each document its id, `key` and `links`, and the id and key of the `first` document of its class."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    signed = cut_lineage(texts.select("id", "key", F.pandas_udf(sign, "digest binary, bands array<long>, values binary")("text").alias("s"),
                                      F.octet_length("text").alias("bytes")).select("id", "key", "bytes", "s.*"))
    sets = cut_lineage(signed.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first"), F.count(F.lit(1)).alias("copies"), F.max("bytes").alias("bytes"),
        F.first("bands").alias("bands"), F.first("values").alias("values")).withColumn("node", F.col("first.key")))
    banded = sets.select("node", F.explode("bands").alias("band"))
    # Bands that hold the same sets would be compared over and over; one of them is enough.
    buckets = (banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
               .where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")))
    members = banded.join(buckets, "band").join(sets.select("node", "values"), "node")
    likely = compared(members, "band", "blocks").mapInPandas(likely_links, "a long, b long")
    clusters = components(likely)
    clusters = clusters.unionAll(clusters.select("root", "root").distinct())
    clusters = clusters.join(sets.select("node", "copies", "bytes"), "node")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / CLUSTER_BLOCK, F.sum("bytes") / CLUSTER_BYTES))
    clusters = broadcast_if_small(clusters.join(clusters.groupBy("root").agg(blocks.alias("blocks")), "root").drop("bytes"))
    inside = texts.select(F.col("key").alias("node"), "text").join(clusters, "node").dropDuplicates(["node"])
    exact = cut_lineage(compared(inside, "root", "blocks").mapInPandas(exact_links, "a long, b long, links long"))
    links = exact.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = components(exact.select("a", "b"))
    linked = linked.unionAll(linked.select("root", "root").distinct())
    firsts = linked.join(sets.select("node", "first"), "node").groupBy("root").agg(F.min("first").alias("class_first"))
    classes = (sets.select("digest", "node", "copies", "first").join(links, "node", "left")
               .join(linked.join(firsts, "root").select("node", "class_first"), "node", "left")
               .select("digest", F.coalesce("class_first", "first").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("id", "key", "digest").join(classes, "digest").drop("digest")


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near copies of every document of the corpus."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: of each class of near copies, one document: that with the smallest id, if any has one."""
    keyed = docs.select(*DOCUMENT_COLUMNS, row_key("doc_id", "text").alias("key"))
    copy = F.col("key") != F.col("first.key")
    # Most rows stay as they are: they are told by the few keys of copies and repeated rows, and need no shuffle.
    marked = broadcast_if_small(document_classes(docs, "doc_id", "text").groupBy("key").agg(
        F.bool_or(copy).alias("copy"), F.count(F.lit(1)).alias("rows")).where("copy or rows > 1"))
    repeated = keyed.join(marked.where("not copy"), "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(marked, "key", "left_anti").unionAll(repeated).select(*DOCUMENT_COLUMNS)
