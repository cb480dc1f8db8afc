"""Find secrets: known forms by pattern, and random strings by how badly they tokenise.

A byte-pair vocabulary packs ordinary words into few tokens. A long run, or a stretch of one,
that needs a token for every one or two characters is random; unless it is a digest, a UUID or
a plain number, it is reported as `random`.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import DOCUMENT_COLUMNS, read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
# Runs that may be random strings; possessive, so that a long run is read once.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# Strings that look random but identify public things.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
MAX_CHARS_PER_TOKEN = 1.9
# A stretch ends where it has this many characters more than its tokens allow: about one ordinary word.
WORD_EXCESS = 4.0
# A stretch needs this many badly tokenised characters; its ends may tokenise well by chance.
LEAST_CORE = 16
LEAST_CHARS = 20
# What is left of a random string beside a known secret is reported from this length on.
LEAST_REST = 6
SEPARATORS = "+/_=-"
PART = re.compile(r"[A-Za-z0-9]{20,}+")
# Tokens are counted in pieces of this length, which bounds the time for very long runs.
PIECE = 256
PLACEHOLDER = "[secret]"


def vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file's bytes, read once on the driver; `folder` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    key = hashlib.sha256(ranks).hexdigest()
    if key not in ENCODINGS:
        pairs = (line.split() for line in ranks.splitlines() if line)
        ENCODINGS[key] = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, special_tokens={},
                                           mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return ENCODINGS[key]


def token_sizes(run: str, sizes) -> list[int]:
    return [size for i in range(0, len(run), PIECE) for size in sizes(run[i:i + PIECE])]


def tokenises_badly(run: str, sizes) -> bool:
    return len(run) <= MAX_CHARS_PER_TOKEN * len(token_sizes(run, sizes))


def is_public(run: str) -> bool:
    """Whether a string is a digest, a UUID or a plain number, or has no letter or digit at all."""
    return not any(map(str.isalpha, run)) or bool(DIGEST.fullmatch(run) or UUID.fullmatch(run))


def random_stretches(run: str, sizes) -> list[tuple[int, int]]:
    """Start and end of what looks random in a run: all of it, parts between separators, or stretches beside words.

    In stretches, separators neither speak for randomness nor against it; a stretch is widened to the
    separators around it. Short words between separators only count as random if they mix kinds of characters.
    """
    if is_public(run):
        return []
    kinds = sum(any(test(c) for c in run) for test in (str.isdigit, str.islower, str.isupper))
    if kinds > 1 and tokenises_badly(run, sizes):
        return [(0, len(run))]
    spans = [m.span() for m in PART.finditer(run) if tokenises_badly(m[0], sizes)]
    cores, at, start, end, gain, best = [], 0, 0, 0, 0.0, 0.0
    for size in token_sizes(run, sizes):
        if run[at] not in SEPARATORS:
            if gain == 0:
                start = end = at
            gain += MAX_CHARS_PER_TOKEN - size
            if gain > best:
                best, end = gain, at + size
            if gain <= max(0, best - WORD_EXCESS):
                cores.append((start, end))
                gain = best = 0.0
        at += size
    for start, end in [*cores, (start, end)]:
        if end - start >= LEAST_CORE:
            while start and run[start - 1] not in SEPARATORS:
                start -= 1
            while end < len(run) and run[end] not in SEPARATORS:
                end += 1
            spans.append((start, end))
    found, uuids = [], [m.span() for m in UUID.finditer(run)]
    for start, end in sorted(spans):
        if end - start < LEAST_CHARS or is_public(run[start:end]) or any(a <= start and end <= b for a, b in uuids):
            continue
        if found and start < found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of secrets of the known forms, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, known: list[tuple[int, int, int]], sizes) -> list[tuple[int, int, int]]:
    """Random strings, without the parts that are known secrets."""
    free, k, reach = [], 0, 0
    for run in RUN.finditer(text):
        for start, end in random_stretches(run[0], sizes):
            at, end = run.start() + start, run.start() + end
            rests = []
            while k < len(known) and known[k][0] < end:
                rests.append((max(at, reach), known[k][0]))
                reach, k = max(reach, known[k][2]), k + 1
            rests.append((max(at, reach), end))
            for a, b in rests:
                if b - a == end - at or b - a >= LEAST_REST and tokenises_badly(text[a:b], sizes):
                    free.append((a, 3, b))
    return free


def told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_finder(spark: SparkSession, folder: str | None = None):
    """A column function: for each text, the known spans and all spans."""
    shared = spark.sparkContext.broadcast(vocabulary(folder))

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, clean string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = encoding(shared.value)
        sizes = lru_cache(4096)(lambda piece: [len(token) for token in tokens.decode_tokens_bytes(tokens.encode_ordinary(piece))])
        for batch in texts:
            rows = []
            for text in batch:
                text = text or ""
                known = known_secrets(text)
                spans = sorted(known + random_strings(text, known, sizes))
                count = [sum(kind == k for _, kind, _ in known) for k in range(3)]
                rows.append((*count, hashlib.sha256(told(known).encode()).hexdigest(), told(spans),
                             redact(text, spans) if spans else None))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "clean"])

    return find


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Counts and spans of the secrets in each text, in code points with the end excluded.

    A null or empty text has no secrets. Repeated rows are each reported; other columns are ignored.
    """
    found = secret_finder(docs.sparkSession, folder)(F.col(text_col))
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, "found.n_assign", "found.n_access", "found.n_hex",
                                                                   "found.base_sha256", "found.spans")


def redacted(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> Column:
    """The text with every secret replaced by a placeholder."""
    return F.coalesce(secret_finder(docs.sparkSession, folder)(F.col(text_col))["clean"], F.col(text_col))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return scan_secrets(read_table(spark, data_dir, "documents"))


def secrets_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: every document, with its secrets replaced by a placeholder."""
    clean = docs.select(*DOCUMENT_COLUMNS).withColumn("text", redacted(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))
