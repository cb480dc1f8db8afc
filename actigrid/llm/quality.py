"""Quality rules for documents, with the frequency of lines across documents as the deciding one.

Lines are normalised and hashed; for each host, the distinct texts that hold a line are
counted. Lines in more texts than a fixed limit are boilerplate and are taken out of the texts;
a document of which too little is left is rejected. Simple counts within each text (words, symbols,
repeated lines and repeated passages) reject broken documents before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A line is boilerplate of a host if more distinct texts hold it, however large the host is.
MAX_LINE_TEXTS = 20
# A document is depleted if less than this share of its words is left without boilerplate.
MIN_WORDS_LEFT = 0.3

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_window_words(words: list, window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of `window` words that occurs at least twice."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Number the distinct windows exactly, one more word at a time.
    key = ids[:count]
    for k in range(1, window):
        values, key = np.unique(key * len(numbers) + ids[k:k + count], return_inverse=True)
        if len(values) == count:
            return 0
    again = np.bincount(key)[key] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + window, -1)
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def count_texts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in COUNTS.split(", ")]
    for batch in texts:
        yield pd.DataFrame([text_counts(text) for text in batch], columns=names, dtype="int64")


def normalised_lines(text: Column) -> Column:
    """Place, hash and number of words of each line that holds a word; case and spacing don't count."""
    lines = F.transform(F.split(F.lower(text), "\n"), lambda x, at: F.struct(
        at.alias("at"), F.trim(F.regexp_replace(x, r"[\x20\x09-\x0D]+", " ")).alias("x")))
    return F.transform(F.filter(lines, lambda line: line["x"] != ""), lambda line: F.struct(
        line["at"].alias("at"), F.xxhash64(line["x"]).alias("line"), F.size(F.split(line["x"], " ")).alias("words")))


def frequent_lines(rows: DataFrame) -> DataFrame:
    """For each text of `rows` (id, text_key, host, text) with lines that are frequent on its host: their places and words."""
    lines = (rows.select("id", "text_key", "host", F.explode(normalised_lines(F.col("text"))).alias("x"))
             .select("id", "text_key", "host", "x.*"))
    frequent = (lines.groupBy("host", "line", "text_key").agg(F.lit(1).alias("one"))
                .groupBy("host", "line").agg(F.count("one").alias("texts"))
                .where(F.col("texts") > MAX_LINE_TEXTS).select("host", "line"))
    return lines.join(frequent, ["host", "line"]).groupBy("id", "text_key", "host").agg(F.collect_set(F.struct("at", "words")).alias("frequent"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts and verdict for each document, and `clean_text`, its text without the lines that are frequent on its host.

    The counts are those of the whole text; `kept` also asks for enough words in the clean one.

    A null or empty text has no words and fails. Rows with a null host form one host of their
    own. Exact copies count as one text when lines are counted, so copying alone makes no
    boilerplate; repeated rows each get the same verdict. Other columns are ignored.
    """
    host = F.struct(F.col(host_col).isNull(), F.coalesce(F.col(host_col).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.xxhash64(host).alias("host"), F.col(text_col).alias("text"))
    found = frequent_lines(rows).withColumnsRenamed({"id": "found_id", "text_key": "found_key", "host": "found_host"})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda x, at: ~F.array_contains(F.col("frequent.at"), at)), "\n")
    left = F.col("n_words") - F.aggregate(F.coalesce("frequent.words", F.array().cast("array<int>")), F.lit(0), lambda n, words: n + words)
    return (rows.withColumn("counts", F.pandas_udf(count_texts, COUNTS)("text")).select(*rows.columns, "counts.*")
            .join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")) & (F.col("host") == F.col("found_host")), "left")
            .withColumn("base_failed", failed)
            .withColumn("left", left)
            .withColumn("words_left", F.when(F.col("n_words") > 0, F.col("left") / F.col("n_words")).otherwise(0.0))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("left") >= MIN_WORDS) & (F.col("words_left") >= MIN_WORDS_LEFT)).alias("kept"), "words_left",
                    F.when(F.col("frequent").isNull(), F.col("text")).otherwise(clean).alias("clean_text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document of the corpus."""
    return judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
