"""Rearrange texts for fill-in-the-middle training, so that a model learns to write between two given parts.

A text is cut at two random places into prefix, middle and suffix. The cut is one match of a
pattern made for its row, which holds the lengths as counted quantifiers; the replacement puts
the parts in their new order. Marks tell the parts apart, so the text can be rebuilt from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import read_table

MARKS = ("<P>", "<S>", "<M>")
SEED = 1
REARRANGED_PERCENT = 90  # of the texts; the others stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the rearranged ones
UNITS_AT_ONCE = 1024


def replaced(text: Column, pattern: Column, replacement: Column | str) -> Column:
    return F.regexp_replace(text, pattern, F.lit(replacement))


def unit_count(text: Column) -> Column:
    """Number of code points, counted many at a time so that a long text gives few matches."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{UNITS_AT_ONCE}}}+"))
    rest = F.substring(text, blocks * UNITS_AT_ONCE + 1, F.lit(UNITS_AT_ONCE))
    return (blocks * UNITS_AT_ONCE + F.regexp_count(rest, F.lit("(?s)."))).cast("long")


def random_number(id_col: str, seed: int, place: int) -> Column:
    """One of eight unsigned 32-bit numbers drawn for an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   rearranged_percent: int = REARRANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """For each document: id, `n` code points, `form`, `prefix_chars`, `middle_chars` and the `output` text.

    form: psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain (unchanged). Null and
    empty texts and those that hold one of the marks are plain and have null lengths. The cuts depend
    on the id and seed alone, so repeated rows agree and a null id counts as an empty one. Other columns are ignored.
    """
    plain = (F.col("n") == 0) | F.col("text").rlike("<[PSM]>") | (random_number("id", seed, 2) % 100 >= rearranged_percent)
    first, second = (random_number("id", seed, place) % (F.col("n") + 1) for place in (0, 1))
    form = F.when(plain, "plain").when(random_number("id", seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*)\z", "prefix_chars", "middle_chars")
    order = F.when(F.col("form") == "psm", "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2")
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("n", unit_count(F.col("text")))
            .withColumns({"form": form, "first": first, "second": second})
            .withColumns({"prefix_chars": F.when(F.col("form") != "plain", F.least("first", "second")),
                          "middle_chars": F.when(F.col("form") != "plain", F.abs(F.col("first") - F.col("second")))})
            .select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars",
                    F.when(F.col("form") == "plain", F.col("text")).otherwise(replaced(F.col("text"), cut, order)).alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that `output` was made of."""
    return (F.when(form == "psm", replaced(output, F.lit(r"(?s)\A<P>(.*)<S>(.*)<M>(.*)\z"), "$1$3$2"))
            .when(form == "spm", replaced(output, F.lit(r"(?s)\A<S>(.*)<P>(.*)<M>(.*)\z"), "$2$3$1"))
            .otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document of the corpus, before and after restoring its text."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
