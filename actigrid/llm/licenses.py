"""Find licence notices: exact phrases, and passages that contain most of a notice's words.

A passage is a line, or a run of words about as long as the notice, whatever line breaks it
holds: notices are often wrapped. The second part is an exact set-similarity join between
blocks of all texts, which are lines and overlapping stretches of words, and a small table of
notices. The notices' words are ordered by how many texts hold them, rarest first. A block can
only contain enough of a notice if it holds one of the notice's first few words in that order
(prefix filter), has enough words (length filter), and has enough words left after the shared
one (positional filter); the blocks that remain are compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actigrid.llm.tables import read_table

# Everything but digits, lower-case letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
CONTAINMENT = 0.9
# Notices as authors put them in their works, with the label of each.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("reserved", "All rights reserved"),
)
# Licences that differ by one word: a passage with one of these words holds a notice only if the notice has it too.
TELLING_WORDS = {"gnu": ("lesser", "affero")}


def lower_ascii(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced_words(text: Column) -> Column:
    """The words, each with one space before it, and a last space."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(lower_ascii(text), F.lit(" ")), SEPARATORS, " ")))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> Column:
    """Number of a phrase's places in spaced words, and its first and last place."""
    parts = F.when(F.contains(words, F.lit(f" {phrase} ")), F.split(words, f" {phrase}(?= )"))
    return F.struct((F.size(parts) - 1).alias("n"), spaces(parts[0]).alias("first"),
                    (spaces(words) - spaces(F.element_at(parts, -1)) - len(phrase.split())).alias("last"))


def notice_words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def run_words(notice: str, containment: float = CONTAINMENT) -> int:
    """Most words of a run that is compared with a notice: at least `containment` of them could be the notice's."""
    return math.floor(len(notice_words(notice)) / containment + 1e-9)


def telling_words(words: set[str]) -> tuple[list[str], list[str]]:
    """Words that a passage with the notice of these `words` must have, and those that it must not."""
    telling = {word for family, told in TELLING_WORDS.items() if family in words for word in told}
    return sorted(telling & words), sorted(telling - words)


def matching_passages(docs: DataFrame, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Passages of `docs` (id, text_key, text) that hold at least `containment` of a notice's words, telling ones included.

    Gives id, text_key, label and the share of the notice's words, at least once for each label that a text
    has. The notices are a parameter of a few kilobytes, so the table of their first words is broadcast.
    """
    sets = [(label, set(notice_words(text)), run_words(text, containment)) for label, text in notices]
    vocabulary = sorted(set().union(*[words for _, words, _ in sets]))
    known = F.array(*map(F.lit, vocabulary))
    counted = (docs.select(F.explode(F.array_intersect(F.split(spaced_words(F.col("text")), " "), known)).alias("word"))
               .groupBy("word").count().collect())
    texts_with = {row.word: row["count"] for row in counted}
    order = sorted(vocabulary, key=lambda word: (texts_with.get(word, 0), word))
    rank = {word: place for place, word in enumerate(order)}
    firsts = []
    for label, words, longest in sets:
        ranks, needed = sorted(rank[word] for word in words), math.ceil(containment * len(words) - 1e-9)
        musts, others = ([rank[word] for word in told if word in rank] for told in telling_words(words))
        firsts += [(label, ranks, needed, longest, musts, others, place, first) for place, first in enumerate(ranks[:len(ranks) - needed + 1])]
    table = docs.sparkSession.createDataFrame(
        firsts, "label string, notice_ranks array<int>, needed int, longest int, musts array<int>, others array<int>, notice_place int, first int")
    first_words = sorted({order[first[-1]] for first in firsts})
    starts = rf"(?<![a-z0-9])(?:{'|'.join(map(re.escape, first_words))})(?![a-z0-9])"
    # Only texts and blocks with one of the first words are taken apart; `rlike` reads the others once.
    lines = F.transform(F.filter(F.split("lower", "\n"), lambda line: line.rlike(starts)),
                        lambda line: F.struct(F.split(spaced_words(line), " ").alias("words"), F.lit(True).alias("is_line")))
    # Stretches start every `reach` words and are twice as long, so each run lies in one of them.
    reach = max(longest for _, _, longest in sets)
    stretches = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(reach)), lambda at: F.slice("words", at, 2 * reach))
    stretches = F.transform(F.filter(stretches, lambda words: F.arrays_overlap(words, F.array(*map(F.lit, first_words)))),
                            lambda words: F.struct(words.alias("words"), F.lit(False).alias("is_line")))
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    blocks = (docs.select("id", "text_key", lower_ascii(F.col("text")).alias("lower")).where(F.col("lower").rlike(starts))
              .select("id", "text_key", "lower", F.split(F.trim(spaced_words(F.col("lower"))), " ").alias("words"))
              .select("id", "text_key", F.explode(F.concat(lines, stretches)).alias("block")).select("id", "text_key", "block.*"))
    held = (blocks.withColumn("ranks", F.array_sort(F.transform(F.array_intersect("words", known), lambda word: ranks[word])))
            .select("*", F.posexplode("ranks").alias("place", "first")))
    left = F.least(F.size("notice_ranks") - F.col("notice_place"), F.size("ranks") - F.col("place"))
    told = lambda words: (F.size(F.array_except("musts", words)) == 0) & ~F.arrays_overlap(words, F.col("others"))
    shared = F.size(F.array_intersect("ranks", "notice_ranks"))
    in_order = F.transform("words", lambda word: F.coalesce(ranks[word], F.lit(-1)))
    in_run = lambda words: F.when(told(words), F.size(F.array_intersect(words, F.col("notice_ranks")))).otherwise(0)
    in_runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("longest") + 1, F.lit(1))),
                          lambda at: in_run(F.slice(in_order, at, F.col("longest"))))
    return (held.join(F.broadcast(table), "first")
            .where((F.size("ranks") >= F.col("needed")) & (left + F.least("place", "notice_place") >= F.col("needed")))
            .withColumn("shared", F.when(shared < F.col("needed"), shared).when(F.col("is_line"), in_run(F.col("ranks"))).otherwise(F.array_max(in_runs)))
            .where("shared >= needed")
            .select("id", "text_key", "label", (F.col("shared") / F.size("notice_ranks")).alias("share")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES) -> DataFrame:
    """Words, phrase places and licence labels of each text.

    `score` is 1 where a phrase stands in the text, else the largest share of a notice found in
    one passage, else 0. A null or empty text has no words and no label. Repeated rows are each
    reported; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = (matching_passages(rows, notices).groupBy("id", "text_key")
             .agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
             .withColumnsRenamed({"id": "found_id", "text_key": "found_key"}))
    places = F.array(*[phrase_places(F.col("words"), phrase) for phrase in PHRASES])
    labelled = F.array(*[F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()])
    based = (rows.select("id", "text_key", spaced_words(F.col("text")).alias("words"))
             .select("id", "text_key", (spaces(F.col("words")) - 1).cast("long").alias("n_words"),
                     places.alias("places"), F.array_compact(labelled).alias("base")))
    joined = based.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    told = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + F.greatest(F.coalesce(p["n"], F.lit(0)), F.lit(0))).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).cast("long").alias("last_word"),
        told(F.col("base")).alias("base_labels"),
        told(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document of the corpus."""
    return find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
