"""Operators that compare texts with each other, against comparing everything."""

from __future__ import annotations

import random
import re

from actigrid.llm import decontamination, near_duplicates


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


def shingle_set(text: str | None) -> frozenset:
    found = (text or "").lower().split()
    size = max(1, min(5, len(found)))
    return frozenset(tuple(found[i:i + size]) for i in range(len(found) - size + 1)) if found else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return a == b or 5 * len(a & b) >= 4 * len(a | b)


def check_links(spark, rows) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(5)
    found = near_duplicates.similar_documents(docs).collect()
    assert len(found) == len(rows)
    sets = [(i, shingle_set(text)) for i, text, _ in rows]
    partners = {i: [] for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i != j and similar(a, b):
                partners[i].append(j)
    group = {i: i for i in partners}
    while True:
        new = {i: min([group[i], *(group[j] for j in near)]) for i, near in partners.items()}
        if new == group:
            break
        group = new
    got = {row.doc_id: (row.class_id, row.links) for row in found}
    assert got == {i: (group[i], len(partners[i])) for i in partners}


def test_links_and_classes(spark):
    draw, rows = random.Random(5), []
    for _ in range(40):
        base = words(draw, draw.randint(3, 150))
        for _ in range(draw.randint(1, 6)):
            text = list(base)
            for _ in range(draw.randint(0, 4)):
                text[draw.randrange(len(text))] = "changed" + str(draw.random())
            rows.append(" ".join(text))
    rows += [None, "", " \n", "one", "One", "one two three four", "x " * 40000, "x " * 50, "y" * 200000, "y" * 200000 + " z"]
    check_links(spark, [(i, text, None) for i, text in enumerate(rows)])


def test_group_of_many_near_copies_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 16)
    draw = random.Random(6)
    base, rows = words(draw, 120), []
    for i in range(150):
        text = list(base)
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = f"new{i}"
        rows.append((i, " ".join(text), None))
    check_links(spark, rows)


def test_one_row_of_each_class_stays_without_or_with_repeated_ids(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(None, a), (None, a + " more"), (None, b), (3, c), (3, c), (3, d), (8, e + " more"), (None, e), (None, e)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text) for r in near_duplicates.near_duplicates_stage(spark, docs.repartition(3), "").collect()]
    assert len(kept) == 5 and {(None, b), (3, c), (3, d), (8, e + " more")} < set(kept)
    found = near_duplicates.similar_documents(docs).collect()
    assert len(found) == len(rows) and [r.links for r in found if r.class_id == 8] == [2, 2, 2]


def test_no_documents(spark):
    assert near_duplicates.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def fewest_edits(pattern: str, text: str) -> int:
    """Of `pattern` against any part of `text`."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_equal_aligning_everything(spark):
    draw = random.Random(7)
    passages = [" ".join(words(draw, 22))[:draw.randint(45, 150)].strip() for _ in range(12)]
    texts, truth = [], set()
    for i in range(60):
        item, text = draw.randrange(12), list(passages[i % 12])
        for _ in range(draw.randint(0, 9)):
            place = draw.randrange(1, len(text) - 1)
            text[place:place + draw.randint(0, 1)] = draw.choice(["", "z", "q"])
        around = draw.randint(0, 30)
        texts.append(" ".join([*words(draw, around), "".join(text).upper(), *words(draw, 30 - around)]))
        for item, passage in enumerate(passages):
            clean = decontamination.normal(passage)
            most = min(int(0.05 * len(clean)), (len(clean) + 1) // decontamination.Q - 2)
            edits = fewest_edits(clean, decontamination.normal(texts[-1]))
            if edits <= most:
                truth.add((i, item, edits))
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(100, None, ""), (101, "", ""), (102, "k " * 700000 + passages[0], "")]
    items = [*enumerate(passages), (50, None), (51, ""), (52, "short"), (0, passages[0])]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs) and truth
    assert {(r.doc_id, x.item_id, x.edits) for r in found for x in r.leaks} == truth | {(102, 0, 0)}


def test_part_of_a_long_passage_is_a_leak(spark):
    draw = random.Random(8)
    passage = " ".join(words(draw, 200))
    docs = spark.createDataFrame([(0, "a b " + passage[300:560] + " c"), (1, passage[300:360])], "doc_id long, text string")
    items = spark.createDataFrame([(4, passage)], "item_id long, text string")
    assert [len(r.leaks) for r in decontamination.find_leaks(docs, items).orderBy("doc_id").collect()] == [1, 0]


def test_short_passages_are_found_unchanged(spark, monkeypatch):
    """Against a plain search, in one pass and in several."""
    draw = random.Random(10)
    passages = [(i, " ".join(words(draw, draw.randint(2, 6)))[:39].strip()) for i in range(40)]
    texts = [" ".join([*words(draw, 9), draw.choice(["", "x"]) + passages[i % 40][1] + draw.choice(["", ",", "y"]), *words(draw, 9)]) for i in range(200)]
    truth = {(i, item, 0) for i, text in enumerate(texts) for item, p in passages if len(p) >= 5 and re.search(rf"(?<!\w){re.escape(p)}(?!\w)", text)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limit in (decontamination.PATTERN_CHARS, 300):
        monkeypatch.setattr(decontamination, "PATTERN_CHARS", limit)
        found = decontamination.find_leaks(docs, spark.createDataFrame(passages, "item_id long, text string")).collect()
        assert len(truth) > 50 and {(r.doc_id, x.item_id, x.edits) for r in found for x in r.leaks} == truth


def test_no_passages(spark):
    docs = spark.createDataFrame([(0, "text")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, empty).first().leaks == []
