"""Operators on whole tables: the archive's round trip, the source mix, and the trained models."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from actigrid.llm import archive, language, mixing, toxicity
from actigrid.session import scratch_path


def test_archive_round_trip(spark):
    payloads = [b"a", b"", None, b"a", b"\xff\x00WARC/1.1\r\n\r\n", b"a", "é".encode() * 9000]
    rows = [(i, None if i == 2 else f"http://e.org/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    folder = scratch_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary").repartition(3), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    records = archive.read_records(spark, folder)
    number = F.regexp_extract("header", r"Record-ID: <urn:record:(\d+)>", 1).cast("int")
    for row in records.withColumn("id", number).collect():
        payload = payloads[row.id] or b""
        assert bytes(row.payload) == payload and row.bytes == len(payload)
        assert row.sha1 == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {3: 0, 5: 0, 2: 1}.get(row.id)
        assert ("WARC-Type: revisit" in row.header) == (first is not None)
        assert first is None or f"WARC-Refers-To: <urn:record:{first}>" in row.header
    for row in archive.warc_bytes(records).collect():
        head, body = bytes(row.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0]) == len(body) - 4


def test_archived_records_without_an_id(spark):
    folder = scratch_path(spark, "archive-test")
    rows = [(None, None, b"a"), (5, "u", b"a"), (None, "v", b"b"), (None, "w", b"b")]
    archive.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary"), folder)
    headers = [row.header for row in archive.read_records(spark, folder).collect()]
    assert len(headers) == 4 and all(re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", header) for header in headers)
    assert sum("<urn:record:none>" in header for header in headers) == 3
    revisits = [header for header in headers if "WARC-Type: revisit" in header]
    assert len(revisits) == 1 and "WARC-Refers-To: <urn:record:5>" in revisits[0]


def test_empty_archive(spark):
    folder = scratch_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame([], "record_id long, uri string, payload binary"), folder)
    assert archive.read_records(spark, folder).count() == 0


def water_filling(sizes: dict, budget: float) -> dict:
    """Share the budget by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        free = [s for s in names if s not in capped]
        left = budget - sum(2 * sizes[s] for s in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in names}
        above = {s for s in free if target[s] > 2 * sizes[s]}
        if not above:
            return target
        capped |= above


def test_mix_meets_capped_targets(spark):
    draw = random.Random(4)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), draw.choice(["a", "a", "a", "a", "b", "c", "é", "𝒳", "￮", None])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, " \n", "b"), (1002, None, "only null"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_report(docs).collect()
    assert len(found) == len(rows) and found
    source_of, sizes, taken = {r[0]: r[2] for r in rows}, {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = water_filling(sizes, 1.5 * sum(sizes.values()))
    for row in found:
        source = source_of[row.id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(expected[source])
        assert 0 <= row.taken <= 2 * row.size
        taken[source] = taken.get(source, 0) + row.taken
    assert all(abs(taken[s] - expected[s]) <= 4 for s in sizes)
    again = {(r.id, r.taken) for r in mixing.mix_report(docs.repartition(7)).collect()}
    assert again == {(r.id, r.taken) for r in found}


def test_mixed_texts_hold_the_planned_words(spark):
    rows = [(i, f"a{i} b c d e", "xyz"[i % 3], "en", 1) for i in range(60)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    planned = {r.id: r.taken for r in mixing.mix_report(docs).collect() if r.taken}
    found: dict = {}
    for row in mixing.mixed_documents(docs).collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + len(row.text.split())
    assert found == planned


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_report(empty).count() == 0


def test_language_on_held_out_texts(spark):
    # Made-up languages: each has syllables of its own and some that both use.
    draw = random.Random(1)
    syllables = {"aa": "la mo ti ra na".split(), "bb": "sk gr zu na ti".split()}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i in range(300) for lang in [draw.choice(["aa", "bb"])]]
    rows += [(900, None, "aa"), (901, "123 !", "bb"), (902, "lamo " * 30000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert len(found) == len(rows)
    held_out = [found[i].lang_pred == lang for i, _, lang in rows[:300] if i % 2]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "aa"
    assert {r.lang_pred for r in language.predict_languages(docs, F.lit(False)).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up languages again; the second one has three labelled texts.
    draw = random.Random(8)
    syllables = {"aa": "la mo ti ra na".split(), "bb": "sk gr zu na ti".split()}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))
    labelled = ["aa"] * 5000 + ["bb"] * 3
    rows = [(i, text(lang), lang) for i, lang in enumerate(labelled)] + [(9000 + i, text("ab"[i % 2] * 2), None) for i in range(100)]
    found = language.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).where("doc_id >= 9000").collect()
    assert sum(r.lang_pred == "ab"[r.doc_id % 2] * 2 for r in found) >= 95


def test_language_gradients():
    import numpy as np
    network = language.ByteNetwork(["a", "b", "c"])
    rows, labels = language.windows(b"some bytes to read " * 20), np.array([0, 1, 2, 0, 1, 2, 0, 1])
    loss = lambda: -network.position_log_probabilities(rows)[:, labels, np.arange(len(rows))].mean()
    slopes = network.gradients(rows, labels)
    for name in ("gates_f", "state_b", "label_f", "input_b"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        value, up_down = network.p[name][place], []
        for change in (1e-2, -1e-2):
            network.p[name][place] = value + change
            up_down.append(loss())
        network.p[name][place] = value
        assert (up_down[0] - up_down[1]) / 2e-2 == pytest.approx(slopes[name][place], rel=0.05)


def test_toxicity_on_held_out_texts(spark):
    # Invented insults, so that the test needs no real ones.
    draw = random.Random(2)
    plain, insults = [f"{a}{b}" for a in "bcdfghjk" for b in ("ola", "eri", "unto", "ami")], ["zorgface", "blemmer", "quatch"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i, " ".join(draw.choices(plain, k=40) + (draw.choices(insults, k=2) if toxic else []))))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, ""), (1002, "bola " * 40000 + "zorgface")]
    labels += [(0, None), (5000, 1)]
    docs, truth = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, truth, F.col("doc_id") % 3 != 0).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.7) == (i % 5 == 0) for i in range(0, 600, 3))
    assert found[1000] < 0.7 <= found[1002]
    assert {r.score for r in toxicity.score_documents(docs, truth, F.lit(False)).collect()} == {0.5}


def test_skipping_blocks_changes_no_neighbour():
    draw = random.Random(3)
    examples = [(i, draw.randint(0, 1), {f"t{t}": draw.randint(1, 4) for t in draw.sample(range(12), draw.randint(0, 5))}) for i in range(700)]
    index = toxicity.ExampleIndex(examples, {f"t{t}": 50 + 20 * t for t in range(12)})
    vectors = {e: dict(index.vector(tuple(sorted(c.items())))) for e, _, c in examples if c}
    for _ in range(50):
        query = tuple(sorted({f"t{t}": draw.randint(1, 4) for t in draw.sample(range(12), draw.randint(1, 5))}.items()))
        weights = dict(index.vector(query))
        cosines = sorted((sum(w * v.get(t, 0) for t, w in weights.items()) for v in vectors.values()), reverse=True)
        _, similar = index.nearest(query)
        assert similar == pytest.approx(cosines[:len(similar)])
