"""The whole pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from actigrid.session import scratch_path


def test_every_stage_takes_effect(spark):
    # All texts, insults and secrets are made up for the test.
    draw = random.Random(9)
    words, insults = [f"{a}{b}{c}" for a in "bcdfghjk" for b in ("ola", "eri", "unto") for c in "xyz"], ["zorgface", "blemmer", "quatch"]
    text = lambda n=60: " ".join(draw.choices(words, k=n))
    clean = {i: text() for i in range(300)}
    toxic = {i: text(40) + " " + " ".join(draw.choices(insults, k=3)) for i in range(300, 400)}
    base, passage = text(200), text(30)
    copies = {400: base, 401: base, 402: base + " more"}
    leaked = {410: text() + " " + passage + " " + text(), 411: None}
    secret = {420: text() + " password = hunter22secret " + text(20)}
    docs = clean | toxic | copies | leaked | secret
    rows = [(i, t, "en", "web", len(t or ""), "clash") for i, t in docs.items()]
    folder = scratch_path(spark, "pipeline-test")
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, key string"),
              "labels": ([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(0, passage)], "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    found: dict[int, list[str]] = {}
    for row in corpus_pipeline.run(spark, folder).collect():
        found.setdefault(row.doc_id, []).append(row.text)
    # The one source is taken one and a half times, so every document that was kept occurs.
    assert set(found) == set(clean) | {400, 420}
    assert all(docs[i] in texts for i, texts in found.items() if i != 420)
    assert not any("hunter22secret" in t for t in found[420])
