"""Rearranged texts against a plain version that cuts strings by index, and back again."""

from __future__ import annotations

import hashlib

from actigrid.llm.fill_in_middle import fill_in_middle, rearranged_documents


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus_digests(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = rearranged_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == expected(r.doc_id, texts[r.doc_id])[:4]
        assert (r.output_sha256, r.restored_sha256) == (sha(expected(r.doc_id, texts[r.doc_id])[4]), sha(texts[r.doc_id]))
