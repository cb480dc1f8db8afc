"""Distances between sources against a plain version that compares full rows of shares."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from actigrid.llm import source_divergence as sd


def expected(docs, least_texts=30, top=50):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least_texts]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return rows


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_corpus(spark, medium_dir):
    docs = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    rows = expected(docs)
    assert {r[2] for r in rows} == {"pair", "term"}
    assert found(sd.audited_sources(spark, medium_dir)) == rows


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
