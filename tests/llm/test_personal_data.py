"""Personal data in texts with very many matches, and the spans that labelers' votes add."""

from __future__ import annotations

import random
import time

import numpy as np

from actigrid.llm.personal_data import find_personal_data, reliabilities


def test_weak_forms_count_where_their_context_supports_them(spark):
    # All numbers are made up for the test.
    draw = random.Random(2)
    number = lambda: f"{draw.randint(200, 899)}-{draw.randint(10, 99)}-{draw.randint(1000, 9999)}"
    phone = lambda: f"({draw.randint(200, 899)}) {draw.randint(200, 899)}-{draw.randint(1000, 9999)}"
    personal = [f"please {word} {value()} today" for word, value in [("call", phone), ("ssn", number)] * 150]
    other = [f"the {word} {value()} was sent" for word, value in [("order", number), ("part", phone)] * 1500]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(personal + other)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.spans} == set(range(len(personal)))


def test_votes_tell_reliable_labelers_from_guessing_ones():
    """Two labelers are right in nine of ten cases and a third one guesses; the first two decide."""
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.3
    votes = np.stack([np.where(draw.random(len(truth)) < right, truth, ~truth) * 2 - 1 for right in (0.9, 0.9, 0.5)], 1)
    patterns, count = np.unique(votes, axis=0, return_counts=True)
    chance = reliabilities(patterns, count.astype(float))
    assert all((p > 0.5) == (pattern[0] == 1) for pattern, p in zip(patterns, chance) if pattern[0] == pattern[1])
