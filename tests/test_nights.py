"""Scored nights against the sleep periods that movement shows, compared with every pair."""

from __future__ import annotations

import random

from actigrid.operators.nights import score_check


def test_each_night_meets_the_period_that_shares_most_steps(spark):
    draw = random.Random(9)
    nights = [(s, n, at := 17280 * n + draw.randint(-4000, 4000), at + draw.choice([-5, 0, 1, 3000, 6000, 40000])) for s in "ab" for n in range(1, 40)]
    periods = [(s, at := 17280 * n + draw.randint(-6000, 6000), at + draw.randint(0, 7000)) for s in "ac" for n in range(1, 30) for _ in range(2)]
    nights.append(("a", 99, 3_000_000, 3_000_100))
    periods += [("a", 3_000_050, 3_000_059), ("a", 3_000_010, 3_000_019)]  # equally many steps: the earlier one counts
    found = score_check(
        spark.createDataFrame([(*night, (night[3] - night[2]) / 12) for night in nights],
                              "series_id string, night long, onset_step long, wakeup_step long, sleep_minutes double"),
        spark.createDataFrame(periods, "series_id string, start_step long, end_step long")).collect()
    expected = {}
    for series, night, onset, wakeup in nights:
        if wakeup > onset:
            shared = [(min(wakeup - 1, end) - max(onset, start) + 1, -start, end) for s, start, end in periods if s == series]
            most, start, end = max([x for x in shared if x[0] > 0], default=(0, None, None))
            expected[series, night] = (None, None, None, None, 0.0) if not most else (
                -start, end, (-start - onset) / 12, (end + 1 - wakeup) / 12, most / (wakeup - onset + end + start + 1 - most))
    assert len(found) == len(expected) and sum(row.start_step is not None for row in found) > 10
    for row in found:
        got = (row.start_step, row.end_step, row.onset_shift_minutes, row.wakeup_shift_minutes, row.overlap)
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip(got, expected[row.series_id, row.night], strict=True))
