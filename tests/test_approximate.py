"""Approximate jobs against exact answers computed by brute force on the same tables."""

from __future__ import annotations

import bisect
import math

import duckdb

from actigrid.plans import queries as q


def _exact(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accel_samples AS SELECT * FROM read_parquet('{data_dir}/accel_samples.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(sorted_values: list[float], value: float, q_: float) -> bool:
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    return lo - 0.01 * n <= q_ * n <= hi + 0.01 * n


def test_enmo_quantiles_within_rank_error(spark, medium_dir):
    rows = _exact("""SELECT series_id, list(enmo ORDER BY enmo) FROM (SELECT DISTINCT series_id, step, CAST(enmo AS DOUBLE) AS enmo
                     FROM accel_samples WHERE enmo IS NOT NULL AND NOT isnan(enmo)) GROUP BY series_id""", medium_dir)
    exact = {sid: vals for sid, vals in rows}
    got = q.approx_series_enmo_quantiles(spark, medium_dir).collect()
    assert {r["series_id"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["series_id"]]
        assert r["samples"] == len(vals)
        for col, qq in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], qq), (r["series_id"], col)


def test_slot_change_quantiles_within_rank_error(spark, small_dir):
    grid = q._slots(spark, small_dir).where("valid = 1 AND NOT isnan(diff_anglez)")
    exact = {}
    for r in grid.select("daily_step", "diff_anglez").collect():
        exact.setdefault(r[0], []).append(r[1])
    got = q.approx_slot_change_quantiles(spark, small_dir).collect()
    assert {r["daily_step"] for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r["daily_step"]])
        assert r["valid_rows"] == len(vals)
        for col, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], qq)


def test_distinct_angles_within_five_percent(spark, medium_dir):
    rows = _exact("""SELECT series_id, count(*), count(DISTINCT CASE WHEN isnan(anglez) THEN 'nan' ELSE CAST(anglez AS VARCHAR) END)
                     FROM (SELECT DISTINCT series_id, step, anglez FROM accel_samples WHERE anglez IS NOT NULL)
                     GROUP BY series_id""", medium_dir)
    exact = {sid: (n, d) for sid, n, d in rows}
    for r in q.approx_distinct_angles(spark, medium_dir).collect():
        n, d = exact[r["series_id"]]
        assert r["readings"] == n
        assert r["distinct_anglez"] <= n and math.fabs(r["distinct_anglez"] - d) <= 0.05 * d
