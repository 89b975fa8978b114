"""Approximate jobs stay within their stated rank error and keep totals exact."""

from __future__ import annotations

import duckdb

from gustline.plans import evaluation, quality
from gustline.plans.sqlparts import PAIRS, with_clause


def views(data_dir):
    con = duckdb.connect()
    for t in ("weather_forecast", "market_value", "power_forecast", "capacity_month"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_approx_power_curve_rank(spark, sf01):
    sql = quality.FIT_POWER_CURVE_SQL.split("\nSELECT a.area")[0] + "\nSELECT area, value / pow(v, 3) AS r FROM s " \
        "WHERE v BETWEEN 3 AND 25 AND value > 0"
    ratios = sorted(r[1] for r in views(sf01).execute(sql).fetchall())
    got = quality.approx_power_curve(spark, sf01).first()
    assert got["n_usable"] == len(ratios)
    if len(ratios) >= 100:
        rank = sum(1 for x in ratios if x < got["k"])
        assert abs(rank - (len(ratios) - 1) / 2) <= 0.01 * len(ratios) + 1
    else:
        assert got["k"] is None


def test_approx_quantile_totals(spark, sf01):
    got = evaluation.approx_error_by_quantile(spark, sf01).collect()
    exp = views(sf01).execute(with_clause(PAIRS) + "SELECT area, target, count(*), sum(abs(f - a)) FROM pairs GROUP BY ALL"
                              ).fetchall()
    for area, target, n, total in exp:
        rows = [r for r in got if r["area"] == area and r["target"] == target]
        assert sum(r["n"] for r in rows) == n
        assert abs(sum(r["n"] * r["mae"] for r in rows) - total) < 1e-6 * max(1.0, total)
