"""The robust fit on a day of city weather: outliers, context spans and held-out errors."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gustline.plans import spatiotemporal


def made_up_rows(spark, outliers):
    """Made-up areas with y = 5 + 3 a - 2 b plus small noise; every tenth label is far off if ``outliers``."""
    dice, rows = random.Random(4), []
    for area in ("east", "west"):
        for i in range(1000):
            a, b = dice.random() * 10, dice.random() * 10
            noise = dice.gauss(0, 0.1)
            far = 500.0 if outliers and i % 10 == 3 else 0.0
            rows.append((area, [a, b], 5 + 3 * a - 2 * b + noise + far, 1.0, i >= 900))
    return spark.createDataFrame(rows, "area string, x array<double>, y double, weight double, _es boolean")


def test_outliers_hardly_move_the_fit(spark, tmp_path):
    clean, dirty = [{r["area"]: r for r in spatiotemporal.fit_robust(spark, made_up_rows(spark, far), str(tmp_path / str(far)), rounds=15).collect()}
                    for far in (False, True)]
    assert set(clean) == set(dirty) == {"east", "west"}
    for area in clean:
        assert clean[area]["coefficients"][1:] == pytest.approx([3, -2], abs=0.1)
        assert dirty[area]["coefficients"][1:] == pytest.approx([3, -2], abs=0.1)
        assert dirty[area]["coefficients"][0] == pytest.approx(clean[area]["coefficients"][0], abs=1.0)


def test_spans_cross_midnight_and_gaps(spark):
    start = dt.datetime(2024, 1, 1)
    # A made-up series of three days with a gap, whose values count the quarter-hours.
    steps = [i for i in range(288) if not 120 <= i < 130]
    rows = [("p", city, start + dt.timedelta(minutes=15 * i), float(i)) for city in ("a", "b") for i in steps]
    df = spark.createDataFrame(rows, "province string, city string, date_time timestamp_ntz, v double")
    got = spatiotemporal.with_context(df, ["v"]).collect()
    assert len(got) == len(rows)
    for r in got:
        i = int(r["v"])
        for span, (first, last) in spatiotemporal.SPANS.items():
            seen = [j for j in range(i - first, i - last + 1) if j in steps]
            assert r[f"v_{span}"] == pytest.approx(sum(seen) / len(seen) if seen else i)


def test_the_fit_beats_the_training_mean(spark, sf01):
    rows = spatiotemporal.fit_spatiotemporal(spark, sf01).collect()
    assert rows and len({(r["area"], r["date_time"]) for r in rows}) == len(rows)
    assert all(r["prediction"] >= 0 and r["mae_valid"] < r["mae_baseline"] for r in rows)
    print(rows[0])
