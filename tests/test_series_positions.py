"""Row positions of series are those of one ordered pass, however the rows are spread."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gustline.operators.series import add_lags, add_positions, fill_edges, interpolate_by_position


def test_positions_follow_time_across_days(spark):
    rng = random.Random(4)
    rows = [(area, minute) for area, n in (("a", 900), ("b", 1), (None, 40)) for minute in rng.sample(range(20_000), n)]
    table = spark.createDataFrame(rows, "area string, minute int").withColumn(
        "time", F.timestamp_seconds(F.col("minute") * 60)).repartition(5)
    found = {(r.area, r.minute): (r._i, r._n) for r in add_positions(table, ["area"], "time").collect()}
    expected = {}
    for area in ("a", "b", None):
        minutes = sorted(minute for of, minute in rows if of == area)
        expected |= {(area, minute): (i, len(minutes)) for i, minute in enumerate(minutes)}
    assert found == expected


@pytest.fixture(scope="module")
def gaps(spark):
    """Series with long gaps, NULLs at both ends, one that is all NULL and one without a name."""
    rng, rows = random.Random(9), []
    for area, n, known in (("a", 700, 0.1), ("b", 60, 0.5), ("c", 30, 0.0), (None, 50, 0.3), ("d", 1, 1.0)):
        for hour in sorted(rng.sample(range(2000), n)):
            rows.append((area, hour, rng.random() if rng.random() < known else None))
    return spark.createDataFrame(rows, "area string, hour int, v double").withColumn("time", F.timestamp_seconds(F.col("hour") * 3600)).repartition(4)


def rounded(df) -> list[tuple]:
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.drop("time").collect()), key=str)


@pytest.mark.parametrize("days", [1, 7, 1000])
def test_blocks_fill_and_interpolate_like_whole_series(gaps, days):
    assert rounded(fill_edges(gaps, ["area"], "time", ["v"], block_days=days)) == rounded(fill_edges(gaps, ["area"], "time", ["v"]))
    whole = interpolate_by_position(gaps, ["area"], "time", ["v"])
    assert rounded(interpolate_by_position(gaps, ["area"], "time", ["v"], days)) == rounded(whole)


@pytest.mark.parametrize("rows", [1, 37, 5000])
def test_blocks_lag_like_whole_series(gaps, rows):
    whole = add_lags(gaps, ["area"], "time", "hour", [1, 4, 24])
    assert rounded(add_lags(gaps, ["area"], "time", "hour", [1, 4, 24], block_rows=rows)) == rounded(whole)
