"""Hand-worked edge cases of single operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gustline.functions import timefn
from gustline.functions.values import clip, parse_number
from gustline.operators import capacity, graph, quality, series
from gustline.operators.aggregate import city_mean, province_mean

T0 = dt.datetime(2024, 1, 1)


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_market_labels(spark):
    assert one(spark, timefn.market_time(F.lit("2024-01-31"), F.lit("24:00"))) == dt.datetime(2024, 2, 1)
    shifted = timefn.minus_minutes(timefn.market_time(F.lit("2024-01-31"), F.lit("24:00")), 15)
    assert one(spark, shifted) == dt.datetime(2024, 1, 31, 23, 45)
    assert one(spark, timefn.market_time(F.lit("2024-02-30"), F.lit("10:00"))) is None
    assert one(spark, timefn.market_time(F.lit("2024-01-31"), F.lit("24:15"))) is None
    d, t, c = timefn.interval_end_label(F.lit(dt.datetime(2024, 1, 31, 23, 45)))
    assert (one(spark, d), one(spark, t), one(spark, c)) == ("2024-01-31", "24:00", "00:00")
    assert [one(spark, timefn.slot_index(F.lit(x))) for x in ("00:00", "00:15", "24:00", "7:00")] == [0, 1, 96, None]
    assert one(spark, timefn.shift_time(F.lit("2024-01-31 24:00+08:00"), -1, 0)) == "2024-01-31 23:00:00"


def test_next_period(spark):
    cases = {dt.date(2024, 2, 9): (dt.date(2024, 2, 11), dt.date(2024, 2, 20)),
             dt.date(2024, 2, 10): (dt.date(2024, 2, 21), dt.date(2024, 2, 29)),
             dt.date(2024, 12, 20): (dt.date(2025, 1, 1), dt.date(2025, 1, 10))}
    for day, want in cases.items():
        s, e = timefn.next_period(F.lit(day), "ten_days")
        assert (one(spark, s), one(spark, e)) == want
    s, e = timefn.next_period(F.lit(dt.date(2024, 1, 31)), "month")
    assert (one(spark, s), one(spark, e)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_values_and_clamps(spark):
    # Made-up value texts, including padded, empty and NaN spellings.
    texts = [" 2.675 ", "", "[]", "nan", "NaN", "1e3", "-0.125", None, "12"]
    got = [one(spark, parse_number(F.lit(t).cast("string"), 2)) for t in texts]
    assert got == [2.68, None, None, None, None, None, -0.13, None, 12.0]
    hum = [one(spark, F.coalesce(clip(F.lit(v).cast("double"), 0.0, 100.0), F.lit(0.0))) for v in (-5, 120, None)]
    assert hum == [0.0, 100.0, 0.0]


def test_station_means(spark):
    # Two made-up stations of one city: 6 and NULL.
    df = spark.createDataFrame([("p", "c", T0, T0, 0, 6.0), ("p", "c", T0, T0, 0, None)],
                               "province string, city string, date_time timestamp_ntz, version timestamp_ntz, "
                               "version_diff int, v double")
    assert city_mean(df, ["v"]).first()["v"] == 3.0
    assert province_mean(df, ["v"]).first()["v"] == 6.0


def test_rescale(spark):
    series_df = spark.createDataFrame([("wind", "a", dt.datetime(2024, 1, 5), 100.0),
                                       ("wind", "a", dt.datetime(2024, 3, 5), 100.0)],
                                      "measure string, area string, date_time timestamp_ntz, value double")
    cap = spark.createDataFrame([("wind", "a", 2024, 1, 500.0), ("wind", "a", 2024, 2, 1000.0)],
                                "kind string, area string, year int, month int, mw double")
    got = sorted((r["date_time"].month, r["value_rescaled"]) for r in capacity.rescale(series_df, cap).collect())
    assert got == [(1, 200.0), (3, 100.0)]


def test_interpolation_and_fills(spark):
    rows = [("s", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = [r["v"] for r in series.interpolate_by_position(df, ["k"], "t", ["v"]).orderBy("t").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 3.0]
    filled = [r["v"] for r in series.fill_edges(df, ["k"], "t", ["v"]).orderBy("t").collect()]
    assert filled == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_deaccumulation(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([3600.0, 10800.0, 10800.0])],
                               "k string, t int, x double")
    got = [r["y"] for r in df.select("t", series.deaccumulate(df, ["k"], "t", "x", 3600.0).alias("y"))
           .orderBy("t").collect()]
    assert got == [1.0, 2.0, 0.0]
    acc = spark.createDataFrame([("s", i, v) for i, v in enumerate([1.0, 3.0, 6.0, 6.0])], "k string, t int, x double")
    steps = acc.select("k", "t", series.deaccumulate(acc, ["k"], "t", "x").alias("y"))
    got = [r["y"] for r in series.extrapolate_last(steps, ["k"], "t", "y").orderBy("t").collect()]
    assert got == [1.0, 2.0, 3.0, 4.0]


def test_quality_rules(spark):
    j = spark.createDataFrame([("a", i, v) for i, v in enumerate([1000.0, 4000.0, 7001.0, 1000.0])],
                              "area string, t int, value double")
    flags = [r["f"] for r in j.select("t", quality.jumps(j, ["area"], "t", "value").alias("f")).orderBy("t").collect()]
    assert flags == [False, False, True, True]
    fz = spark.createDataFrame([("a", i, v) for i, v in enumerate([200.0, 200.0, 300.0])], "area string, t int, value double")
    flags = [r["f"] for r in fz.select("t", quality.frozen(fz, ["area"], "t", "value").alias("f")).orderBy("t").collect()]
    assert flags == [True, True, False]
    usable = spark.createDataFrame([("a", 5.0, 1250.0)] * 99, "area string, v double, value double")
    assert quality.power_coefficient(usable).first()["k"] is None


def test_graph_with_negative_correlation(spark):
    nodes = spark.createDataFrame([("p", "a", 100.0), ("p", "b", 100.0)], "province string, city string, cap double")
    corr = spark.createDataFrame([("p", "a", "b", 0.95)], "province string, src string, dst string, corr double")
    data = nodes.select("province", "city")
    edges = {(r["src"], r["dst"]): r["weight"] for r in graph.correlation_edges(nodes, corr, data).collect()}
    assert abs(edges[("a", "b")] - 0.5) < 1e-12 and abs(edges[("b", "a")] - 0.5) < 1e-12
    assert edges[("a", "a")] == 0.15 and edges[("b", "b")] == 0.15
