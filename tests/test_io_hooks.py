"""Connectors and extension points: documents, CSV, published catalog tables, hooks and helpers."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from gustline.operators import hooks
from gustline.operators.versions import latest_by_scope
from gustline.sources import io, tables
from gustline.sources.tables import FORECAST_KEY, SCHEMAS


def test_documents_and_csv_round_trip(spark, sf01, tmp_path):
    df = tables.forecasts(spark, sf01)
    io.write_files(df, str(tmp_path / "json"), "json")
    back = io.read_documents(spark, str(tmp_path / "json"), SCHEMAS["power_forecast"],
                             where=F.col("target") == "wind", columns=["forecast_id", "value"])
    expected = df.where(F.col("target") == "wind").select("forecast_id", "value")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in expected.collect()])
    small = df.select("forecast_id", "date_time", "value").where(F.col("value").isNotNull())
    io.write_files(small, str(tmp_path / "csv"), "csv")
    schema = "forecast_id bigint, date_time timestamp_ntz, value double"
    csv = io.read_csv(spark, str(tmp_path / "csv"), spark.createDataFrame([], schema).schema)
    assert csv.count() == small.count()


def test_published_table_one_row_per_key(spark, sf01):
    name = "published_forecast_check"
    io.drop_table(spark, name)
    assert not io.table_exists(spark, name)
    t = io.write_forecast_table(tables.forecasts(spark, sf01), name, FORECAST_KEY, ["update_time", "forecast_id"])
    assert io.table_exists(spark, name)
    assert t.count() == t.select(*FORECAST_KEY).distinct().count()
    with pytest.raises(ValueError):
        io.write_forecast_table(tables.forecasts(spark, sf01), name, FORECAST_KEY, ["update_time"], exist_ok=False)
    before = t.count()
    io.append_table(t.limit(3), name, "table")
    assert spark.table(name).count() == before + 3
    io.drop_table(spark, name)
    assert not io.table_exists(spark, name)


def test_hooks_and_helpers(spark):
    # Made-up series for the helpers.
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("b", 1, 3.0), ("b", 2, 4.0)],
                               "k string, t int, v double")
    assert hooks.apply_hook(df, lambda d, c: d.where(F.col("k") == c), "a").count() == 2

    def centre(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(v=pdf["v"] - pdf["v"].mean())

    out = hooks.per_series(df, ["k"], centre, "k string, t int, v double").where("k = 'b'").orderBy("t").collect()
    assert [r["v"] for r in out] == [-0.5, 0.5]
    top = hooks.top_samples(df.where(F.col("v").isNotNull()), ["k"], 1, "v").collect()
    assert sorted((r["k"], r["v"]) for r in top) == [("a", 1.0), ("b", 4.0)]
    assert hooks.top_samples(df, [], 2, mode="random").count() == 2
    u = hooks.union_parts([df.select("k", "t"), df.select("k", "v")], ["k"])
    assert sorted(r["k"] for r in u.collect()) == ["a", "b"]
    assert hooks.drop_null_columns(df).columns == ["k", "t"]


def test_latest_by_scope(spark):
    # Made-up pre-weighted rows: two revisions of one issue and an older issue.
    rows = [("city", "x", "2024-01-01 01:00:00", "2024-01-01 08:00:00", "2024-01-01 09:00:00", 1.0),
            ("city", "x", "2024-01-01 01:00:00", "2024-01-01 08:00:00", "2024-01-01 10:00:00", 2.0),
            ("city", "x", "2024-01-01 01:00:00", "2023-12-31 20:00:00", "2023-12-31 21:00:00", 3.0),
            ("province", "x", "2024-01-01 01:00:00", "2024-01-01 08:00:00", "2024-01-01 09:00:00", 9.0)]
    df = spark.createDataFrame(rows, "meteo_scope string, scope_name string, date_time string, version string, "
                                     "update_time string, v double")
    latest = latest_by_scope(df, level="city").collect()
    assert [r["v"] for r in latest] == [2.0]
    each = latest_by_scope(df, mode="each_issue", level="city").collect()
    assert sorted(r["v"] for r in each) == [2.0, 3.0]
