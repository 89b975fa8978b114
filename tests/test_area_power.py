"""Jobs on area output models: the regression itself, long-term profiles, backtests, daily runs
and the rows a run could have known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from gustline.operators.capacity import latest_capacity
from gustline.plans import area_runs
from gustline.plans.quality import clean_labels
from gustline.sources import tables


def made_up_outlook(spark, folder, windy_hours, days=40):
    """A made-up province whose output is 100 MW per m/s of wind; the wind blows in ``windy_hours`` only."""
    hours = spark.range(days * 24).select(
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")).alias("date_time"))
    speed = F.when((F.to_date("date_time") >= "2024-01-21") == F.hour("date_time").isin(windy_hours), 9.0).otherwise(3.0) \
        + F.dayofmonth("date_time") % 3
    issues = spark.range(days).select(
        F.timestamp_add("HOUR", (F.col("id") * 24 - 232).cast("int"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")).alias("version"))
    lead = F.datediff("date_time", "version")
    w = hours.join(issues, lead.between(0, 20)).withColumns({
        "station_code": F.lit("10001"), "province": F.lit("P"), "city": F.lit("C"), "update_time": F.col("version"),
        "version_diff": lead, "windspeed_100m": speed, "windspeed_10m": speed / 2, "cloudcover": F.lit(50.0),
        "shortwave_radiation_instant": F.lit(100.0), "temperature_2m": F.lit(5.0)})
    schema = tables.SCHEMAS["weather_outlook"]
    w.select(*[(F.col(f.name) if f.name in w.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]) \
        .write.parquet(f"{folder}/weather_outlook.parquet")
    ends = hours.where(F.col("date_time") < "2024-01-20").withColumn("end", F.timestamp_add("MINUTE", F.lit(15), F.col("date_time")))
    ends.select(F.date_format("end", "yyyyMMddHHmm").alias("doc_id"), F.lit("day_ahead").alias("market"), F.lit("wind").alias("measure"),
                F.lit("P").alias("area"), F.date_format("end", "yyyy-MM-dd").alias("info_date"),
                F.date_format("end", "HH:mm").alias("info_time"), (speed * 100).cast("string").alias("value"),
                F.col("end").alias("update_time")).write.parquet(f"{folder}/market_value.parquet")
    spark.createDataFrame([("wind", "P", 2024, 1, 5000.0)], tables.SCHEMAS["capacity_month"]) \
        .write.parquet(f"{folder}/capacity_month.parquet")


def test_refit_backtest_against_its_points(spark, sf01, tmp_path):
    rows = area_runs.backtest_refit(spark, sf01, str(tmp_path / "b")).collect()
    cap = {(r["area"], r["kind"]): r["latest_mw"] for r in latest_capacity(tables.capacity(spark, sf01)).collect()}
    for target in ("wind", "solar"):
        kept = sorted(tuple(r) for r in clean_labels(spark, sf01, target).select("date_time", "value").collect())
        w = len(kept) * 15 // 100
        for r in (r for r in rows if r["target"] == target):
            first = len(kept) - (4 - r["fold"]) * w
            assert (r["n_train"], r["n"]) == (first, w)
            assert (r["first_time"], r["last_time"]) == (kept[first][0], kept[first + w - 1][0])
            points = [p for p in spark.read.parquet(str(tmp_path / "b" / "points" / "*")).collect()
                      if (p["target"], p["fold"]) == (target, r["fold"])]
            assert r["mae"] == pytest.approx(sum(abs(p["f"] - p["a"]) for p in points) / w)
            assert all(0 <= p["f"] <= 0.98 * cap[r["area"], target] + 1e-9 for p in points)
            if r["fold"] == 1:
                assert (r["static_mae"], r["static_accuracy"]) == pytest.approx((r["mae"], r["accuracy"]))
    assert len(rows) == 6
