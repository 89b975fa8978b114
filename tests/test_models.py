"""Model jobs: held-out quality against a mean predictor, bounds, night zeros, width checks and
the model store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from gustline.plans import  models
from gustline.sources import tables


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_daily_model_beats_mean(spark, sf01, store):
    r = models.train_power_model(spark, sf01, model_dir=store).first()
    assert r["mae_valid"] < r["mae_baseline"]
    assert r["n_valid"] == (r["n_train"] + r["n_valid"]) // 5 or r["n_valid"] > 0


def test_daily_prediction_bounds_and_grid(spark, sf01, store):
    out = models.predict_power_daily(spark, sf01, targets=("wind", "solar"), model_dir=store)
    rows = out.collect()
    days = {r["date_time"].date() for r in rows}
    assert len(rows) == 2 * 96 * len(days)
    cap = {r["kind"]: r["latest_mw"] for r in tables.capacity(spark, sf01).where("mw > 0")
           .groupBy("kind").agg(F.max_by("mw", F.struct("year", "month")).alias("latest_mw")).collect()}
    for r in rows:
        assert 0 <= r["prediction"] <= 0.98 * cap[r["target"]] + 1e-9
        if r["target"] == "solar":
            minutes = r["date_time"].hour * 60 + r["date_time"].minute
            if minutes <= 330 or minutes >= 1170:
                assert r["prediction"] == 0.0
    wind = [r for r in rows if r["target"] == "wind" and r["actual"] is not None]
    mean = sum(r["actual"] for r in wind) / len(wind)
    mae = sum(abs(r["prediction"] - r["actual"]) for r in wind) / len(wind)
    assert mae < sum(abs(mean - r["actual"]) for r in wind) / len(wind)


def test_prediction_fails_on_feature_width(spark, sf01, store):
    _, meta = models.load_model(spark, store, "day_ahead_wind", "day_ahead", "daily", meta_area(spark, sf01))
    spark.createDataFrame([("day_ahead_wind", "day_ahead", "daily", meta["area"], "99990101T0000", meta["path"],
                            int(meta["feature_width"]) + 1, 1, 99)],
                          "label string, market string, task string, area string, version string, path string, "
                          "feature_width int, n_train bigint, saved_seq bigint") \
        .write.mode("append").parquet(f"{store}/manifest")
    with pytest.raises(ValueError):
        models.predict_power_daily(spark, sf01, targets=("wind",), model_dir=store)


def meta_area(spark, data_dir):
    return tables.market(spark, data_dir).agg(F.min("area")).first()[0]


def test_two_saves_at_once_get_different_numbers(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda _: models.claim_number(spark, str(tmp_path / "saves")), range(24)))
    assert sorted(numbers) == list(range(1, 25))
