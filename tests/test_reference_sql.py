"""Each job against its reference SQL in DuckDB, on the regular and the deliberately odd tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql
from gustline.plans import quality
from gustline.plans import  weather_features as wf


def test_savgol_weights_match_known_values():
    from gustline.operators.smoothing import savgol_matrix

    h = savgol_matrix(11, 2)
    assert [round(x * 429) for x in h[5]] == [-36, 9, 44, 69, 84, 89, 84, 69, 44, 9, -36]
    assert [round(x * 143) for x in h[0]] == [83, 54, 30, 11, -3, -12, -16, -15, -9, 2, 18]


def test_gaussian_keeps_constant_series(spark):
    from gustline.operators.smoothing import gaussian_smooth

    df = spark.createDataFrame([("a", i, 5.0) for i in range(10)], "k string, t int, v double")
    out = gaussian_smooth(df, ["k"], "t", "v", "s").collect()
    assert all(abs(r["s"] - 5.0) < 1e-9 for r in out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_wind_lags_predict_mode(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(spark, data_dir, wf.wind_lags(spark, data_dir, mode="predict"), wf.WIND_LAGS_PREDICT_SQL)
