"""Post-processing of published forecasts: Gaussian smoothing and midday Savitzky-Golay smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.smoothing import gaussian_smooth, gaussian_weights, savgol_matrix, savgol_smooth
from gustline.operators.versions import latest_forecasts
from gustline.plans.sqlparts import FORECAST_LATEST, with_clause
from gustline.sources import tables

SERIES = ["area", "target", "market", "version"]


def _series(spark, data_dir) -> DataFrame:
    return latest_forecasts(tables.forecasts(spark, data_dir)).where(F.col("value").isNotNull()) \
        .select(*SERIES, "date_time", "value")


def smooth_gaussian(spark: SparkSession, data_dir: str, sigma: float = 4.0) -> DataFrame:
    """Each published series smoothed with a Gaussian filter (sigma 4 rows, radius 16, mirrored
    edges) and clipped to [0, 1.05 × its maximum]."""
    s = gaussian_smooth(_series(spark, data_dir), SERIES, "date_time", "value", "value_smooth", sigma)
    return s.select("area", "target", "market", "version", "date_time", "value_smooth")


def _gaussian_sql() -> str:
    w = gaussian_weights(4.0)
    r = (len(w) - 1) // 2
    weights = ", ".join(f"({k - r}, {v!r})" for k, v in enumerate(w))
    return with_clause(FORECAST_LATEST, f"""
s AS (SELECT area, target, market, version, date_time, value,
      row_number() OVER (PARTITION BY area, target, market, version ORDER BY date_time) - 1 AS pos,
      count(*) OVER (PARTITION BY area, target, market, version) AS n,
      max(value) OVER (PARTITION BY area, target, market, version) AS mx
      FROM pl WHERE value IS NOT NULL),
wt(k, w) AS (VALUES {weights}),
j AS (SELECT s.*, wt.w, ((s.pos + wt.k) % (2 * s.n) + 2 * s.n) % (2 * s.n) AS m FROM s, wt),
r AS (SELECT j.*, CASE WHEN m >= n THEN 2 * n - 1 - m ELSE m END AS src FROM j),
g AS (SELECT r.area, r.target, r.market, r.version, r.date_time, any_value(r.mx) AS mx, sum(r.w * t.value) AS sm
      FROM r JOIN s t ON t.area = r.area AND t.target = r.target AND t.market = r.market AND t.version = r.version
       AND t.pos = r.src GROUP BY ALL)""") + """
SELECT area, target, market, version, date_time,
  CASE WHEN sm < 0 THEN 0.0 WHEN sm > 1.05 * mx THEN 1.05 * mx ELSE sm END AS value_smooth FROM g"""


SMOOTH_GAUSSIAN_SQL = _gaussian_sql()


def smooth_daytime(spark: SparkSession, data_dir: str, start_hour: int = 9, end_hour: int = 15,
                   window: int = 11, poly: int = 2) -> DataFrame:
    """Midday rows of each series and day smoothed with a quadratic 11-point least-squares filter.

    Rows in [start_hour, end_hour) form one group per series and day; days with fewer than
    ``window`` such rows, and all other rows, keep their value. Results are floored at 0.
    """
    s = _series(spark, data_dir).withColumn("_day", F.to_date("date_time"))
    h = F.hour("date_time")
    mid = (h >= start_hour) & (h < end_hour)
    day_rows = savgol_smooth(s.where(mid), [*SERIES, "_day"], "date_time", "value", "value_smooth", window, poly)
    other = s.where(~mid).withColumn("value_smooth", F.col("value"))
    return day_rows.unionByName(other).select("area", "target", "market", "version", "date_time", "value_smooth")


def _savgol_sql() -> str:
    h = savgol_matrix(11, 2)
    cells = ", ".join(f"({i}, {j}, {float(h[i, j])!r})" for i in range(11) for j in range(11))
    return with_clause(FORECAST_LATEST, f"""
s AS (SELECT area, target, market, version, date_time, value, CAST(date_time AS DATE) AS d,
      hour(date_time) >= 9 AND hour(date_time) < 15 AS mid FROM pl WHERE value IS NOT NULL),
m AS (SELECT *, row_number() OVER (PARTITION BY area, target, market, version, d ORDER BY date_time) - 1 AS pos,
      count(*) OVER (PARTITION BY area, target, market, version, d) AS n FROM s WHERE mid),
b AS (SELECT *, CASE WHEN pos < 5 THEN 0 WHEN pos >= n - 5 THEN n - 11 ELSE pos - 5 END AS base FROM m WHERE n >= 11),
h(i, j, w) AS (VALUES {cells}),
f AS (SELECT b.area, b.target, b.market, b.version, b.date_time, sum(h.w * t.value) AS v
      FROM b JOIN h ON h.i = b.pos - b.base
      JOIN m t ON t.area = b.area AND t.target = b.target AND t.market = b.market AND t.version = b.version
       AND t.d = b.d AND t.pos = b.base + h.j GROUP BY ALL)""") + """
SELECT area, target, market, version, date_time, CASE WHEN v < 0 THEN 0.0 ELSE v END AS value_smooth FROM f
UNION ALL
SELECT area, target, market, version, date_time, value FROM m WHERE n < 11
UNION ALL
SELECT area, target, market, version, date_time, value FROM s WHERE NOT mid"""


SMOOTH_DAYTIME_SQL = _savgol_sql()
