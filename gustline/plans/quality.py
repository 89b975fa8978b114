"""Label quality jobs: per-rule flags, the wind power curve, cleaning and a summary.

Series are the landed market values (newest document per key, text parsed, ``24:00`` as the
next midnight) with NULL values dropped, one series per (market, measure, area) in time order.
Wind speed and radiation for the physical rules are the province means of the latest-issue
station forecasts at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import capacity as cap_ops
from gustline.operators import quality as q
from gustline.operators.versions import MARKET_KEY
from gustline.plans.common import labels, latest_weather
from gustline.plans.sqlparts import MARKET_PARSED, WEATHER_LATEST, with_clause
from gustline.sources import tables

DEFAULT_MEASURES = ("wind", "solar")
# The weather measure that each target's physical rule needs, and its short name.
RULE_WEATHER = {"wind": ("windspeed_100m", "v"), "solar": ("shortwave_radiation_instant", "rad")}


def label_series(spark, data_dir, markets=None, measures: Sequence[str] | None = DEFAULT_MEASURES) -> DataFrame:
    return labels(spark, data_dir, markets, measures, drop_null=True).select(*MARKET_KEY, "value")


def province_weather(spark: SparkSession, data_dir: str, measure: str, alias: str) -> DataFrame:
    """Mean of ``measure`` over a province's latest-issue stations per valid hour, as (area, date_time)."""
    return _province_mean(latest_weather(spark, data_dir, ["province", measure]), measure, alias)


def _province_mean(stations: DataFrame, measure: str, alias: str) -> DataFrame:
    return stations.groupBy(F.col("province").alias("area"), "date_time").agg(F.avg(measure).alias(alias))


def flag_negative(spark: SparkSession, data_dir: str, measures: Sequence[str] = DEFAULT_MEASURES) -> DataFrame:
    """Negative metered output."""
    s = label_series(spark, data_dir, None, measures)
    return s.select(*MARKET_KEY, q.negative(F.col("value")).alias("flag"))


def flag_jumps(spark: SparkSession, data_dir: str, measures: Sequence[str] = DEFAULT_MEASURES,
               limit: float = 3000.0) -> DataFrame:
    """A change of more than ``limit`` MW from the previous row of the series."""
    s = label_series(spark, data_dir, None, measures)
    return s.select(*MARKET_KEY, q.jumps(s, q.SERIES_KEY, "date_time", "value", limit).alias("flag"))


def flag_frozen(spark: SparkSession, data_dir: str, measures: Sequence[str] = DEFAULT_MEASURES,
                window: int = 12, floor: float = 100.0) -> DataFrame:
    """Output above ``floor`` held at one value over the trailing ``window`` rows."""
    s = label_series(spark, data_dir, None, measures)
    return s.select(*MARKET_KEY, q.frozen(s, q.SERIES_KEY, "date_time", "value", window, floor).alias("flag"))


def _with_wind(spark, data_dir, s: DataFrame) -> DataFrame:
    return s.join(province_weather(spark, data_dir, "windspeed_100m", "v"), ["area", "date_time"], "left")


def _coefficients(s_with_v: DataFrame, exact: bool) -> DataFrame:
    areas = s_with_v.select("area").distinct()
    fitted = q.power_coefficient(q.usable_for_curve(s_with_v), "area", exact=exact)
    return areas.join(fitted, "area", "left").select(
        "area", F.coalesce("n_usable", F.lit(0)).cast("bigint").alias("n_usable"), "k")


def fit_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """k per area: exact median of day-ahead wind output over cubed province wind speed.

    Only rows with 3 ≤ v ≤ 25 m/s and positive output count, and k is NULL below 100 of them.
    The exact median holds one area's usable rows in its aggregate buffer; label series grow
    with days (96 rows a day), so this stays small next to the weather tables.
    """
    s = _with_wind(spark, data_dir, label_series(spark, data_dir, ["day_ahead"], ["wind"]))
    return _coefficients(s, exact=True)


def approx_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`fit_power_curve` with an approximate median, for very long histories."""
    s = _with_wind(spark, data_dir, label_series(spark, data_dir, ["day_ahead"], ["wind"]))
    return _coefficients(s, exact=False)


FIT_POWER_CURVE_SQL = with_clause(MARKET_PARSED, WEATHER_LATEST, """
pv AS (SELECT province AS area, date_time, avg(windspeed_100m) AS v FROM lw GROUP BY ALL),
s AS (SELECT ml.area, ml.date_time, ml.value, pv.v FROM ml LEFT JOIN pv USING (area, date_time)
      WHERE ml.market = 'day_ahead' AND ml.measure = 'wind' AND ml.value IS NOT NULL),
u AS (SELECT area, count(*) AS n, median(value / pow(v, 3)) AS k FROM s
      WHERE v BETWEEN 3 AND 25 AND value > 0 GROUP BY area)""") + """
SELECT a.area, coalesce(u.n, 0) AS n_usable, CASE WHEN u.n >= 100 THEN u.k END AS k
FROM (SELECT DISTINCT area FROM s) a LEFT JOIN u USING (area)"""


def _wind_cap(capacity: DataFrame) -> DataFrame:
    lat = cap_ops.latest_capacity(capacity)
    return lat.where((F.col("kind") == "wind") & (F.col("latest_mw") > 0)).select("area", F.col("latest_mw").alias("cap"))


def _curve_flags(sv: DataFrame, capacity: DataFrame) -> DataFrame:
    k = _coefficients(sv, exact=True).select("area", "k")
    j = sv.join(k, "area", "left").join(_wind_cap(capacity), "area", "left")
    return j.withColumn("flag_curve", q.power_curve(F.col("value"), F.col("v"), F.col("k"), F.col("cap")))


def flag_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead wind output far above or below min(k·v³, latest capacity)."""
    s = label_series(spark, data_dir, ["day_ahead"], ["wind"])
    flagged = _curve_flags(_with_wind(spark, data_dir, s), tables.capacity(spark, data_dir))
    return flagged.select(*MARKET_KEY, F.col("flag_curve").alias("flag"))


FLAG_POWER_CURVE_SQL = FIT_POWER_CURVE_SQL.replace("\nSELECT a.area", ",\nkk AS (SELECT a.area", 1).rstrip() + """),
cap AS (SELECT area, mw AS cap FROM capacity_month WHERE kind = 'wind' AND mw > 0
        QUALIFY row_number() OVER (PARTITION BY area ORDER BY year DESC, month DESC) = 1),
e AS (SELECT s.*, kk.k, CASE WHEN cap.cap IS NOT NULL AND cap.cap < kk.k * pow(s.v, 3) THEN cap.cap
        ELSE kk.k * pow(s.v, 3) END AS ex FROM s JOIN kk USING (area) LEFT JOIN cap USING (area))
SELECT 'day_ahead' AS market, 'wind' AS measure, area, date_time,
  coalesce(v IS NOT NULL AND k IS NOT NULL AND (
    ((ex <= 0 OR value / ex > 3.5) AND v > 6) OR (ex > 0 AND value / ex < 1 / 3.5 AND v > 5 AND value > 100)), false) AS flag
FROM e"""


def flag_night_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar output above 50 MW while the province's forecast radiation is below 1 W/m²."""
    s = label_series(spark, data_dir, None, ["solar"])
    j = s.join(province_weather(spark, data_dir, "shortwave_radiation_instant", "rad"), ["area", "date_time"], "left")
    return j.select(*MARKET_KEY, q.night_output(F.col("value"), F.col("rad")).alias("flag"))


FLAG_NIGHT_OUTPUT_SQL = with_clause(MARKET_PARSED, WEATHER_LATEST, """
pr AS (SELECT province AS area, date_time, avg(shortwave_radiation_instant) AS rad FROM lw GROUP BY ALL)""") + """
SELECT ml.market, ml.measure, ml.area, ml.date_time, coalesce(pr.rad < 1 AND ml.value > 50, false) AS flag
FROM ml LEFT JOIN pr USING (area, date_time) WHERE ml.measure = 'solar' AND ml.value IS NOT NULL"""


FLAGS = ["flag_negative", "flag_jumps", "flag_frozen", "flag_curve"]


def any_flag() -> F.Column:
    return F.col(FLAGS[0]) | F.col(FLAGS[1]) | F.col(FLAGS[2]) | F.col(FLAGS[3])


def flag_series(series: DataFrame, stations: DataFrame, capacity: DataFrame, measure: str, floor: float = 50.0) -> DataFrame:
    """Training-filtered series of ``measure`` with every rule's flag as a column.

    ``series`` holds parsed labels, ``stations`` one row per station and valid hour.
    """
    s = series.where(F.col("value") >= floor)
    keys = q.SERIES_KEY
    s = s.select(*MARKET_KEY, "value",
                 q.negative(F.col("value")).alias("flag_negative"),
                 q.jumps(s, keys, "date_time", "value").alias("flag_jumps"),
                 q.frozen(s, keys, "date_time", "value").alias("flag_frozen"))
    if measure not in RULE_WEATHER:
        raise ValueError(f"unknown measure {measure!r}")
    weather, alias = RULE_WEATHER[measure]
    j = s.join(_province_mean(stations, weather, alias), ["area", "date_time"], "left")
    if measure == "wind":
        return _curve_flags(j, capacity)
    return j.withColumn("flag_curve", q.night_output(F.col("value"), F.col("rad")))


def _all_flags(spark, data_dir, measure: str) -> DataFrame:
    """Flags of the day-ahead series of ``measure``."""
    return flag_series(label_series(spark, data_dir, ["day_ahead"], [measure]),
                       latest_weather(spark, data_dir, ["province", RULE_WEATHER[measure][0]]),
                       tables.capacity(spark, data_dir), measure)


def clean_labels(spark: SparkSession, data_dir: str, measure: str = "wind") -> DataFrame:
    """Training labels (≥ 50 MW) with every row flagged by any rule for the target removed."""
    f = _all_flags(spark, data_dir, measure)
    return f.where(~any_flag()).select("area", "date_time", "value")


def anomaly_summary(spark: SparkSession, data_dir: str, measure: str = "wind") -> DataFrame:
    """Per area: rows after the training filter, rows flagged by each rule, their sum and union."""
    f = _all_flags(spark, data_dir, measure)
    counts = [F.count_if(F.col(n)).alias("n_" + n.split("_", 1)[1]) for n in FLAGS]
    out = f.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"), *counts, F.count_if(any_flag()).alias("n_flagged"))
    return out.select("area", "n_rows", "n_negative", "n_jumps", "n_frozen", "n_curve",
                      (F.col("n_negative") + F.col("n_jumps") + F.col("n_frozen") + F.col("n_curve")).alias("n_sum"),
                      "n_flagged")


def _flags_sql() -> str:
    s = with_clause(MARKET_PARSED, WEATHER_LATEST, """
pv AS (SELECT province AS area, date_time, avg(windspeed_100m) AS v FROM lw GROUP BY ALL),
s0 AS (SELECT area, date_time, value FROM ml WHERE market = 'day_ahead' AND measure = 'wind' AND value >= 50),
s AS (SELECT s0.*, pv.v,
  value < 0 AS f_neg,
  coalesce(abs(value - lag(value) OVER w) > 3000, false) AS f_jump,
  value > 100 AND min(value) OVER w12 = max(value) OVER w12 AS f_frozen
  FROM s0 LEFT JOIN pv USING (area, date_time)
  WINDOW w AS (PARTITION BY area ORDER BY date_time),
         w12 AS (PARTITION BY area ORDER BY date_time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
u AS (SELECT area, count(*) AS n, median(value / pow(v, 3)) AS k FROM s WHERE v BETWEEN 3 AND 25 AND value > 0 GROUP BY area),
cap AS (SELECT area, mw AS cap FROM capacity_month WHERE kind = 'wind' AND mw > 0
        QUALIFY row_number() OVER (PARTITION BY area ORDER BY year DESC, month DESC) = 1),
e AS (SELECT s.*, CASE WHEN u.n >= 100 THEN u.k END AS k FROM s LEFT JOIN u USING (area)),
f AS (SELECT e.*, CASE WHEN cap.cap IS NOT NULL AND cap.cap < k * pow(v, 3) THEN cap.cap ELSE k * pow(v, 3) END AS ex
      FROM e LEFT JOIN cap USING (area)),
g AS (SELECT *, coalesce(v IS NOT NULL AND k IS NOT NULL AND (((ex <= 0 OR value / ex > 3.5) AND v > 6)
        OR (ex > 0 AND value / ex < 1 / 3.5 AND v > 5 AND value > 100)), false) AS f_curve FROM f)""")
    return s


CLEAN_LABELS_SQL = _flags_sql() + "SELECT area, date_time, value FROM g WHERE NOT (f_neg OR f_jump OR f_frozen OR f_curve)"

ANOMALY_SUMMARY_SQL = _flags_sql() + """
SELECT area, count(*) AS n_rows, count(*) FILTER (WHERE f_neg) AS n_negative, count(*) FILTER (WHERE f_jump) AS n_jumps,
  count(*) FILTER (WHERE f_frozen) AS n_frozen, count(*) FILTER (WHERE f_curve) AS n_curve,
  count(*) FILTER (WHERE f_neg) + count(*) FILTER (WHERE f_jump) + count(*) FILTER (WHERE f_frozen)
    + count(*) FILTER (WHERE f_curve) AS n_sum,
  count(*) FILTER (WHERE f_neg OR f_jump OR f_frozen OR f_curve) AS n_flagged
FROM g GROUP BY area"""

SERIES_SQL = with_clause(MARKET_PARSED, """
s AS (SELECT * FROM ml WHERE measure IN ('wind', 'solar') AND value IS NOT NULL)""")

FLAG_NEGATIVE_SQL = SERIES_SQL + "SELECT market, measure, area, date_time, value < 0 AS flag FROM s"

FLAG_JUMPS_SQL = SERIES_SQL + """
SELECT market, measure, area, date_time, coalesce(abs(value - lag(value) OVER (
  PARTITION BY market, measure, area ORDER BY date_time)) > 3000, false) AS flag FROM s"""

FLAG_FROZEN_SQL = SERIES_SQL + """
SELECT market, measure, area, date_time, value > 100 AND min(value) OVER w = max(value) OVER w AS flag FROM s
WINDOW w AS (PARTITION BY market, measure, area ORDER BY date_time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""
