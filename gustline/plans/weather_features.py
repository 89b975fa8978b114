"""Feature jobs over hourly city weather: leads, calendar, lags, ramps, pivots and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.sun import sun_times as sun_columns
from gustline.functions.timefn import (calendar_terms, day_range_filter, lead_days as lead_days_col,
                                       lead_days_capped, lead_half_days)
from gustline.operators import series, versions
from gustline.operators.aggregate import city_mean
from gustline.plans.common import city_hourly, data_first_day, data_last_day, labels
from gustline.plans.sqlparts import MARKET_PARSED, WEATHER_CLEAN, WEATHER_LATEST, with_clause
from gustline.sources import tables

WIND_LAGS = [4, 12, 24, 36, 48, 72, 96]


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def trim_warmup(spark: SparkSession, data_dir: str, run_date=None, first_offset: int = -12,
                last_offset: int = -1, warmup_days: int = 4) -> DataFrame:
    """A 24-row wind lag computed over a range read with warm-up days, trimmed to the request.

    The read covers ``run_date + first_offset − warmup_days`` to ``run_date + last_offset`` so
    the first requested hours have history; only the requested days are returned. Without a
    ``run_date`` the day after the last forecast valid date is used.
    """
    run = _as_date(run_date) if run_date is not None else data_last_day(spark, data_dir) + dt.timedelta(days=1)
    first = run + dt.timedelta(days=first_offset)
    last = run + dt.timedelta(days=last_offset)
    read_from = first - dt.timedelta(days=warmup_days)
    city = city_hourly(spark, data_dir, ["windspeed_100m"], ("city", "date_time"), read_from, last)
    lagged = series.add_lags(city, ["city"], "date_time", "windspeed_100m", [24])
    return lagged.where(day_range_filter("date_time", first, last)) \
        .select("city", "date_time", "windspeed_100m", "lag_24")


TRIM_WARMUP_SQL = with_clause(
    "run AS (SELECT CAST(max(date_time) AS DATE) + 1 AS r FROM weather_forecast)", WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(windspeed_100m) / count(*) AS windspeed_100m FROM lw, run
      WHERE date_time >= r - 16 AND date_time < r GROUP BY city, date_time),
l AS (SELECT *, lag(windspeed_100m, 24) OVER (PARTITION BY city ORDER BY date_time) AS lag_24 FROM c)""") + """
SELECT city, date_time, windspeed_100m, lag_24 FROM l, run WHERE date_time >= r - 12 AND date_time < r"""


def lead_days(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """Lead of each distinct (issue, valid time) in days, capped days and half days.

    ``today`` defaults to the date of the newest issue in the table.
    """
    w = tables.read_table(spark, data_dir, "weather_forecast").select("version", "date_time").distinct()
    t = _as_date(today) if today is not None else data_last_day(spark, data_dir, "version")
    return w.select("version", "date_time",
                    lead_days_col("version", "date_time").alias("lead_days"),
                    lead_days_capped("version", "date_time", t.isoformat()).alias("lead_days_capped"),
                    lead_half_days("version", "date_time").alias("lead_half_days"))


LEAD_DAYS_SQL = """
WITH t AS (SELECT CAST(max(version) AS DATE) AS today FROM weather_forecast),
d AS (SELECT DISTINCT version, date_time FROM weather_forecast)
SELECT version, date_time,
  CAST(CAST(date_time AS DATE) - CAST(version AS DATE) AS INT) AS lead_days,
  CAST(least(CAST(date_time AS DATE), today + 1) - CAST(version AS DATE) AS INT) AS lead_days_capped,
  CAST(floor(((epoch(date_time) - epoch(version)) / 3600.0 - 9) / 12) AS INT) AS lead_half_days
FROM d, t"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic hour, month and minute terms, day of month, date and year index per valid time."""
    w = tables.read_table(spark, data_dir, "weather_forecast").select("date_time").distinct()
    terms = calendar_terms("date_time")
    return w.select("date_time", *[c.alias(n) for n, c in terms.items()])


CALENDAR_FEATURES_SQL = """
SELECT date_time,
  sin(2 * pi() * hour(date_time) / 24) AS hour_sin, cos(2 * pi() * hour(date_time) / 24) AS hour_cos,
  sin(2 * pi() * month(date_time) / 12) AS month_sin, cos(2 * pi() * month(date_time) / 12) AS month_cos,
  sin(2 * pi() * minute(date_time) / 60) AS minute_sin, cos(2 * pi() * minute(date_time) / 60) AS minute_cos,
  CAST(day(date_time) AS INT) AS day_of_month, CAST(date_time AS DATE) AS day,
  CAST(least(greatest(year(date_time) - 2018, 0), 12) AS INT) AS year_index
FROM (SELECT DISTINCT date_time FROM weather_forecast)"""


def sun_times(spark: SparkSession, data_dir: str, tz_hours: float = 8.0) -> DataFrame:
    """Local sunrise and sunset of every city on every forecast date.

    The dates come from a semi join of the covered date range with the dates present, so the
    product of cities and dates is generated per city without a cross join.
    """
    w = tables.read_table(spark, data_dir, "weather_forecast")
    days = w.select(F.to_date("date_time").alias("day")).distinct()
    lo, hi = data_first_day(spark, data_dir), data_last_day(spark, data_dir)
    c = tables.cities(spark, data_dir).select(
        "city", "lat", "lon",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    c = c.join(days, "day", "left_semi")
    rise, sets = sun_columns(F.col("day"), F.col("lat"), F.col("lon"), tz_hours)
    return c.select("city", "day", rise.alias("sunrise"), sets.alias("sunset"))


def _profile_values(spark, data_dir) -> DataFrame:
    w = tables.weather(spark, data_dir).select("station_code", "city", "date_time", "version",
                                              "update_time", "windspeed_100m")
    r = versions.newest_revision(w)
    return city_mean(r, ["windspeed_100m"], ("city", "version", "date_time"), with_issue=False)


def issue_profile(spark: SparkSession, data_dir: str, offset_h: int = 16, length_h: int = 24) -> DataFrame:
    """Daily wind profile of each complete issue window [issue + offset, + length) per city.

    An issue and city count only when the window has ``length_h`` distinct hours.
    """
    c = _profile_values(spark, data_dir)
    start = F.timestamp_add("HOUR", F.lit(offset_h), F.col("version"))
    end = F.timestamp_add("HOUR", F.lit(offset_h + length_h), F.col("version"))
    win = c.where((F.col("date_time") >= start) & (F.col("date_time") < end))
    prof = win.groupBy("city", "version", F.hour("date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("windspeed_100m").alias("windspeed_100m"))
    full = F.sum("_n").over(Window.partitionBy("city", "version")) == length_h
    return prof.withColumn("_full", full).where("_full").select(
        "city", "version", "hour", F.timestamp_add("HOUR", F.lit(offset_h), F.col("version")).alias("window_start"),
        "windspeed_100m")


ISSUE_PROFILE_SQL = with_clause(WEATHER_CLEAN, """
r AS (SELECT * FROM wc QUALIFY row_number() OVER (PARTITION BY station_code, date_time, version
      ORDER BY update_time DESC) = 1),
c AS (SELECT city, version, date_time, sum(windspeed_100m) / count(*) AS v FROM r GROUP BY ALL),
win AS (SELECT * FROM c WHERE date_time >= version + INTERVAL 16 HOUR AND date_time < version + INTERVAL 40 HOUR),
ok AS (SELECT city, version FROM win GROUP BY ALL HAVING count(DISTINCT date_time) = 24)""") + """
SELECT city, version, CAST(hour(date_time) AS INT) AS hour, version + INTERVAL 16 HOUR AS window_start,
  avg(v) AS windspeed_100m
FROM win JOIN ok USING (city, version) GROUP BY ALL"""


def period_profile(spark: SparkSession, data_dir: str, d1=None, d2=None) -> DataFrame:
    """Wind per issue and city by hour of day over the dates d1..d2, dated at d1.

    Without dates the whole covered range is used.
    """
    first = _as_date(d1) if d1 is not None else data_first_day(spark, data_dir)
    last = _as_date(d2) if d2 is not None else data_last_day(spark, data_dir)
    c = _profile_values(spark, data_dir).where(day_range_filter("date_time", first, last))
    return (c.groupBy("city", "version", F.hour("date_time").alias("hour"))
            .agg(F.avg("windspeed_100m").alias("windspeed_100m"))
            .select("city", "version", "hour", F.lit(first).alias("profile_date"), "windspeed_100m"))


PERIOD_PROFILE_SQL = with_clause(WEATHER_CLEAN, """
r AS (SELECT * FROM wc QUALIFY row_number() OVER (PARTITION BY station_code, date_time, version
      ORDER BY update_time DESC) = 1),
c AS (SELECT city, version, date_time, sum(windspeed_100m) / count(*) AS v FROM r GROUP BY ALL)""") + """
SELECT city, version, CAST(hour(date_time) AS INT) AS hour,
  (SELECT CAST(min(date_time) AS DATE) FROM weather_forecast) AS profile_date, avg(v) AS windspeed_100m
FROM c GROUP BY ALL"""


def attach_labels_to_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's hourly latest wind with the province's day-ahead wind label at that time."""
    city = city_hourly(spark, data_dir, ["windspeed_100m"], ("province", "city", "date_time"))
    lab = labels(spark, data_dir, ["day_ahead"], ["wind"]).select(
        F.col("area").alias("province"), "date_time", F.col("value").alias("label"))
    return city.join(lab, ["province", "date_time"], "left") \
        .select("province", "city", "date_time", "windspeed_100m", "label")


ATTACH_LABELS_TO_WEATHER_SQL = with_clause(WEATHER_LATEST, MARKET_PARSED, """
c AS (SELECT province, city, date_time, sum(windspeed_100m) / count(*) AS windspeed_100m FROM lw GROUP BY ALL)""") + """
SELECT c.province, c.city, c.date_time, c.windspeed_100m, ml.value AS label
FROM c LEFT JOIN ml ON ml.market = 'day_ahead' AND ml.measure = 'wind' AND ml.area = c.province
  AND ml.date_time = c.date_time"""


def combine_wind_solar_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """City wind joined to its province's mean radiation per valid hour and lead."""
    w = tables.weather(spark, data_dir).select(
        "station_code", "province", "city", "date_time", "version", "update_time", "version_diff",
        "windspeed_100m", "shortwave_radiation_instant")
    r = versions.newest_by_lead(w)
    wind = city_mean(r, ["windspeed_100m"], ("province", "city", "date_time", "version_diff"), with_issue=False)
    solar = r.groupBy("province", "date_time", "version_diff").agg(
        F.avg("shortwave_radiation_instant").alias("radiation"))
    j = wind.alias("w").join(
        solar.alias("s"),
        (F.col("w.province") == F.col("s.province")) & (F.col("w.date_time") == F.col("s.date_time"))
        & F.col("w.version_diff").eqNullSafe(F.col("s.version_diff")))
    return j.select("w.city", "w.province", "w.date_time", "w.version_diff", "w.windspeed_100m", "s.radiation")


COMBINE_WIND_SOLAR_SCOPES_SQL = with_clause(WEATHER_CLEAN, """
r AS (SELECT * FROM wc QUALIFY row_number() OVER (PARTITION BY station_code, date_time, version_diff
      ORDER BY update_time DESC, version DESC) = 1),
wnd AS (SELECT province, city, date_time, version_diff, sum(windspeed_100m) / count(*) AS ws FROM r GROUP BY ALL),
sol AS (SELECT province, date_time, version_diff, avg(shortwave_radiation_instant) AS rad FROM r GROUP BY ALL)""") + """
SELECT w.city, w.province, w.date_time, w.version_diff, w.ws AS windspeed_100m, s.rad AS radiation
FROM wnd w JOIN sol s ON s.province = w.province AND s.date_time = w.date_time
  AND s.version_diff IS NOT DISTINCT FROM w.version_diff"""


def _default_cities(spark, data_dir, n: int | None = None) -> list[str]:
    """City names present in the forecasts, sorted; a small distinct list."""
    rows = tables.read_table(spark, data_dir, "weather_forecast").select("city").distinct() \
        .orderBy("city").collect()
    names = [r["city"] for r in rows if r["city"] is not None]
    return names[:n] if n else names


def pivot_city_measures(spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None) -> DataFrame:
    """One row per valid time with the wind of three listed cities side by side.

    A time is kept only when all three cities have a row there (values may be NULL). It is one
    conditional aggregate, so a single shuffle replaces a chain of per-city joins. Without a
    list, the first three city names in sort order are used.
    """
    names = list(cities) if cities is not None else _default_cities(spark, data_dir, 3)
    if len(names) != 3:
        raise ValueError("pivot_city_measures needs exactly three cities")
    city = city_hourly(spark, data_dir, ["windspeed_100m"]).where(F.col("city").isin(names))
    aggs, present = [], []
    for i, n in enumerate(names, start=1):
        aggs.append(F.max(F.when(F.col("city") == n, F.col("windspeed_100m"))).alias(f"windspeed_100m_{i}"))
        aggs.append(F.count_if(F.col("city") == n).alias(f"_n{i}"))
        present.append(F.col(f"_n{i}") > 0)
    out = city.groupBy("date_time").agg(*aggs)
    cond = present[0] & present[1] & present[2]
    return out.where(cond).select("date_time", *[f"windspeed_100m_{i}" for i in (1, 2, 3)])


PIVOT_CITY_MEASURES_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(windspeed_100m) / count(*) AS v FROM lw GROUP BY ALL),
k AS (SELECT city, row_number() OVER (ORDER BY city) AS k FROM (SELECT DISTINCT city FROM weather_forecast))""") + """
SELECT date_time, max(v) FILTER (WHERE k = 1) AS windspeed_100m_1, max(v) FILTER (WHERE k = 2) AS windspeed_100m_2,
  max(v) FILTER (WHERE k = 3) AS windspeed_100m_3
FROM c JOIN k USING (city) WHERE k <= 3 GROUP BY date_time
HAVING count(*) FILTER (WHERE k = 1) > 0 AND count(*) FILTER (WHERE k = 2) > 0 AND count(*) FILTER (WHERE k = 3) > 0"""

WIND_WEIGHTED = ["windspeed_10m", "windspeed_100m", "windspeed_200m", "pressure_surface"]
SOLAR_WEIGHTED = ["temperature_2m", "apparent_temperature", "cloudcover", "humidity", "shortwave_radiation_instant"]


def weight_by_city_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly city weather times the city's wind or solar capacity weight (not normalised)."""
    city = city_hourly(spark, data_dir, WIND_WEIGHTED + SOLAR_WEIGHTED)
    w = tables.cities(spark, data_dir).select("city", "wind_weight_mw", "solar_weight_mw")
    j = city.join(w, "city", "left")
    ww, sw = F.coalesce("wind_weight_mw", F.lit(0.0)), F.coalesce("solar_weight_mw", F.lit(0.0))
    return j.select("city", "date_time", *[(F.col(m) * ww).alias(f"{m}_w") for m in WIND_WEIGHTED],
                    *[(F.col(m) * sw).alias(f"{m}_w") for m in SOLAR_WEIGHTED])


WEIGHT_BY_CITY_CAPACITY_SQL = with_clause(WEATHER_LATEST, f"""
c AS (SELECT city, date_time, {", ".join(f"sum({m}) / count(*) AS {m}" for m in WIND_WEIGHTED + SOLAR_WEIGHTED)}
      FROM lw GROUP BY ALL)""") + f"""
SELECT c.city, c.date_time,
  {", ".join(f"{m} * coalesce(wind_weight_mw, 0) AS {m}_w" for m in WIND_WEIGHTED)},
  {", ".join(f"{m} * coalesce(solar_weight_mw, 0) AS {m}_w" for m in SOLAR_WEIGHTED)}
FROM c LEFT JOIN city_info USING (city)"""


def pair_differences(spark: SparkSession, data_dir: str,
                     pairs: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """100 m wind of city_a minus city_b per valid hour for each named pair.

    Without pairs, each city is paired with the next city name in sort order, named "a-b".
    """
    if pairs is None:
        names = _default_cities(spark, data_dir)
        pairs = [(f"{a}-{b}", a, b) for a, b in zip(names, names[1:])]
    p = spark.createDataFrame(list(pairs), "pair_name string, city_a string, city_b string")
    city = city_hourly(spark, data_dir, ["windspeed_100m"])
    a = city.select(F.col("city").alias("city_a"), "date_time", F.col("windspeed_100m").alias("va"))
    b = city.select(F.col("city").alias("city_b"), "date_time", F.col("windspeed_100m").alias("vb"))
    return (p.join(a, "city_a").join(b, ["city_b", "date_time"])
            .select("pair_name", "date_time", (F.col("va") - F.col("vb")).alias("diff")))


PAIR_DIFFERENCES_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(windspeed_100m) / count(*) AS v FROM lw GROUP BY ALL),
n AS (SELECT city AS a, lead(city) OVER (ORDER BY city) AS b FROM (SELECT DISTINCT city FROM weather_forecast))""") + """
SELECT n.a || '-' || n.b AS pair_name, ca.date_time, ca.v - cb.v AS diff
FROM n JOIN c ca ON ca.city = n.a JOIN c cb ON cb.city = n.b AND cb.date_time = ca.date_time"""


def solar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud × radiation and max(temperature − 25, 0) of hourly city weather."""
    c = city_hourly(spark, data_dir, ["cloudcover", "shortwave_radiation_instant", "temperature_2m"])
    t = F.col("temperature_2m") - 25
    return c.select("city", "date_time",
                    (F.col("cloudcover") * F.col("shortwave_radiation_instant")).alias("cloud_x_radiation"),
                    F.when(t.isNull(), None).when(t > 0, t).otherwise(F.lit(0.0)).alias("heat_excess"))


SOLAR_TERMS_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(cloudcover) / count(*) AS cc, sum(shortwave_radiation_instant) / count(*) AS rad,
      sum(temperature_2m) / count(*) AS t FROM lw GROUP BY ALL)""") + """
SELECT city, date_time, cc * rad AS cloud_x_radiation, CASE WHEN t IS NULL THEN NULL ELSE greatest(t - 25, 0) END AS heat_excess
FROM c"""


def wind_lags(spark: SparkSession, data_dir: str, mode: str = "train") -> DataFrame:
    """City wind with lags of 4 to 96 rows; training drops incomplete rows, prediction fills them."""
    c = city_hourly(spark, data_dir, ["windspeed_100m"])
    lagged = series.add_lags(c, ["city"], "date_time", "windspeed_100m", WIND_LAGS)
    cols = [f"lag_{k}" for k in WIND_LAGS]
    if mode == "train":
        out = lagged.dropna(subset=cols)
    elif mode == "predict":
        out = series.fill_edges(lagged, ["city"], "date_time", cols, 0.0)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out.select("city", "date_time", "windspeed_100m", *cols)


WIND_LAGS_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(windspeed_100m) / count(*) AS windspeed_100m FROM lw GROUP BY ALL),
l AS (SELECT *, """ + ", ".join(
    f"lag(windspeed_100m, {k}) OVER (PARTITION BY city ORDER BY date_time) AS lag_{k}" for k in WIND_LAGS)
    + " FROM c)") + "SELECT * FROM l WHERE " + " AND ".join(f"lag_{k} IS NOT NULL" for k in WIND_LAGS)


def radiation_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """City radiation with lags and ramps over 4 and 12 rows."""
    c = city_hourly(spark, data_dir, ["shortwave_radiation_instant"]) \
        .withColumnRenamed("shortwave_radiation_instant", "radiation")
    lagged = series.add_lags(c, ["city"], "date_time", "radiation", [4, 12])
    return lagged.select("city", "date_time", "radiation", "lag_4", "lag_12",
                         (F.col("radiation") - F.col("lag_4")).alias("ramp_4"),
                         (F.col("radiation") - F.col("lag_12")).alias("ramp_12"))


RADIATION_RAMPS_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT city, date_time, sum(shortwave_radiation_instant) / count(*) AS radiation FROM lw GROUP BY ALL),
l AS (SELECT *, lag(radiation, 4) OVER w AS lag_4, lag(radiation, 12) OVER w AS lag_12 FROM c
      WINDOW w AS (PARTITION BY city ORDER BY date_time))""") + """
SELECT city, date_time, radiation, lag_4, lag_12, radiation - lag_4 AS ramp_4, radiation - lag_12 AS ramp_12 FROM l"""


def _fill(col: str) -> str:
    w = "PARTITION BY city ORDER BY date_time"
    return (f"coalesce({col}, last_value({col} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({col} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {col}")


# Prediction mode of the wind lags: incomplete lags filled forward, then backward, then with 0.
WIND_LAGS_PREDICT_SQL = WIND_LAGS_SQL.split("SELECT * FROM l WHERE")[0] + \
    "SELECT city, date_time, windspeed_100m, " + ", ".join(_fill(f"lag_{k}") for k in WIND_LAGS) + " FROM l"
