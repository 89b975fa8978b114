"""Shared fragments of the reference SQL that tests run in DuckDB over the raw tables.

Each query module composes its reference SQL from these pieces, so the same definition of
"latest issue" or "parsed market value" is stated once. They are plain SQL text.
"""

from __future__ import annotations

from gustline.sources.tables import WEATHER_KEYS, WEATHER_MEASURES

NAN_FREE = ", ".join(
    [*WEATHER_KEYS, *[f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in WEATHER_MEASURES]])

# Weather with NaN as NULL.
WEATHER_CLEAN = f"wc AS (SELECT {NAN_FREE} FROM weather_forecast)"

# Newest issue, then newest revision, per station and valid hour.
WEATHER_LATEST = WEATHER_CLEAN + """,
lw AS (SELECT * FROM wc QUALIFY row_number() OVER (
    PARTITION BY station_code, date_time ORDER BY version DESC, update_time DESC) = 1)"""

# Market documents with typed label time and parsed value; then the newest per key.
MARKET_PARSED = r"""md AS (
  SELECT doc_id, market, measure, area, update_time, info_time,
    CASE WHEN regexp_full_match(info_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(info_time, '[0-9]{2}:[0-9]{2}')
          AND ((CAST(substr(info_time, 1, 2) AS INT) <= 23 AND CAST(substr(info_time, 4, 2) AS INT) <= 59)
               OR info_time = '24:00')
         THEN try_cast(info_date AS DATE) + to_minutes(CAST(substr(info_time, 1, 2) AS INT) * 60
                                                      + CAST(substr(info_time, 4, 2) AS INT)) END AS date_time,
    CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(round(CAST(trim(value) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS value
  FROM market_value),
ml AS (SELECT * FROM md WHERE date_time IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY market, measure, area, date_time ORDER BY update_time DESC, doc_id DESC) = 1)"""

# Published forecasts, newest per key.
FORECAST_LATEST = """pl AS (SELECT * FROM power_forecast QUALIFY row_number() OVER (
    PARTITION BY area, target, market, date_time, version ORDER BY update_time DESC, forecast_id DESC) = 1)"""

# Forecast and actual pairs at lead 1: the actual is the day-ahead label ending 15 minutes later.
PAIRS = FORECAST_LATEST + ",\n" + MARKET_PARSED + """,
pairs AS (
  SELECT p.area, p.target, p.date_time, p.value AS f, m.value AS a
  FROM pl p JOIN ml m ON m.market = 'day_ahead' AND m.measure = p.target AND m.area = p.area
   AND m.date_time = p.date_time + INTERVAL 15 MINUTE
  WHERE p.version = CAST(p.date_time AS DATE) - 1 AND p.value IS NOT NULL AND m.value IS NOT NULL)"""


def with_clause(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"
