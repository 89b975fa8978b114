"""Choosing one row per key among forecast issues and revisions.

All selections are ``row_number() == 1`` over a window partitioned by the key. Spark plans
that as a partial ``WindowGroupLimit`` before the shuffle and a final one after it, so hot keys
(a reference station re-sent by many feeds) are thinned out map-side before any exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.timefn import day_range_filter, market_time
from gustline.functions.values import parse_number


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (column names sort descending)."""
    ordering = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_issue(weather: DataFrame) -> DataFrame:
    """Per (station, valid hour): the newest issue, then its newest revision."""
    return newest(weather, ["station_code", "date_time"], ["version", "update_time"])


def fixed_lead(weather: DataFrame, lead: int) -> DataFrame:
    """Training view: only lead ``lead``; newest revision, then newest issue, per station and hour."""
    return newest(weather.where(F.col("version_diff") == lead),
                  ["station_code", "date_time"], ["update_time", "version"])


def each_lead(weather: DataFrame, max_lead: int) -> DataFrame:
    """Prediction view: one row per lead 0..max_lead for each station and hour."""
    return newest(weather.where(F.col("version_diff").between(0, max_lead)),
                  ["station_code", "date_time", "version_diff"], ["update_time", "version"])


def each_issue(weather: DataFrame, task: str, start_date=None, end_date=None) -> DataFrame:
    """Long-horizon view: every 08:00 issue in the issue-date range, newest revision each.

    Ten-day tasks keep leads 5 to 20 only.
    """
    v = F.col("version")
    cond = day_range_filter(v, start_date, end_date) & (F.date_format(v, "HH:mm:ss") == "08:00:00")
    if task == "ten_days":
        cond = cond & F.col("version_diff").between(5, 20)
    elif task != "month":
        raise ValueError(f"unknown task {task!r}")
    return newest(weather.where(cond), ["station_code", "date_time", "version"], ["update_time"])


def newest_revision(weather: DataFrame) -> DataFrame:
    """Per (station, valid hour, issue): the newest revision."""
    return newest(weather, ["station_code", "date_time", "version"], ["update_time"])


def newest_by_lead(weather: DataFrame) -> DataFrame:
    """Per (station, valid hour, lead): the newest revision, then the newest issue."""
    return newest(weather, ["station_code", "date_time", "version_diff"], ["update_time", "version"])


MARKET_KEY = ["market", "measure", "area", "date_time"]


def market_documents(market: DataFrame, digits: int = 2, strict: bool = False) -> DataFrame:
    """Market documents with a typed ``date_time`` (label end) and parsed ``value``.

    Documents whose labels do not parse are dropped. ``strict`` keeps only quarter-hour
    labels from 00:15 to 24:00.
    """
    return (market
            .select("doc_id", "market", "measure", "area",
                    market_time("info_date", "info_time", quarter_hours_only=strict).alias("date_time"),
                    parse_number("value", digits).alias("value"), "update_time")
            .where(F.col("date_time").isNotNull()))


def latest_market(docs: DataFrame) -> DataFrame:
    """Per (market, measure, area, date_time): the newest document, ties to the greatest doc_id."""
    return newest(docs, MARKET_KEY, ["update_time", "doc_id"])


def market_series(market: DataFrame, markets: Sequence[str] | None = None,
                  measures: Sequence[str] | None = None, drop_null: bool = False) -> DataFrame:
    """Latest parsed value per series and quarter-hour, optionally narrowed and without NULLs."""
    m = market
    if markets is not None:
        m = m.where(F.col("market").isin(list(markets)))
    if measures is not None:
        m = m.where(F.col("measure").isin(list(measures)))
    out = latest_market(market_documents(m)).select(*MARKET_KEY, "value", "update_time", "doc_id")
    if drop_null:
        out = out.where(F.col("value").isNotNull())
    return out


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Published forecasts reduced to one row per key: newest update, ties to greatest id."""
    return newest(forecasts, ["area", "target", "market", "date_time", "version"],
                  ["update_time", "forecast_id"])


def latest_by_scope(weighted: DataFrame, scope_keys: Sequence[str] = ("scope_name",), mode: str = "latest",
                    level: str | None = None, level_col: str = "meteo_scope") -> DataFrame:
    """Issue selection on tables keyed by a scope instead of a station (pre-weighted forecasts).

    ``mode="latest"``: newest issue, then newest revision, per (scope, valid time);
    ``mode="each_issue"``: newest revision per (scope, valid time, issue). ``level`` keeps one
    scope level (for example city or province) before ranking.
    """
    df = weighted if level is None else weighted.where(F.col(level_col) == level)
    keys = [*scope_keys, "date_time"]
    if mode == "latest":
        return newest(df, keys, ["version", "update_time"])
    if mode == "each_issue":
        return newest(df, [*keys, "version"], ["update_time"])
    raise ValueError(f"unknown mode {mode!r}")
