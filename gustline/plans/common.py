"""Building blocks shared by the query jobs: latest weather, city values, parsed labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.timefn import day_range_filter
from gustline.operators.aggregate import city_mean
from gustline.operators.versions import latest_issue, market_series
from gustline.sources import tables


def latest_weather(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
                   start_date=None, end_date=None, province: str | None = None) -> DataFrame:
    """Latest-issue station rows, optionally limited to whole days of valid time and a province.

    The filters and the column list are applied before the ranking window, so the scan reads
    only what is needed and the filters reach Parquet; a filter placed after the window could
    not be pushed below it, since the window is partitioned by station and hour.
    """
    w = tables.weather(spark, data_dir)
    if start_date is not None or end_date is not None:
        w = w.where(day_range_filter("date_time", start_date, end_date))
    if province is not None:
        w = w.where(F.col("province") == province)
    if columns is not None:
        keep = list(dict.fromkeys(["station_code", "date_time", "version", "update_time", *columns]))
        w = w.select(*keep)
    return latest_issue(w)


def city_hourly(spark: SparkSession, data_dir: str, measures: Sequence[str],
                keys: Sequence[str] = ("city", "date_time"), start_date=None, end_date=None,
                with_issue: bool = False, province: str | None = None) -> DataFrame:
    """Hourly city values of ``measures`` from latest-issue stations (NULL stations count 0)."""
    extra = [k for k in keys if k not in ("date_time",)]
    cols = list(dict.fromkeys([*extra, *measures, *(["version_diff"] if with_issue else [])]))
    lw = latest_weather(spark, data_dir, cols, start_date, end_date, province)
    return city_mean(lw, measures, keys, with_issue=with_issue)


def labels(spark: SparkSession, data_dir: str, markets: Sequence[str] | None = None,
           measures: Sequence[str] | None = None, drop_null: bool = False) -> DataFrame:
    """Latest parsed market values: (market, measure, area, date_time, value, update_time, doc_id)."""
    return market_series(tables.market(spark, data_dir), markets, measures, drop_null)


def data_last_day(spark: SparkSession, data_dir: str, column: str = "date_time",
                  table: str = "weather_forecast"):
    """The last date present in a table column: a one-row aggregate used for default run dates."""
    row = tables.read_table(spark, data_dir, table).agg(F.max(F.to_date(column)).alias("d")).first()
    return row["d"]


def data_first_day(spark: SparkSession, data_dir: str, column: str = "date_time",
                   table: str = "weather_forecast"):
    row = tables.read_table(spark, data_dir, table).agg(F.min(F.to_date(column)).alias("d")).first()
    return row["d"]
