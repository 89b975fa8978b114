"""Spatial roll-ups of station forecasts and time-of-day profiles.

All of these are plain ``groupBy`` aggregates, so Spark computes partial sums map-side and
shuffles one small buffer per group and task, whatever the number of stations behind a city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.sources.tables import MODEL_MEASURES

PROVINCE_MEASURES = [
    "temperature_2m", "apparent_temperature", "humidity", "pressure_surface", "cloudcover",
    "windspeed_10m", "windspeed_100m", "windspeed_200m", "shortwave_radiation_instant",
]


def city_mean(stations: DataFrame, measures: Sequence[str] = MODEL_MEASURES,
              keys: Sequence[str] = ("province", "city", "date_time"),
              with_issue: bool = True) -> DataFrame:
    """Station values to city values as sum / number of stations.

    A NULL station value therefore counts as zero, and a city whose stations are all NULL is
    NULL. ``version`` is the newest counted issue and ``version_diff`` the smallest lead.
    """
    n = F.count(F.lit(1))
    aggs = [(F.sum(m) / n).alias(m) for m in measures]
    if with_issue:
        aggs = [F.max("version").alias("version"), F.min("version_diff").alias("version_diff")] + aggs
    return stations.groupBy(*keys).agg(*aggs)


def province_mean(stations: DataFrame, measures: Sequence[str] = PROVINCE_MEASURES,
                  keys: Sequence[str] = ("province", "date_time")) -> DataFrame:
    """Mean over all stations of a province per valid hour, NULLs skipped."""
    return stations.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])


def region_mean(city_values: DataFrame, city_info: DataFrame, measures: Sequence[str],
                time: str = "date_time") -> DataFrame:
    """Mean of city values over each region of a province and over all its cities.

    Each city belongs to its ``region`` from ``city_info`` and to region ``all``; a city that
    ``city_info`` does not list belongs only to ``all``. NULL city values are skipped.
    """
    regions = city_info.select("city", F.col("region").alias("_region"))
    tagged = (city_values.join(regions, "city", "left")
              .withColumn("region", F.explode(F.array_compact(F.array(F.col("_region"), F.lit("all")))))
              .drop("_region"))
    return tagged.groupBy("province", "region", time).agg(*[F.avg(m).alias(m) for m in measures])


def hour_profile(values: DataFrame, keys: Sequence[str], measures: Sequence[str],
                 time: str = "date_time") -> DataFrame:
    """Mean by hour of day within each key."""
    return (values.withColumn("hour", F.hour(time))
            .groupBy(*keys, "hour").agg(*[F.avg(m).alias(m) for m in measures]))
