"""Explicit schemas and readers for the raw input tables.

Every reader takes the folder that holds the tables (``<name>.parquet`` each) and applies an
explicit schema, so a file with drifted types fails at scan time instead of producing silently
different results. Weather measures have NaN turned into NULL on read, so later aggregates and
windows only ever deal with SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.values import nan_to_null

S, TS, D, DB, I, L, B = (T.StringType(), T.TimestampNTZType(), T.DateType(), T.DoubleType(),
                         T.IntegerType(), T.LongType(), T.BooleanType())

WEATHER_KEYS = ["station_code", "province", "city", "district", "coordinates",
                "date_time", "version", "update_time", "version_diff"]
WEATHER_MEASURES = [
    "temperature_2m", "dewpoint_2m", "apparent_temperature", "pressure_surface", "humidity",
    "cloudcover", "cloudcover_low", "cloudcover_medium", "cloudcover_high",
    "windspeed_10m", "windspeed_100m", "windspeed_200m",
    "winddir_10m", "winddir_100m", "winddir_200m",
    "precipitation_instant", "shortwave_radiation_instant", "snow_fall_instant",
    "total_precipitation", "shortwave_radiation", "snow_fall",
]
WEATHER_COLUMNS = WEATHER_KEYS + WEATHER_MEASURES

# The thirteen measures the city roll-up and the model use.
MODEL_MEASURES = [
    "temperature_2m", "apparent_temperature", "humidity", "pressure_surface",
    "precipitation_instant", "cloudcover", "windspeed_10m", "windspeed_100m", "windspeed_200m",
    "winddir_10m", "winddir_100m", "winddir_200m", "shortwave_radiation_instant",
]

SCHEMAS: dict[str, T.StructType] = {
    "weather_forecast": T.StructType(
        [T.StructField(c, S) for c in WEATHER_KEYS[:5]]
        + [T.StructField("date_time", TS), T.StructField("version", TS),
           T.StructField("update_time", TS), T.StructField("version_diff", I)]
        + [T.StructField(c, DB) for c in WEATHER_MEASURES]),
    "market_value": T.StructType([
        T.StructField("doc_id", S), T.StructField("market", S), T.StructField("measure", S),
        T.StructField("area", S), T.StructField("info_date", S), T.StructField("info_time", S),
        T.StructField("value", S), T.StructField("update_time", TS)]),
    "capacity_month": T.StructType([
        T.StructField("kind", S), T.StructField("area", S), T.StructField("year", I),
        T.StructField("month", I), T.StructField("mw", DB)]),
    "city_info": T.StructType([
        T.StructField("city", S), T.StructField("province", S), T.StructField("region", S),
        T.StructField("lat", DB), T.StructField("lon", DB),
        T.StructField("wind_weight_mw", DB), T.StructField("solar_weight_mw", DB)]),
    "holiday_calendar": T.StructType([
        T.StructField("info_date", D), T.StructField("holiday_name", S),
        T.StructField("is_off_day", B)]),
    "power_forecast": T.StructType([
        T.StructField("forecast_id", L), T.StructField("area", S), T.StructField("target", S),
        T.StructField("market", S), T.StructField("date_time", TS), T.StructField("version", D),
        T.StructField("data_version", TS), T.StructField("update_time", TS),
        T.StructField("value", DB), T.StructField("task", S), T.StructField("comment", S)]),
    "forecast_change": T.StructType([
        T.StructField("seq", L), T.StructField("op", S), T.StructField("area", S),
        T.StructField("target", S), T.StructField("market", S), T.StructField("date_time", TS),
        T.StructField("version", D), T.StructField("set_fields", T.ArrayType(S)),
        T.StructField("value", DB), T.StructField("comment", S), T.StructField("changed_at", TS)]),
}

# Long-range forecasts and the feeds of neighbouring provinces are laid out like the tables they extend.
SCHEMAS["weather_outlook"] = SCHEMAS["weather_neighbour"] = SCHEMAS["weather_forecast"]
SCHEMAS["market_neighbour"] = SCHEMAS["market_value"]
SCHEMAS["capacity_neighbour"] = SCHEMAS["capacity_month"]

FORECAST_COLUMNS = [f.name for f in SCHEMAS["power_forecast"].fields]
FORECAST_KEY = ["area", "target", "market", "date_time", "version"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station weather forecasts with NaN measures turned into NULL."""
    raw = read_table(spark, data_dir, "weather_forecast")
    return clean_weather(raw)


def clean_weather(raw: DataFrame) -> DataFrame:
    return raw.select(*WEATHER_KEYS, *[nan_to_null(c).alias(c) for c in WEATHER_MEASURES])


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_value")


def capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capacity_month")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_info")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_forecast")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_change")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; jobs land their tables under it."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder "
                               "(or pass an explicit output path)")
        d = f"{warehouse.rstrip('/')}/gustline_work"
    return d.rstrip("/")


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Default output folder of a job: ``<work dir>/<name>/<hash of the input folder>``.

    Keying by input keeps runs over different inputs from mixing their landed tables,
    checkpoints and snapshots, while reruns over the same input reuse (and replace) them.
    """
    import hashlib

    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{digest}"


def write_days(df: DataFrame, path: str, day: str = "day", replace: bool = False) -> None:
    """Write a table partitioned by ``day``, with few files per day and large days split over tasks.

    With ``replace`` the days of ``df`` replace the same days of the table at ``path``.
    """
    w = df.hint("rebalance", F.col(day)).write.partitionBy(day)
    if replace:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def run_dir(base: str) -> str:
    """A fresh folder under ``base`` for one run's outputs, so no run writes over another's."""
    import uuid

    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"

