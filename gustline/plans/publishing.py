"""Jobs over published power forecasts: upserts, change batches, publishing layouts and files.

Every job first reduces ``power_forecast`` to one row per key (area, target, market,
date_time, version): the newest update, ties to the greatest forecast_id. Jobs that change the
table write the result as a new snapshot folder under the session's shared work folder and
never overwrite the folder they read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.timefn import interval_end_label as label_cols
from gustline.functions.values import round_half_up
from gustline.operators import capacity as cap_ops
from gustline.operators import tables as table_ops
from gustline.operators.versions import latest_forecasts as latest_rows
from gustline.plans.sqlparts import FORECAST_LATEST, with_clause
from gustline.sources import tables
from gustline.sources.tables import FORECAST_COLUMNS, FORECAST_KEY, SCHEMAS


def latest_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(tables.forecasts(spark, data_dir))


def _scalar(df: DataFrame, expr):
    return df.agg(expr.alias("x")).first()["x"]


def _snapshot_dir(spark: SparkSession, out_dir: str | None, name: str, data_dir: str) -> str:
    """A fresh snapshot folder of this run under ``out_dir`` or the job's work folder."""
    return tables.run_dir(out_dir or tables.job_dir(spark, name, data_dir))


def upsert_published_forecast(spark: SparkSession, data_dir: str, cutoff=None,
                              out_dir: str | None = None) -> DataFrame:
    """Insert or update a batch of published forecasts on their key.

    The existing table is the rows written before ``cutoff``; the batch is the rows written at
    or after it (default: midnight of the newest run date). A batch row supplies
    data_version, update_time, value and comment (a NULL overwrites); forecast_id and task
    survive from an existing row. The existing state and the merged state are written as two
    snapshots; applying the same batch to the merged state again gives the same table.
    """
    raw = tables.forecasts(spark, data_dir)
    t = cutoff if cutoff is not None else dt.datetime.combine(_scalar(raw, F.max("version")), dt.time())
    t_col = F.lit(t).cast("timestamp_ntz")
    existing = latest_rows(raw.where(F.col("update_time") < t_col))
    batch = latest_rows(raw.where(F.col("update_time") >= t_col))
    base = _snapshot_dir(spark, out_dir, "published_forecast", data_dir)
    existing.write.parquet(f"{base}/v0")
    v0 = spark.read.schema(SCHEMAS["power_forecast"]).parquet(f"{base}/v0")
    merged = table_ops.upsert(v0, batch, FORECAST_KEY, ["data_version", "update_time", "value", "comment"],
                              FORECAST_COLUMNS)
    merged.write.parquet(f"{base}/v1")
    return spark.read.schema(SCHEMAS["power_forecast"]).parquet(f"{base}/v1").select(*FORECAST_COLUMNS)


UPSERT_PUBLISHED_FORECAST_SQL = """
WITH t AS (SELECT CAST(max(version) AS TIMESTAMP) AS t FROM power_forecast),
e AS (SELECT p.* FROM power_forecast p, t WHERE update_time < t.t QUALIFY row_number() OVER (
      PARTITION BY area, target, market, date_time, version ORDER BY update_time DESC, forecast_id DESC) = 1),
b AS (SELECT p.* FROM power_forecast p, t WHERE update_time >= t.t QUALIFY row_number() OVER (
      PARTITION BY area, target, market, date_time, version ORDER BY update_time DESC, forecast_id DESC) = 1)
SELECT coalesce(e.forecast_id, b.forecast_id) AS forecast_id, coalesce(e.area, b.area) AS area,
  coalesce(e.target, b.target) AS target, coalesce(e.market, b.market) AS market,
  coalesce(e.date_time, b.date_time) AS date_time, coalesce(e.version, b.version) AS version,
  CASE WHEN b.area IS NOT NULL THEN b.data_version ELSE e.data_version END AS data_version,
  CASE WHEN b.area IS NOT NULL THEN b.update_time ELSE e.update_time END AS update_time,
  CASE WHEN b.area IS NOT NULL THEN b.value ELSE e.value END AS value,
  CASE WHEN e.area IS NOT NULL THEN e.task ELSE b.task END AS task,
  CASE WHEN b.area IS NOT NULL THEN b.comment ELSE e.comment END AS comment
FROM e FULL OUTER JOIN b USING (area, target, market, date_time, version)"""


def apply_forecast_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the ordered change batch to the latest published forecasts and snapshot the result."""
    base = latest_published(spark, data_dir).select(*FORECAST_KEY, "value", "comment")
    out = table_ops.apply_changes(base, tables.changes(spark, data_dir), FORECAST_KEY)
    path = f"{_snapshot_dir(spark, out_dir, 'forecast_changes_applied', data_dir)}/snapshot"
    out.write.parquet(path)
    return spark.read.parquet(path).select(*FORECAST_KEY, "value", "comment", "last_seq")


def publish_forecast_wide(spark: SparkSession, data_dir: str, run_time=None, task_name: str = "daily",
                          out_dir: str | None = None) -> DataFrame:
    """Wind, solar and their total side by side per interval with market labels and run stamps.

    ``run_time`` defaults to the newest update time in the table. The rows are appended to the
    publishing table (``<out_dir>/table``) and returned.
    """
    lp = latest_published(spark, data_dir).where(F.col("target").isin("wind", "solar"))
    rt = run_time if run_time is not None else _scalar(tables.forecasts(spark, data_dir), F.max("update_time"))
    g = lp.groupBy("area", "market", "version", "date_time").agg(
        F.max(F.when(F.col("target") == "wind", F.col("value"))).alias("_wind"),
        F.max(F.when(F.col("target") == "solar", F.col("value"))).alias("_solar"),
        F.max("data_version").alias("data_version"))
    info_date, info_time, _ = label_cols("date_time")
    out = g.select("area", "market", "version", info_date.alias("info_date"), info_time.alias("info_time"),
                   "data_version", round_half_up(F.col("_wind"), 4).alias("wind"),
                   round_half_up(F.col("_solar"), 4).alias("solar"),
                   round_half_up(F.col("_wind") + F.col("_solar"), 4).alias("total"),
                   F.lit(rt).cast("timestamp_ntz").alias("update_time"), F.lit(task_name).alias("task"))
    out.write.mode("append").parquet(f"{out_dir or tables.job_dir(spark, 'published_wide', data_dir)}/table")
    return out


PUBLISH_FORECAST_WIDE_SQL = with_clause(FORECAST_LATEST) + """
SELECT area, market, version, strftime(date_time, '%Y-%m-%d') AS info_date,
  CASE WHEN strftime(date_time + INTERVAL 15 MINUTE, '%H:%M') = '00:00' THEN '24:00'
       ELSE strftime(date_time + INTERVAL 15 MINUTE, '%H:%M') END AS info_time,
  max(data_version) AS data_version,
  CAST(round(CAST(max(value) FILTER (WHERE target = 'wind') AS DECIMAL(38, 12)), 4) AS DOUBLE) AS wind,
  CAST(round(CAST(max(value) FILTER (WHERE target = 'solar') AS DECIMAL(38, 12)), 4) AS DOUBLE) AS solar,
  CAST(round(CAST(max(value) FILTER (WHERE target = 'wind') + max(value) FILTER (WHERE target = 'solar')
    AS DECIMAL(38, 12)), 4) AS DOUBLE) AS total,
  (SELECT max(update_time) FROM power_forecast) AS update_time, 'daily' AS task
FROM pl WHERE target IN ('wind', 'solar') GROUP BY area, market, version, date_time"""


def publish_forecast_long(spark: SparkSession, data_dir: str, model_time=None,
                          version_name: str = "v1") -> DataFrame:
    """One value per target and interval with the weather issue split into date and time."""
    lp = latest_published(spark, data_dir)
    mt = model_time if model_time is not None else _scalar(tables.forecasts(spark, data_dir), F.max("update_time"))
    return lp.select(*FORECAST_KEY, round_half_up(F.col("value"), 4).alias("value"),
                     F.date_format("data_version", "yyyy-MM-dd").alias("version_date"),
                     F.date_format("data_version", "HH:mm").alias("version_time"),
                     F.lit(mt).cast("timestamp_ntz").alias("model_time"), F.lit(version_name).alias("version_name"))


PUBLISH_FORECAST_LONG_SQL = with_clause(FORECAST_LATEST) + """
SELECT area, target, market, date_time, version, CAST(round(CAST(value AS DECIMAL(38, 12)), 4) AS DOUBLE) AS value,
  strftime(data_version, '%Y-%m-%d') AS version_date, strftime(data_version, '%H:%M') AS version_time,
  (SELECT max(update_time) FROM power_forecast) AS model_time, 'v1' AS version_name FROM pl"""


def _first_key(lp: DataFrame, target: str):
    return lp.where(F.col("target") == target).orderBy("forecast_id").select(*FORECAST_KEY).first()


def update_or_delete_forecasts(spark: SparkSession, data_dir: str, area: str | None = None,
                               target: str = "wind", d1=None, d2=None, key: dict | None = None,
                               value: float = 0.0, run_time=None, out_dir: str | None = None) -> DataFrame:
    """Delete forecasts of one area and target in [d1, d2 + 1 day), then update one keyed row or
    insert it when nothing matches; the whole table afterwards is written as a new snapshot.

    Defaults: the first area, the first valid date for both d1 and d2, the lowest-id solar
    row as the key to update, and the newest update time as the run time.
    """
    raw = tables.forecasts(spark, data_dir)
    lp = latest_rows(raw)
    a = area if area is not None else _scalar(raw, F.min("area"))
    first_day = _scalar(raw, F.min(F.to_date("date_time")))
    lo = d1 if d1 is not None else first_day
    hi = d2 if d2 is not None else lo
    rt = run_time if run_time is not None else _scalar(raw, F.max("update_time"))
    if key is None:
        r = _first_key(lp, "solar")
        key = {c: r[c] for c in FORECAST_KEY}
    start = F.lit(str(lo)).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(str(hi)).cast("date"), 1).cast("timestamp_ntz")
    cond = (F.col("area") == a) & (F.col("target") == target) & (F.col("date_time") >= start) & (F.col("date_time") < end)
    kept = table_ops.delete_where(lp, cond)
    out = table_ops.update_or_insert(kept, key, {"value": float(value), "update_time": rt}, FORECAST_COLUMNS)
    path = f"{_snapshot_dir(spark, out_dir, 'forecast_update_delete', data_dir)}/snapshot"
    out.write.parquet(path)
    return spark.read.schema(SCHEMAS["power_forecast"]).parquet(path)


UPDATE_OR_DELETE_FORECASTS_SQL = with_clause(FORECAST_LATEST, """
k AS (SELECT area, target, market, date_time, version FROM pl WHERE target = 'solar' ORDER BY forecast_id LIMIT 1),
d AS (SELECT (SELECT min(area) FROM power_forecast) AS a, (SELECT CAST(min(date_time) AS DATE) FROM power_forecast) AS d1,
      (SELECT max(update_time) FROM power_forecast) AS rt),
kept AS (SELECT pl.* FROM pl, d WHERE NOT coalesce(pl.area = d.a AND pl.target = 'wind' AND pl.date_time >= d.d1
         AND pl.date_time < d.d1 + 1, false))""") + """
SELECT kept.forecast_id, kept.area, kept.target, kept.market, kept.date_time, kept.version, kept.data_version,
  CASE WHEN k.area IS NOT NULL THEN d.rt ELSE kept.update_time END AS update_time,
  CASE WHEN k.area IS NOT NULL THEN 0.0 ELSE kept.value END AS value, kept.task, kept.comment
FROM kept CROSS JOIN d LEFT JOIN k USING (area, target, market, date_time, version)
UNION ALL
SELECT NULL, k.area, k.target, k.market, k.date_time, k.version, NULL, d.rt, 0.0, NULL, NULL FROM k, d
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.area = k.area AND kept.target = k.target AND kept.market = k.market
  AND kept.date_time = k.date_time AND kept.version = k.version)"""


def append_forecast_rows(spark: SparkSession, data_dir: str, split_date=None, out_dir: str | None = None) -> DataFrame:
    """Append a batch to an existing forecast table, matching columns by name.

    The table is the rows with version before ``split_date`` (default: the newest run date);
    the batch is the rest, supplied with its columns in another order. New files are added
    beside the existing ones; nothing is rewritten or deduplicated. A batch column missing
    from the table fails the append.
    """
    raw = tables.forecasts(spark, data_dir)
    d = split_date if split_date is not None else _scalar(raw, F.max("version"))
    path = f"{_snapshot_dir(spark, out_dir, 'appended_forecast', data_dir)}/table"
    raw.where(F.col("version") < F.lit(d)).write.parquet(path)
    batch = raw.where(F.col("version") >= F.lit(d)).select(*reversed(FORECAST_COLUMNS))
    append_by_name(spark, batch, path)
    return spark.read.schema(SCHEMAS["power_forecast"]).parquet(path)


def append_by_name(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append ``batch`` to the Parquet table at ``path`` in the table's column order."""
    target = spark.read.parquet(path).schema
    names = [f.name for f in target.fields]
    missing = [c for c in batch.columns if c not in names]
    if missing:
        raise ValueError(f"batch columns not in the table: {missing}")
    batch.select(*[F.col(f.name).cast(f.dataType) if f.name in batch.columns
                   else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]) \
        .write.mode("append").parquet(path)


APPEND_FORECAST_ROWS_SQL = "SELECT * FROM power_forecast"


def scan_object_files(spark: SparkSession, data_dir: str, pattern: str = "power_forecast*") -> DataFrame:
    """Files under a storage prefix whose names match ``pattern``, as path, size and bytes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(data_dir))
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"),
                        F.col("content").alias("bytes"))


EXPORT_CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "emptyValue": "\"\"", "escape": "\"",
                      "quoteAll": "true", "multiLine": "true", "encoding": "UTF-8",
                      "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_forecast_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the latest published forecasts as CSV (with header) and JSON lines, read both back
    with the export schema and check they equal the exported rows exactly."""
    lp = latest_published(spark, data_dir).select(*FORECAST_COLUMNS)
    base = _snapshot_dir(spark, out_dir, "forecast_export", data_dir)
    lp.write.options(**EXPORT_CSV_OPTIONS).csv(f"{base}/csv")
    lp.write.option("timestampNTZFormat", EXPORT_CSV_OPTIONS["timestampNTZFormat"]) \
        .option("ignoreNullFields", "false").json(f"{base}/json")
    schema: T.StructType = SCHEMAS["power_forecast"]
    csv_back = spark.read.schema(schema).options(**EXPORT_CSV_OPTIONS).csv(f"{base}/csv")
    json_back = spark.read.schema(schema).option("timestampNTZFormat", EXPORT_CSV_OPTIONS["timestampNTZFormat"]) \
        .json(f"{base}/json")
    for name, back in (("csv", csv_back), ("json", json_back)):
        diff = back.exceptAll(lp).limit(1).count() + lp.exceptAll(back).limit(1).count()
        if diff:
            raise ValueError(f"{name} export does not read back to the exported rows")
    return csv_back


EXPORT_FORECAST_FILES_SQL = with_clause(FORECAST_LATEST) + "SELECT * FROM pl"


def bound_forecast_capacity(spark: SparkSession, data_dir: str, share: float = 0.98) -> DataFrame:
    """Wind and solar forecasts clipped to [0, 0.98 × latest installed capacity of the kind]."""
    lp = latest_published(spark, data_dir).where(F.col("target").isin("wind", "solar"))
    b = cap_ops.bound(lp, tables.capacity(spark, data_dir), "value", "target", "value_bounded", share)
    return b.select(*FORECAST_KEY, "value_bounded")


BOUND_FORECAST_CAPACITY_SQL = with_clause(FORECAST_LATEST, """
cap AS (SELECT kind, area, mw * 0.98 AS cap FROM capacity_month WHERE mw > 0
        QUALIFY row_number() OVER (PARTITION BY kind, area ORDER BY year DESC, month DESC) = 1)""") + """
SELECT pl.area, pl.target, pl.market, pl.date_time, pl.version,
  CASE WHEN pl.value < 0 THEN 0 WHEN cap.cap IS NOT NULL AND pl.value > cap.cap THEN cap.cap ELSE pl.value END
    AS value_bounded
FROM pl LEFT JOIN cap ON cap.kind = pl.target AND cap.area = pl.area WHERE pl.target IN ('wind', 'solar')"""


def interval_end_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-style labels of each forecast interval: start date and end time, midnight '24:00'."""
    info_date, info_time, chart = label_cols("date_time")
    return tables.forecasts(spark, data_dir).select("forecast_id", info_date.alias("info_date"),
                                                    info_time.alias("info_time"), chart.alias("chart_time"))


INTERVAL_END_LABEL_SQL = """
SELECT forecast_id, strftime(date_time, '%Y-%m-%d') AS info_date,
  CASE WHEN strftime(date_time + INTERVAL 15 MINUTE, '%H:%M') = '00:00' THEN '24:00'
       ELSE strftime(date_time + INTERVAL 15 MINUTE, '%H:%M') END AS info_time,
  strftime(date_time + INTERVAL 15 MINUTE, '%H:%M') AS chart_time FROM power_forecast"""


def merge_target_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind, solar and total forecasts of each interval side by side, keyed from the wind rows.

    A conditional aggregate on the key instead of row-position joins.
    """
    lp = latest_published(spark, data_dir)
    g = lp.groupBy("area", "market", "date_time", "version").agg(
        F.count_if(F.col("target") == "wind").alias("_w"),
        *[F.max(F.when(F.col("target") == t, F.col("value"))).alias(t) for t in ("wind", "solar", "total")])
    return g.where(F.col("_w") > 0).select("area", "market", "date_time", "version", "wind", "solar", "total")


MERGE_TARGET_FORECASTS_SQL = with_clause(FORECAST_LATEST) + """
SELECT w.area, w.market, w.date_time, w.version, w.value AS wind, s.value AS solar, t.value AS total
FROM pl w LEFT JOIN pl s ON s.target = 'solar' AND s.area = w.area AND s.market = w.market
  AND s.date_time = w.date_time AND s.version = w.version
LEFT JOIN pl t ON t.target = 'total' AND t.area = w.area AND t.market = w.market
  AND t.date_time = w.date_time AND t.version = w.version
WHERE w.target = 'wind'"""


def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")
    return int(h) * 60 + int(m)


def zero_solar_night(spark: SparkSession, data_dir: str, sunrise: str = "05:30", sunset: str = "19:30") -> DataFrame:
    """Solar forecasts forced to 0 at or before ``sunrise``, at or after ``sunset``, and when negative."""
    lp = latest_published(spark, data_dir).where(F.col("target") == "solar")
    tod = F.hour("date_time") * 60 + F.minute("date_time") + F.second("date_time") / 60.0
    night = (tod <= _minutes(sunrise)) | (tod >= _minutes(sunset))
    v = F.col("value")
    out = F.when(v.isNull(), None).when(night | (v < 0), F.lit(0.0)).otherwise(v)
    return lp.select("area", "market", "date_time", "version", out.alias("value_day"))


ZERO_SOLAR_NIGHT_SQL = with_clause(FORECAST_LATEST) + """
SELECT area, market, date_time, version,
  CASE WHEN value IS NULL THEN NULL
       WHEN hour(date_time) * 60 + minute(date_time) <= 330 OR hour(date_time) * 60 + minute(date_time) >= 1170
         OR value < 0 THEN 0.0 ELSE value END AS value_day
FROM pl WHERE target = 'solar'"""

HOLIDAY_TAGS = {
    # Public holiday names (compared trimmed and lower-cased) and their tags.
    "new year's day": 1, "spring festival": 2, "tomb-sweeping day": 3, "labour day": 4,
    "dragon boat festival": 5, "mid-autumn festival": 6, "national day": 7,
}


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each forecast date: −1 working day, 0 weekend, 1-7 for the seven public holidays.

    Listed make-up working days are −1; listed days off take their holiday's tag, and an
    unknown holiday name fails the job. The calendar is a small lookup table.
    """
    days = tables.forecasts(spark, data_dir).select(F.to_date("date_time").alias("day")).distinct()
    cal = tables.holidays(spark, data_dir).select(F.col("info_date").alias("day"), "holiday_name", "is_off_day")
    names = F.create_map(*[x for k, v in HOLIDAY_TAGS.items() for x in (F.lit(k), F.lit(v))])
    name_tag = names[F.lower(F.trim(F.col("holiday_name")))]
    dow = F.dayofweek("day")
    tag = (F.when(F.col("is_off_day").isNull(), F.when(dow.isin(1, 7), F.lit(0)).otherwise(F.lit(-1)))
           .when(~F.col("is_off_day"), F.lit(-1))
           .otherwise(name_tag))
    out = days.join(cal, "day", "left").select("day", tag.cast("int").alias("holiday_tag"),
                                               "holiday_name", "is_off_day")
    unknown = out.where(F.col("is_off_day") & F.col("holiday_tag").isNull()).select("holiday_name").limit(3).collect()
    if unknown:
        raise ValueError(f"unknown holiday names: {[r['holiday_name'] for r in unknown]}")
    return out.select("day", "holiday_tag")


TAG_HOLIDAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(date_time AS DATE) AS day FROM power_forecast)
SELECT d.day, CAST(CASE WHEN h.is_off_day IS NULL THEN CASE WHEN dayofweek(d.day) IN (0, 6) THEN 0 ELSE -1 END
  WHEN NOT h.is_off_day THEN -1
  ELSE CASE lower(trim(h.holiday_name)) WHEN 'new year''s day' THEN 1 WHEN 'spring festival' THEN 2
    WHEN 'tomb-sweeping day' THEN 3 WHEN 'labour day' THEN 4 WHEN 'dragon boat festival' THEN 5
    WHEN 'mid-autumn festival' THEN 6 WHEN 'national day' THEN 7 END END AS INT) AS holiday_tag
FROM d LEFT JOIN holiday_calendar h ON h.info_date = d.day"""


def next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next ten-day period and the next month after every calendar date."""
    from gustline.functions.timefn import next_period as period

    cal = tables.holidays(spark, data_dir).select("info_date")
    ten_s, ten_e = period(F.col("info_date"), "ten_days")
    mon_s, mon_e = period(F.col("info_date"), "month")
    both = cal.select("info_date", F.explode(F.array(
        F.struct(F.lit("ten_days").alias("task"), ten_s.alias("period_start"), ten_e.alias("period_end")),
        F.struct(F.lit("month").alias("task"), mon_s.alias("period_start"), mon_e.alias("period_end")))).alias("p"))
    return both.select("info_date", "p.task", "p.period_start", "p.period_end")


NEXT_PERIOD_SQL = """
SELECT info_date, 'ten_days' AS task,
  CASE WHEN day(info_date) < 10 THEN CAST(date_trunc('month', info_date) AS DATE) + 10
       WHEN day(info_date) < 20 THEN CAST(date_trunc('month', info_date) AS DATE) + 20
       ELSE date_trunc('month', info_date) + INTERVAL 1 MONTH END::DATE AS period_start,
  CASE WHEN day(info_date) < 10 THEN CAST(date_trunc('month', info_date) AS DATE) + 19
       WHEN day(info_date) < 20 THEN last_day(info_date)
       ELSE date_trunc('month', info_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY END::DATE AS period_end
FROM holiday_calendar
UNION ALL
SELECT info_date, 'month', (date_trunc('month', info_date) + INTERVAL 1 MONTH)::DATE,
  last_day(date_trunc('month', info_date) + INTERVAL 1 MONTH)::DATE FROM holiday_calendar"""
