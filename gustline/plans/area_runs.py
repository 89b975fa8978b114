"""Runs of the area output models: the daily forecast, the refitted backtest and the check of label cleaning."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.timefn import day_range_filter, plus_minutes
from gustline.operators.regression import fit_ridge, predict_ridge
from gustline.operators.smoothing import gaussian_smooth
from gustline.operators.versions import MARKET_KEY, latest_issue, market_series
from gustline.plans.area_power import (AREA_MEASURES, TARGETS, area_weather, bound_output, interval_start, midnight,
                                       model_terms, term_names, with_terms, zero_at_night)
from gustline.plans.common import latest_weather
from gustline.plans.evaluation import metric_columns
from gustline.plans.models import materialise
from gustline.plans.quality import any_flag, flag_series, label_series
from gustline.sources import tables

SERIES = ["area", "target"]
STATION_COLUMNS = ["province", *AREA_MEASURES]


def _flagged(series: DataFrame, stations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Training labels of both targets by interval end: (area, target, date_time, y, is_clean)."""
    parts = [flag_series(series.where(F.col("measure") == t), stations, capacity, t)
             .select("area", F.lit(t).alias("target"), "date_time", F.col("value").alias("y"), (~any_flag()).alias("is_clean"))
             for t in TARGETS]
    return reduce(DataFrame.unionByName, parts)


def _label_rows(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """All training labels with their flag and model terms, written once."""
    stations = latest_weather(spark, data_dir, STATION_COLUMNS)
    lab = _flagged(label_series(spark, data_dir, ["day_ahead"], TARGETS), stations, tables.capacity(spark, data_dir))
    rows = with_terms(lab.withColumn("start", interval_start()), area_weather(stations)).drop("start")
    return materialise(spark, rows, f"{base}/_rows")


def backtest_refit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest each area's models on three successive periods, refitted before each, against one never refitted.

    The periods are the last three windows of 15% of the cleaned labels each. The models of all
    areas and periods are fitted together: a label counts in every fit after its own period.
    Every backtest point, and the spread of the accuracy over the periods, is written as a table.
    """
    base = out_dir or tables.run_dir(tables.job_dir(spark, "backtest_refit", data_dir))
    rows = _label_rows(spark, data_dir, base).where("is_clean")
    by_time = Window.partitionBy(*SERIES).orderBy("date_time")
    rows = (rows.withColumn("_i", F.row_number().over(by_time) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))
            .withColumn("_w", F.expr("_n * 15 div 100")).where("_w > 0"))
    first = F.col("_n") - 3 * F.col("_w")
    rows = rows.withColumn("fold", F.when(F.col("_i") < first, F.lit(0)).otherwise(
        F.floor((F.col("_i") - first) / F.col("_w")) + 1).cast("int"))
    later = F.explode(F.sequence(F.col("fold") + 1, F.lit(3)))
    training = rows.where("fold < 3").select(*SERIES, "x", "y", later.alias("fold"))
    keys = [*SERIES, "fold"]
    models = materialise(spark, fit_ridge(training, keys), f"{base}/models")
    held = predict_ridge(rows.where("fold > 0"), models, keys, "f")
    held = predict_ridge(held, models.where("fold = 1").drop("fold"), SERIES, "static_f")
    capacity = tables.capacity(spark, data_dir)
    for forecast in ("f", "static_f"):
        held = bound_output(held, capacity, forecast)
    points = materialise(spark, held.select(*keys, "date_time", F.col("y").alias("a"), "f", "static_f",
                                            (F.col("f") - F.col("y")).alias("error"),
                                            (F.col("static_f") - F.col("y")).alias("static_error")), f"{base}/points")
    static = F.abs("static_error")
    scores = points.groupBy(*keys).agg(
        F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time"),
        *metric_columns(("n", "mae", "rmse", "bias", "r2", "accuracy")), F.avg(static).alias("static_mae"),
        (1 - F.avg(static / F.greatest("a", F.lit(1000.0)))).alias("static_accuracy"))
    out = scores.join(models.select(*keys, "n_train"), keys).select(
        *keys, "first_time", "last_time", "n_train", "n", "mae", "rmse", "bias", "r2", "accuracy", "static_mae", "static_accuracy")
    out = materialise(spark, out, f"{base}/folds")
    out.groupBy(*SERIES).agg(F.avg("accuracy").alias("mean"), F.stddev_pop("accuracy").alias("sd"), F.min("accuracy").alias("min"),
                             F.max("accuracy").alias("max")).write.parquet(f"{base}/accuracy")
    return out


def compare_label_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train each area's models on raw and on cleaned labels and score both on the clean labels of the last fifth.

    The spread of the labels before and after cleaning is written as a table.
    """
    base = out_dir or tables.run_dir(tables.job_dir(spark, "compare_label_cleaning", data_dir))
    place = F.row_number().over(Window.partitionBy(*SERIES).orderBy("date_time"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    rows = _label_rows(spark, data_dir, base).withColumn("_held", place > n - F.floor(n / 5))
    kinds = F.explode(F.when(F.col("is_clean"), F.array(F.lit("raw"), F.lit("clean"))).otherwise(F.array(F.lit("raw"))))
    tagged = rows.withColumn("labels", kinds)
    tagged.groupBy(*SERIES, "labels").agg(
        F.avg("y").alias("mean"), F.percentile("y", 0.5).alias("median"),
        F.percentile("y", F.array(*[F.lit(p) for p in (0.05, 0.25, 0.75, 0.95)])).alias("quantiles"),
        F.max("y").alias("max")).write.parquet(f"{base}/label_spread")
    models = materialise(spark, fit_ridge(tagged.where(~F.col("_held")), [*SERIES, "labels"]), f"{base}/models")
    held = rows.where(F.col("_held") & F.col("is_clean"))
    capacity = tables.capacity(spark, data_dir)
    out = None
    for kind in ("raw", "clean"):
        m = models.where(F.col("labels") == kind)
        scored = bound_output(predict_ridge(held, m, SERIES, "f"), capacity, "f").withColumnRenamed("y", "a")
        scores = scored.groupBy(*SERIES).agg(*metric_columns(("n", "mae", "rmse", "accuracy"))) \
            .join(m.select(*SERIES, F.col("n_train").alias(f"n_{kind}")), SERIES)
        scores = scores.withColumnsRenamed({k: f"{k}_{kind}" for k in ("mae", "rmse", "accuracy")})
        out = scores.withColumnRenamed("n", "n_valid") if out is None else out.join(scores.drop("n"), SERIES)
    return out.select(*SERIES, "n_raw", "n_clean", "n_valid", "mae_raw", "mae_clean", "rmse_raw", "rmse_clean",
                      "accuracy_raw", "accuracy_clean")


def _with_neighbours(spark: SparkSession, data_dir: str, table: str, neighbour: str) -> DataFrame:
    return tables.read_table(spark, data_dir, table).unionByName(tables.read_table(spark, data_dir, neighbour))


def daily_energy_forecast(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                          out_dir: str | None = None) -> DataFrame:
    """Forecast wind and solar output of every area for a range of days, from labels before the range.

    Covers the main feeds and those of neighbouring provinces. Labels are cleaned, models fitted
    and forecasts bounded, smoothed and scored for all areas together, yet each series learns from
    its own rows alone. The default range is the last day with a day-ahead interval. Beside the
    result these tables are written: models with their feature order, the forecasts as CSV, the
    published intervals (smoothed wind, solar and total), scores, and the series left out with
    the reason, so that an area without labels or weather does not stop the others.
    """
    base = out_dir or tables.run_dir(tables.job_dir(spark, "daily_energy_forecast", data_dir))
    market = _with_neighbours(spark, data_dir, "market_value", "market_neighbour")
    capacity = _with_neighbours(spark, data_dir, "capacity_month", "capacity_neighbour")
    series = materialise(spark, market_series(market, ["day_ahead"], TARGETS, drop_null=True).select(*MARKET_KEY, "value"),
                         f"{base}/_labels").withColumn("start", interval_start())
    if start_date is None or end_date is None:
        last = series.agg(F.max(F.to_date("start"))).first()[0]
        if last is None:
            raise ValueError("there are no day-ahead wind or solar labels to learn from")
        start_date, end_date = start_date or last, end_date or last
    first, last = dt.date.fromisoformat(str(start_date)), dt.date.fromisoformat(str(end_date))

    raw = tables.clean_weather(_with_neighbours(spark, data_dir, "weather_forecast", "weather_neighbour"))
    stations = materialise(spark, latest_issue(raw.where(day_range_filter("date_time", None, last)).select(
        "station_code", "date_time", "version", "update_time", *STATION_COLUMNS)), f"{base}/_stations")
    weather = materialise(spark, area_weather(stations), f"{base}/_weather")
    past = series.where(F.col("start") < midnight(first)).drop("start")
    clean = _flagged(past, stations, capacity).where("is_clean").withColumn("start", interval_start())
    models = materialise(spark, fit_ridge(with_terms(clean, weather), SERIES), f"{base}/models")
    term_names(spark).write.parquet(f"{base}/feature_order")

    asked = weather.where(day_range_filter("date_time", first, last))
    ready = models.select(*SERIES).join(asked.select("area").distinct(), "area", "left_semi")
    named = series.select("area", F.col("measure").alias("target")).distinct()
    reason = F.when(F.col("n_train").isNull(), "no clean labels before the range").otherwise("no weather in the range")
    named.join(ready, SERIES, "left_anti").join(models.select(*SERIES, "n_train"), SERIES, "left") \
        .select(*SERIES, reason.alias("reason")).write.parquet(f"{base}/left_out")

    times = F.explode(F.sequence(midnight(first), midnight(last + dt.timedelta(days=1)) - F.expr("INTERVAL 15 MINUTES"),
                                 F.expr("INTERVAL 15 MINUTES")))
    grid = ready.withColumn("date_time", times).join(asked, ["area", "date_time"], "left") \
        .select(*SERIES, "date_time", model_terms(F.col("target")).alias("x"))
    scored = bound_output(predict_ridge(grid, models, SERIES), capacity, "prediction")
    minute = F.hour("date_time") * 60 + F.minute("date_time")
    scored = scored.withColumn("prediction", zero_at_night(F.col("prediction"), minute))
    smooth = gaussian_smooth(scored, SERIES, "date_time", "prediction", "prediction_smooth")
    actual = series.select("area", F.col("measure").alias("target"), F.col("start").alias("date_time"), F.col("value").alias("actual"))
    out = smooth.join(actual, [*SERIES, "date_time"], "left").select(
        *SERIES, "date_time", "prediction", "prediction_smooth", "actual")
    out = materialise(spark, out, f"{base}/forecast")

    out.write.option("header", "true").csv(f"{base}/forecast_csv")
    published = out.groupBy("area", "date_time").pivot("target", list(TARGETS)).agg(F.first("prediction_smooth"))
    published.withColumns({"total": F.coalesce("wind", F.lit(0.0)) + F.coalesce("solar", F.lit(0.0)),
                           "interval_end": plus_minutes("date_time", 15)}).write.parquet(f"{base}/published")
    out.where(F.col("actual").isNotNull()).select(*SERIES, F.col("prediction").alias("f"), F.col("actual").alias("a")) \
        .groupBy(*SERIES).agg(*metric_columns(("n", "accuracy", "bias", "mae"))).write.parquet(f"{base}/scores")
    return out
