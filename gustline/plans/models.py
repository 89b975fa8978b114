"""Model jobs on MLlib: train, save and load, daily prediction.

Models are ``PipelineModel``s saved with Parquet side tables (feature order, feature scalers,
the city graph and the training label profile) and listed in a manifest keyed by label,
market, task and area, so a caller can load an exact version or the newest match. Training
rows are written to the job folder and read back before fitting, which cuts the lineage the
iterative fit would otherwise replay.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.timefn import day_range_filter
from gustline.operators import capacity as cap_ops
from gustline.operators import series
from gustline.operators.smoothing import gaussian_smooth
from gustline.plans.features import (area_cities, default_area, default_split, feature_frame, label_frame, select_features,
                                     time_split)
from gustline.plans.model_prep import band_weight
from gustline.sources import tables

MANIFEST_COLUMNS = ["label", "market", "task", "area", "version", "path", "feature_width", "n_train"]


def model_store(spark: SparkSession, data_dir: str, model_dir: str | None) -> str:
    return model_dir or tables.job_dir(spark, "models", data_dir)


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``path`` and read it back: a durable cut of the
    lineage that survives lost executors (unlike a local checkpoint)."""
    target = tables.run_dir(path)
    df.write.parquet(target)
    return spark.read.parquet(target)


def claim_number(spark: SparkSession, folder: str) -> int:
    """The next free number under ``folder``, claimed by renaming a folder to it.

    A folder that holds a file can't be replaced by a rename, so of two saves at once one finds its own
    file there and the other goes on to the next number.
    """
    jvm = spark.sparkContext._jvm
    new_path, token = jvm.org.apache.hadoop.fs.Path, uuid.uuid4().hex
    parent, draft = new_path(folder), new_path(f"{folder}/_{token}")
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(parent)
    taken = [f.getPath().getName() for f in fs.listStatus(parent)]
    number = 1 + max((int(name) for name in taken if name.isdigit()), default=0)
    while True:
        place = new_path(parent, str(number))
        if not fs.exists(place):
            if not fs.exists(draft):
                fs.create(new_path(draft, token)).close()
            fs.rename(draft, place)
            if fs.exists(new_path(place, token)):
                return number
        number += 1


def save_model(spark: SparkSession, store: str, model: PipelineModel | None, meta: dict,
               side_tables: dict[str, DataFrame]) -> str:
    """Save a model with its side tables under the store and add it to the manifest.

    A model that is a table itself comes as one of the side tables.
    """
    path = tables.run_dir(f"{store}/{meta['label']}/{meta['market']}/{meta['task']}/{meta['area']}/{meta['version']}")
    if model is not None:
        model.write().save(f"{path}/model")
    for name, df in side_tables.items():
        df.write.parquet(f"{path}/{name}")
    row = {**{k: meta[k] for k in MANIFEST_COLUMNS if k != "path"}, "path": path}
    spark.createDataFrame([(*[row[c] for c in MANIFEST_COLUMNS], claim_number(spark, f"{store}/saves"))],
                          "label string, market string, task string, area string, version string, path string, "
                          "feature_width int, n_train bigint, saved_seq bigint") \
        .write.mode("append").parquet(f"{store}/manifest")
    return path


def find_model(spark: SparkSession, store: str, label: str, market: str, task: str, area: str,
               version: str | None = None, strict: bool = False):
    """The manifest row of the exact ``version`` or, unless ``strict``, of the newest match; None without any.

    Among saves of one version the latest save wins.
    """
    from gustline.streaming.latest import path_exists

    if not path_exists(spark, f"{store}/manifest"):
        return None
    m = spark.read.option("mergeSchema", "true").parquet(f"{store}/manifest").where(
        (F.col("label") == label) & (F.col("market") == market) & (F.col("task") == task) & (F.col("area") == area))
    if version is not None:
        exact = m.where(F.col("version") == version)
        if strict or exact.limit(1).count():
            m = exact
    row = m.orderBy(F.col("version").desc(), F.col("saved_seq").desc_nulls_last()).limit(1).collect()
    return row[0] if row else None


def load_model(spark: SparkSession, store: str, label: str, market: str, task: str, area: str,
               version: str | None = None, strict: bool = False):
    """(model, manifest row) as :func:`find_model` picks it, or (None, None)."""
    row = find_model(spark, store, label, market, task, area, version, strict)
    return (PipelineModel.load(f"{row['path']}/model"), row) if row else (None, None)


def saved_table(spark: SparkSession, meta, name: str) -> DataFrame:
    """A table saved beside a model, such as its graph or its scalers."""
    return spark.read.parquet(f"{meta['path']}/{name}")


def side_table(spark: SparkSession, meta, name: str, column: str) -> list:
    """A list saved beside a model, such as its cities or its features, in the saved order."""
    return [r[column] for r in saved_table(spark, meta, name).orderBy("position").collect()]


def model_features(spark: SparkSession, data_dir: str, area: str, cities: Sequence[str], features: Sequence[str], start, end) -> DataFrame:
    """Features over [start, end] in the layout a saved model was trained on.

    City columns follow the saved list of cities, so a city that is new in the weather does not
    shift them. Fails when a saved city has no weather any more or when the features differ.
    """
    gone = sorted(set(cities) - set(area_cities(spark, data_dir, area)))
    if gone:
        raise ValueError(f"the model uses cities without weather: {', '.join(gone)}")
    feats, names = feature_frame(spark, data_dir, area, start, end, cities)
    missing = [f for f in features if f not in names]
    if missing:
        raise ValueError(f"the data lacks features of the model: {', '.join(missing)}")
    return feats


def _gbt(max_iter: int = 100, max_depth: int = 5, step: float = 0.1, subsample: float = 0.8,
         feature_subset: str = "auto", loss: str = "squared", weight: str | None = "weight",
         early_stop: bool = True) -> GBTRegressor:
    kw = dict(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
              subsamplingRate=subsample, featureSubsetStrategy=feature_subset, lossType=loss, seed=42)
    if weight:
        kw["weightCol"] = weight
    if early_stop:
        kw.update(validationIndicatorCol="_es", validationTol=0.001)
    return GBTRegressor(**kw)


def mark_early_stop(df: DataFrame, share: float = 0.1, key: str = "area") -> DataFrame:
    """``_es``: the last ``share`` of the training rows by time, used only to stop boosting."""
    placed = series.add_positions(df, [key], "date_time")
    return placed.withColumn("_es", F.col("_i") >= F.col("_n") - F.floor(F.col("_n") * share)).drop("_i", "_n")


def sample_weights(df: DataFrame, key: str = "area") -> DataFrame:
    """Recency weight (rising over the latest 30% to 2, mean 1) times the output band weight."""
    placed = series.add_positions(df, [key], "date_time")
    p = F.when(F.col("_n") > 1, F.col("_i") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    raw = 1 + F.least(F.greatest((p - 0.7) / 0.3, F.lit(0.0)), F.lit(1.0))
    mean = placed.groupBy(key).agg(F.avg(raw).alias("_mean"))
    return placed.join(mean, key).withColumn("weight", raw / F.col("_mean") * band_weight(F.col("label"))).drop("_i", "_n", "_mean")


def spread(df: DataFrame) -> DataFrame:
    """Deal training rows to all cores, so that a fit has as many tasks, however few files the rows were read from."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "date_time")


def accuracy_col(actual: str = "label", pred: str = "prediction") -> F.Column:
    return 1 - F.avg(F.abs(F.col(pred) - F.col(actual)) / F.greatest(F.col(actual), F.lit(1000.0)))


def _scalers(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(f"s{i}")
                       for i, c in enumerate(names)]).first()
    return rows.sparkSession.createDataFrame(
        [(i, c, float(stats[f"s{i}"]["mean"] or 0.0), float(stats[f"s{i}"]["sd"] or 0.0)) for i, c in enumerate(names)],
        "position int, feature string, mean double, sd double")


def _profile(rows: DataFrame) -> DataFrame:
    return rows.agg(F.avg("label").alias("mean"), F.stddev_pop("label").alias("sd"), F.min("label").alias("min"),
                    F.max("label").alias("max"), F.percentile("label", 0.05).alias("p05"),
                    F.percentile("label", 0.95).alias("p95"), F.count(F.lit(1)).alias("n"))


def _version(rows: DataFrame) -> str:
    last = rows.agg(F.max("date_time")).first()[0]
    return last.strftime("%Y%m%dT%H%M") if last else "empty"


def train_power_model(spark: SparkSession, data_dir: str, area: str | None = None, target: str = "wind",
                      start_date=None, end_date=None, model_dir: str | None = None,
                      max_iter: int = 60, max_depth: int = 5) -> DataFrame:
    """Fit the daily model of one area and target and report held-out quality.

    Features are quarter-hour city weather, lags, ramps, regional and calendar terms; labels are
    the cleaned day-ahead series (≥ 50 MW, no flagged rows), never used as features. The last
    fifth of rows by time is held out; the rest is fitted with recency and output-band sample
    weights and early stopping on its own latest tenth. The model is saved with its feature
    order, scalers, city graph, label profile and backtest points, reloaded, and checked to
    predict the same.
    """
    from gustline.plans.graph import correlation_graph

    a = area or default_area(spark, data_dir)
    if start_date is None and end_date is None:
        lo, train_end, _ = default_split(spark, data_dir)
        start_date, end_date = lo, train_end
    feats, all_names = feature_frame(spark, data_dir, a, start_date, end_date)
    names = select_features(all_names, target)
    lab = label_frame(spark, data_dir, a, target, clean=True)
    store = model_store(spark, data_dir, model_dir)
    rows = feats.join(lab, ["area", "date_time"]).where(day_range_filter("date_time", start_date, end_date))
    rows = materialise(spark, time_split(rows), f"{store}/_rows/{target}/{a}")
    train = spread(mark_early_stop(sample_weights(rows.where(~F.col("is_valid")))))
    valid = rows.where(F.col("is_valid"))
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
                                _gbt(max_iter, max_depth)])
    model = pipeline.fit(train)
    mean_label = train.agg(F.avg("label")).first()[0]
    scored = model.transform(valid)
    summary = scored.agg(F.count(F.lit(1)).alias("n_valid"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae_valid"),
                         F.avg(F.abs(F.lit(mean_label) - F.col("label"))).alias("mae_baseline"),
                         accuracy_col().alias("accuracy_valid")).first()
    version = _version(rows)
    graph_edges = correlation_graph(spark, data_dir, province=a)
    order = spark.createDataFrame(list(enumerate(names)), "position int, feature string")
    points = backtest_points(model, rows)
    meta = {"label": f"day_ahead_{target}", "market": "day_ahead", "task": "daily", "area": a, "version": version,
            "feature_width": len(names), "n_train": train.count()}
    path = save_model(spark, store, model, meta, {
        "feature_order": order, "scalers": _scalers(train, names), "graph": graph_edges,
        "profile": _profile(train), "backtest_points": points,
        "cities": spark.createDataFrame(list(enumerate(area_cities(spark, data_dir, a))), "position int, city string")})
    reloaded, _ = load_model(spark, store, meta["label"], "day_ahead", "daily", a, version, strict=True)
    again = reloaded.transform(valid).select("date_time", F.col("prediction").alias("_p2"))
    diff = scored.join(again, "date_time").agg(F.max(F.abs(F.col("prediction") - F.col("_p2")))).first()[0]
    if diff is not None and diff > 1e-9:
        raise RuntimeError(f"reloaded model at {path} predicts differently (max diff {diff})")
    return spark.createDataFrame(
        [(a, target, meta["n_train"], int(summary["n_valid"]), summary["mae_valid"], summary["mae_baseline"],
          summary["accuracy_valid"])],
        "area string, target string, n_train bigint, n_valid bigint, mae_valid double, mae_baseline double, "
        "accuracy_valid double")


def backtest_points(model: PipelineModel, rows: DataFrame, folds: int = 3, share: float = 0.15) -> DataFrame:
    """Points of three adjacent tail windows of floor(0.15 n) rows, scored by the final model."""
    w = Window.partitionBy("area").orderBy("date_time")
    n = F.count(F.lit(1)).over(Window.partitionBy("area"))
    r = rows.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", n)
    width = F.floor(F.col("_n") * share)
    start = F.col("_n") - folds * width
    pts = r.where((width > 0) & (F.col("_n") > folds * width) & (F.col("_i") >= start)) \
        .withColumn("fold", (F.floor((F.col("_i") - start) / width) + 1).cast("int"))
    s = model.transform(pts)
    return s.select("area", "fold", F.col("date_time").alias("timestamp"), F.col("label").alias("actual"),
                    F.col("prediction").alias("predicted"), (F.col("prediction") - F.col("label")).alias("error"),
                    (~F.col("is_valid")).alias("in_sample"))


def _model_for(spark, data_dir, store, area, target):
    model, meta = load_model(spark, store, f"day_ahead_{target}", "day_ahead", "daily", area)
    if model is None:
        train_power_model(spark, data_dir, area, target, model_dir=store)
        model, meta = load_model(spark, store, f"day_ahead_{target}", "day_ahead", "daily", area)
    return model, meta


def _finish(spark, data_dir, area, target, scored: DataFrame) -> DataFrame:
    """Bound by capacity and, for solar, zero outside 05:30-19:30."""
    b = cap_ops.bound(scored.withColumn("kind", F.lit(target)), tables.capacity(spark, data_dir),
                      "prediction", "kind", "_b").drop("kind")
    if target == "solar":
        tod = F.hour("date_time") * 60 + F.minute("date_time")
        b = b.withColumn("_b", F.when((tod <= 330) | (tod >= 1170), F.lit(0.0)).otherwise(F.col("_b")))
    return b.withColumn("prediction", F.col("_b")).drop("_b")


def predict_power_daily(spark: SparkSession, data_dir: str, area: str | None = None,
                        targets: Sequence[str] = ("wind", "solar"), start_date=None, end_date=None,
                        model_dir: str | None = None, warmup_days: int = 4) -> DataFrame:
    """Score the saved daily models over [start_date, end_date] at every quarter-hour.

    Features are built from ``warmup_days`` earlier so lags are warm; those days are not
    returned. City columns and features follow the lists saved with each model. Predictions are bounded to [0, 0.98 × latest capacity] (solar 0 at or before
    05:30 and at or after 19:30), smoothed with a Gaussian filter, and joined to the day-ahead
    label of the slot ending 15 minutes later. A model whose feature width differs fails the
    job. Forecasts are written as CSV; floored accuracy, error metrics and quantile errors are
    written where actuals exist. Without saved models, they are trained first.
    """
    from gustline.plans.evaluation import QUANTILES

    a = area or default_area(spark, data_dir)
    if start_date is None or end_date is None:
        _, train_end, hi = default_split(spark, data_dir)
        start_date, end_date = train_end + dt.timedelta(days=1), hi
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date))
    first = dt.datetime.combine(start, dt.time())
    last = dt.datetime.combine(end, dt.time(23, 45))
    grid = spark.range(1).select(F.lit(a).alias("area"), F.explode(F.sequence(
        F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("INTERVAL 15 MINUTES"))).alias("date_time"))
    store = model_store(spark, data_dir, model_dir)
    base = tables.run_dir(tables.job_dir(spark, "daily_forecast", data_dir))
    outs, built = [], {}
    for target in targets:
        model, meta = _model_for(spark, data_dir, store, a, target)
        cities = tuple(side_table(spark, meta, "cities", "city"))
        features = side_table(spark, meta, "feature_order", "feature")
        if meta["feature_width"] != len(features):
            raise ValueError(f"model expects {meta['feature_width']} features, its saved order has {len(features)}")
        if cities not in built:
            feats = model_features(spark, data_dir, a, cities, features, start - dt.timedelta(days=warmup_days), end)
            names = [c for c in feats.columns if c not in ("area", "date_time")]
            x = series.fill_edges(grid.join(feats, ["area", "date_time"], "left"), ["area"], "date_time", names, 0.0)
            built[cities] = materialise(spark, x, f"{base}/_features")
        scored = model.transform(built[cities]).select("area", "date_time", "prediction")
        outs.append(_finish(spark, data_dir, a, target, scored).withColumn("target", F.lit(target)))
    pred = outs[0]
    for o in outs[1:]:
        pred = pred.unionByName(o)
    smooth = gaussian_smooth(pred, ["area", "target"], "date_time", "prediction", "prediction_smooth")
    act = None
    for target in targets:
        lab = label_frame(spark, data_dir, a, target, clean=False).withColumn("target", F.lit(target))
        act = lab if act is None else act.unionByName(lab)
    out = smooth.join(act.withColumnRenamed("label", "actual"), ["area", "target", "date_time"], "left") \
        .select("area", "target", "date_time", "prediction", "prediction_smooth", "actual")
    out = materialise(spark, out, f"{base}/forecast")
    out.write.option("header", "true").csv(f"{base}/forecast_csv")
    pairs = out.where(F.col("actual").isNotNull()).select("area", "target", F.col("prediction").alias("f"),
                                                            F.col("actual").alias("a"))
    from gustline.plans.evaluation import floored_mean_accuracy, metric_columns

    pairs.groupBy("area", "target").agg(*metric_columns(), floored_mean_accuracy().alias("floored_accuracy")) \
        .write.parquet(f"{base}/metrics")
    edges = pairs.groupBy("area", "target").agg(F.percentile("a", F.array(*[F.lit(q) for q in QUANTILES])).alias("e"))
    qb = pairs.join(edges, ["area", "target"])
    b = F.when(F.col("a") <= F.col("e")[1], 1)
    for k in range(2, 6):
        b = b.when(F.col("a") <= F.col("e")[k], k)
    qb.withColumn("bin", b.otherwise(5)).groupBy("area", "target", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae")) \
        .write.parquet(f"{base}/quantile_errors")
    return out
