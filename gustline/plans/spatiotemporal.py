"""Output learned from the last 96 quarter-hours of graph-mixed weather, with every city kept apart.

The model is linear in each city's own and neighbour-mixed weather, now and in three spans that
together cover a day. Its fit is robust: rounds of weighted least squares in which rows with large
errors lose weight. One aggregate per round fits all areas, whatever the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.timefn import calendar_terms
from gustline.operators import graph as g
from gustline.operators.regression import fit_ridge, predict_ridge
from gustline.plans.features import city_positions, city_weather, label_frame, pivot_cities, time_split
from gustline.plans.graph import correlation_graph
from gustline.plans.models import mark_early_stop, materialise, sample_weights
from gustline.sources import tables

NODE_TERMS = ["speed", "speed_3", "radiation", "temperature"]
CALENDAR = ["hour_sin", "hour_cos", "month_sin", "month_cos"]

# Steps back of the spans whose means stand for a day of context, beside the present step.
SPANS = {"1_4": (4, 1), "5_24": (24, 5), "25_95": (95, 25)}


def with_context(nodes: DataFrame, terms: list[str]) -> DataFrame:
    """Add ``<term>_<span>``, the mean over each of :data:`SPANS` before a city's quarter-hour.

    Rows are cut into days, and each day takes a copy of the day before along, so no task holds a
    whole series. Spans without rows, at a series' start, get the present value.
    """
    day = F.datediff(F.to_date("date_time"), F.lit("1970-01-01"))
    copies = nodes.withColumn("_own", day).withColumn("_day", F.explode(F.array("_own", F.col("_own") + 1)))
    copies = copies.withColumn("_step", F.col("_own") * 96 + F.hour("date_time") * 4 + F.floor(F.minute("date_time") / 15))
    by_step = Window.partitionBy("province", "city", "_day").orderBy("_step")
    means = {f"{t}_{span}": F.coalesce(F.avg(t).over(by_step.rangeBetween(-first, -last)), F.col(t))
             for t in terms for span, (first, last) in SPANS.items()}
    return copies.withColumns(means).where("_day = _own").drop("_own", "_day", "_step")


def mixed_city_weather(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    """(province, city, date_time, one column per :data:`NODE_TERMS`): each city's terms plus those mixed from its neighbours."""
    speed = F.coalesce("windspeed_100m", F.lit(0.0)) / 10
    x = F.array(speed, speed * speed * speed, F.coalesce("shortwave_radiation_instant", F.lit(0.0)) / 1000,
                F.coalesce("temperature_2m", F.lit(0.0)) / 30)
    nodes = city_weather(spark, data_dir, area).where("city IS NOT NULL").select(
        "province", F.col("date_time").alias("time"), F.col("city").alias("node"), x.alias("x"))
    n = len(NODE_TERMS)
    same = [[1.0 if i == j else 0.0 for j in range(n)] for i in range(n)]
    mixed = g.mixed_nodes(g.attend_by_hour(nodes, correlation_graph(spark, data_dir, province=area), [same], [[0.0] * n],
                                           [[0.0] * n], [[0.0] * n], layer_norm=False))
    both = nodes.join(mixed, ["province", "time", "node"], "left")
    return both.select("province", F.col("node").alias("city"), F.col("time").alias("date_time"),
                       *[(F.col("x")[i] + F.coalesce(F.col("out")[i], F.lit(0.0))).alias(t) for i, t in enumerate(NODE_TERMS)])


def fit_robust(spark: SparkSession, rows: DataFrame, base: str, key: str = "area", rounds: int = 6,
               tolerance: float = 1.345) -> DataFrame:
    """One linear model per ``key`` that large errors hardly move: n_train, mean_y, coefficients, round.

    ``rows`` hold ``x``, ``y``, ``weight`` and the boolean ``_es``, and should be a written table. Each
    round lowers the weight of rows whose error exceeds ``tolerance`` robust standard deviations, and
    fits again. Rows marked ``_es`` take no part in the fit. They choose each model's round, the one of
    least mean absolute error, and end the rounds once no model gets better.
    """
    fitting, choosing = rows.where(~F.col("_es")), rows.where("_es")
    models = materialise(spark, fit_ridge(fitting, [key], weight="weight"), f"{base}/models")
    fitted, best = [models.withColumn("round", F.lit(0))], {}
    for turn in range(rounds + 1):
        scores = predict_ridge(choosing, models, [key]).groupBy(key).agg(F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("mae"))
        better = {r[key]: (r["mae"], turn) for r in scores.collect()
                  if r["mae"] is not None and r["mae"] < best.get(r[key], (float("inf"),))[0]}
        best.update(better)
        if turn == rounds or not better:
            break
        errors = predict_ridge(fitting, models, [key]).withColumn("_e", F.abs(F.col("prediction") - F.col("y")))
        scale = errors.groupBy(key).agg((F.percentile_approx("_e", 0.5) * (tolerance / 0.6745)).alias("_limit"))
        weighed = errors.join(scale, key).withColumn(
            "_robust", F.col("weight") * F.when(F.col("_e") > F.col("_limit"), F.greatest("_limit", F.lit(1e-9)) / F.col("_e")).otherwise(1.0))
        models = materialise(spark, fit_ridge(weighed.drop("prediction"), [key], weight="_robust"), f"{base}/models")
        fitted.append(models.withColumn("round", F.lit(turn + 1)))
    every = reduce(DataFrame.unionByName, fitted)
    if not best:
        return every.where("round = 0")
    chosen = spark.createDataFrame([(k, turn) for k, (_, turn) in best.items()], f"{key} string, round int")
    unscored = fitted[0].join(chosen, key, "left_anti")
    return every.join(chosen, [key, "round"]).select(every.columns).unionByName(unscored)


def fit_spatiotemporal(spark: SparkSession, data_dir: str, area: str | None = None, target: str = "wind") -> DataFrame:
    """Learn the output of one area or of all from a day of graph-mixed weather of each city.

    City weather is mixed over the city graph and added to the city's own, so cities stay apart. The
    present step and the means of three spans cover the last 96 quarter-hours. Samples are weighted by
    recency and output band; the robust fit stops by the latest tenth of the training rows. Returns
    predictions of the held-out last fifth of each area, with the model's mean absolute error and
    that of the training mean.
    """
    base = tables.run_dir(f"{tables.job_dir(spark, 'spatiotemporal', data_dir)}/{target}")
    nodes = with_context(mixed_city_weather(spark, data_dir, area), NODE_TERMS)
    terms = [f"{t}{span}" for t in NODE_TERMS for span in ("", *[f"_{s}" for s in SPANS])]
    wide, names = pivot_cities(nodes, city_positions(spark, data_dir, area), terms)
    calendar = calendar_terms("date_time")
    x = F.array(*[F.coalesce(n, F.lit(0.0)) for n in names], *[calendar[c].cast("double") for c in CALENDAR])
    labelled = wide.select("area", "date_time", x.alias("x")).join(label_frame(spark, data_dir, area, target, clean=True),
                                                                  ["area", "date_time"])
    rows = materialise(spark, time_split(labelled), f"{base}/rows")
    train = mark_early_stop(sample_weights(rows.where("NOT is_valid"))).withColumn("y", F.col("label"))
    models = fit_robust(spark, materialise(spark, train, f"{base}/train"), base)
    mean_label = rows.where("NOT is_valid").groupBy("area").agg(F.avg("label").alias("_mean_label"))
    held = predict_ridge(rows.where("is_valid"), models, ["area"]).withColumn(
        "prediction", F.greatest("prediction", F.lit(0.0))).join(mean_label, "area")
    held = materialise(spark, held, f"{base}/held_out")
    errors = held.groupBy("area").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae_valid"),
                                      F.avg(F.abs(F.col("_mean_label") - F.col("label"))).alias("mae_baseline"))
    return held.join(errors, "area").select("area", F.lit(target).alias("target"), "date_time", F.col("label").alias("actual"),
                                            "prediction", "mae_valid", "mae_baseline")
