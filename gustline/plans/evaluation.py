"""Scoring published forecasts against the day-ahead actuals.

A pair is a latest published forecast row of lead ``lead`` days (version = valid date − lead)
with a value, matched to the newest parsed day-ahead label of the same area and measure =
target that ends 15 minutes after the forecast interval starts. All metrics are single
``groupBy`` aggregates over the pairs; quantile edges are one exact (or approximate) percentile
aggregate per series joined back as a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.timefn import minus_minutes
from gustline.operators.versions import latest_forecasts
from gustline.operators.quantiles import exact_quantiles
from gustline.plans.common import labels
from gustline.plans.model_prep import band_weight
from gustline.plans.sqlparts import FORECAST_LATEST, MARKET_PARSED, PAIRS, with_clause
from gustline.sources import tables

SERIES = ["area", "target"]
QUANTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead labels keyed by interval start: (area, target, date_time, a)."""
    return (labels(spark, data_dir, ["day_ahead"], None, drop_null=True)
            .select("area", F.col("measure").alias("target"),
                    minus_minutes("date_time", 15).alias("date_time"), F.col("value").alias("a")))


def forecast_pairs(spark: SparkSession, data_dir: str, lead: int | None = 1) -> DataFrame:
    """(area, target, date_time, lead, f, a) for forecasts of ``lead`` days (all leads if None)."""
    lp = latest_forecasts(tables.forecasts(spark, data_dir)).where(F.col("value").isNotNull())
    lead_col = F.datediff(F.to_date("date_time"), F.col("version"))
    lp = lp.withColumn("lead", lead_col)
    if lead is not None:
        lp = lp.where(F.col("lead") == lead)
    return lp.select("area", "target", "date_time", "lead", F.col("value").alias("f")) \
        .join(actuals(spark, data_dir), ["area", "target", "date_time"])


def _e() -> Column:
    return F.col("f") - F.col("a")


def floored_mean_accuracy(floor: float = 1000.0) -> Column:
    """1 − mean(|F − A| / A) after raising both forecast and actual to ``floor``."""
    f, a = F.greatest(F.col("f"), F.lit(floor)), F.greatest(F.col("a"), F.lit(floor))
    return 1 - F.avg(F.abs(f - a) / a)


def denominator_floored_accuracy(floor: float = 1000.0) -> Column:
    """1 − mean(|e| / max(a, floor)); only the denominator is floored."""
    return 1 - F.avg(F.abs(_e()) / F.greatest(F.col("a"), F.lit(floor)))


def metric_map() -> dict[str, Column]:
    """Named aggregate columns of the error metrics over pairs."""
    e = _e()
    sst = F.var_pop("a") * F.count(F.lit(1))
    r2 = F.when(sst <= 1e-8, F.lit(0.0)).otherwise(1 - F.sum(e * e) / sst)
    return {"n": F.count(F.lit(1)), "bias": F.avg(e), "mae": F.avg(F.abs(e)), "rmse": F.sqrt(F.avg(e * e)),
            "r2": r2, "sd_pred": F.stddev_pop("f"), "sd_actual": F.stddev_pop("a"),
            "accuracy": denominator_floored_accuracy()}


def metric_columns(names=("n", "bias", "mae", "rmse", "r2", "sd_pred", "sd_actual", "accuracy")) -> list[Column]:
    m = metric_map()
    return [m[n].alias(n) for n in names]


def floored_accuracy(spark: SparkSession, data_dir: str, lead: int = 1, floor: float = 1000.0) -> DataFrame:
    """Accuracy after raising forecast and actual to the floor, per area and target."""
    return forecast_pairs(spark, data_dir, lead).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), floored_mean_accuracy(floor).alias("accuracy"))


FLOORED_ACCURACY_SQL = with_clause(PAIRS) + """
SELECT area, target, count(*) AS n, 1 - avg(abs(greatest(f, 1000) - greatest(a, 1000)) / greatest(a, 1000)) AS accuracy
FROM pairs GROUP BY area, target"""


def error_metrics(spark: SparkSession, data_dir: str, lead: int = 1) -> DataFrame:
    """Bias, MAE, RMSE, R², spreads and floored-denominator accuracy per area and target."""
    return forecast_pairs(spark, data_dir, lead).groupBy(*SERIES).agg(*metric_columns())


METRICS_SQL = """count(*) AS n, avg(f - a) AS bias, avg(abs(f - a)) AS mae, sqrt(avg((f - a) * (f - a))) AS rmse,
  CASE WHEN var_pop(a) * count(*) <= 1e-8 THEN 0.0 ELSE 1 - sum((f - a) * (f - a)) / (var_pop(a) * count(*)) END AS r2,
  stddev_pop(f) AS sd_pred, stddev_pop(a) AS sd_actual, 1 - avg(abs(f - a) / greatest(a, 1000)) AS accuracy"""

ERROR_METRICS_SQL = with_clause(PAIRS) + f"SELECT area, target, {METRICS_SQL} FROM pairs GROUP BY area, target"


def _quantile_bins(pairs: DataFrame, exact: bool, accuracy: int = 10000) -> DataFrame:
    if exact:
        edges = exact_quantiles(pairs, SERIES, "a", QUANTILES, "_edges").drop("n")
    else:
        cuts = F.percentile_approx(F.col("a"), F.array(*[F.lit(q) for q in QUANTILES]), accuracy)
        edges = pairs.groupBy(*SERIES).agg(cuts.alias("_edges"))
    j = pairs.join(edges, SERIES)
    e = F.col("_edges")
    bin_ = F.when(F.col("a") <= e[1], 1)
    for b in range(2, 6):
        bin_ = bin_.when(F.col("a") <= e[b], b)
    bin_ = bin_.otherwise(5)
    binned = j.withColumn("bin", bin_.cast("int"))
    return binned.groupBy(*SERIES, "bin").agg(
        F.first(e[F.col("bin") - 1]).alias("lower"), F.first(e[F.col("bin")]).alias("upper"),
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(_e())).alias("mae"))


def error_by_quantile(spark: SparkSession, data_dir: str, lead: int = 1) -> DataFrame:
    """Count and MAE in five exact quantile bins of the actual value, (lower, upper] edges."""
    return _quantile_bins(forecast_pairs(spark, data_dir, lead), exact=True)


def approx_error_by_quantile(spark: SparkSession, data_dir: str, lead: int = 1, accuracy: int = 10000) -> DataFrame:
    """As :func:`error_by_quantile` with approximate edges (rank error about n / accuracy)."""
    return _quantile_bins(forecast_pairs(spark, data_dir, lead), exact=False, accuracy=accuracy)


ERROR_BY_QUANTILE_SQL = with_clause(PAIRS, """
q AS (SELECT area, target, quantile_cont(a, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS e FROM pairs GROUP BY ALL),
b AS (SELECT p.*, q.e, CASE WHEN a <= e[2] THEN 1 WHEN a <= e[3] THEN 2 WHEN a <= e[4] THEN 3 WHEN a <= e[5] THEN 4
      ELSE 5 END AS bin FROM pairs p JOIN q USING (area, target))""") + """
SELECT area, target, bin, any_value(e[bin]) AS lower, any_value(e[bin + 1]) AS upper, count(*) AS n, avg(abs(f - a)) AS mae
FROM b GROUP BY area, target, bin"""


def rolling_backtest(spark: SparkSession, data_dir: str, lead: int = 1, folds: int = 3, share: float = 0.15,
                     out_dir: str | None = None) -> DataFrame:
    """Score the last three adjacent windows of floor(0.15 n) pairs of each series.

    The points (fold, time, actual, forecast, error) and a summary of accuracy over folds
    (mean, sd, min, max) are written beside the result.
    """
    p = forecast_pairs(spark, data_dir, lead)
    w = Window.partitionBy(*SERIES).orderBy("date_time")
    p = p.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*SERIES)))
    width = F.floor(F.col("_n") * share)
    start = F.col("_n") - folds * width
    fold = F.floor((F.col("_i") - start) / width) + 1
    pts = p.where((width > 0) & (F.col("_n") > folds * width) & (F.col("_i") >= start)) \
        .withColumn("fold", fold.cast("int"))
    metrics = metric_columns(("n", "mae", "rmse", "bias", "r2", "accuracy"))
    res = pts.groupBy(*SERIES, "fold").agg(F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time"),
                                           *metrics)
    res = res.select(*SERIES, "fold", "first_time", "last_time", "n", "mae", "rmse", "bias", "r2", "accuracy")
    base = tables.run_dir(out_dir or tables.job_dir(spark, "backtest", data_dir))
    pts.select(*SERIES, "fold", F.col("date_time").alias("timestamp"), F.col("a").alias("actual"),
               F.col("f").alias("predicted"), _e().alias("error")).write.parquet(f"{base}/points")
    res.write.parquet(f"{base}/folds")
    folds_back = spark.read.parquet(f"{base}/folds")
    folds_back.groupBy(*SERIES).agg(F.avg("accuracy").alias("accuracy_mean"), F.stddev_pop("accuracy").alias("accuracy_sd"),
                                    F.min("accuracy").alias("accuracy_min"), F.max("accuracy").alias("accuracy_max"),
                                    F.avg("r2").alias("r2_mean"), F.avg("mae").alias("mae_mean"),
                                    F.avg("rmse").alias("rmse_mean")) \
        .write.parquet(f"{base}/summary")
    return folds_back


ROLLING_BACKTEST_SQL = with_clause(PAIRS, """
p AS (SELECT *, row_number() OVER (PARTITION BY area, target ORDER BY date_time) - 1 AS i,
      count(*) OVER (PARTITION BY area, target) AS n FROM pairs),
q AS (SELECT *, floor(0.15 * n) AS w FROM p),
r AS (SELECT *, CAST(floor((i - (n - 3 * w)) / w) + 1 AS INT) AS fold FROM q WHERE w > 0 AND n > 3 * w AND i >= n - 3 * w)""") + """
SELECT area, target, fold, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS n,
  avg(abs(f - a)) AS mae, sqrt(avg((f - a) * (f - a))) AS rmse, avg(f - a) AS bias,
  CASE WHEN var_pop(a) * count(*) <= 1e-8 THEN 0.0 ELSE 1 - sum((f - a) * (f - a)) / (var_pop(a) * count(*)) END AS r2,
  1 - avg(abs(f - a) / greatest(a, 1000)) AS accuracy
FROM r GROUP BY area, target, fold"""


def daily_errors(spark: SparkSession, data_dir: str, lead: int = 1) -> DataFrame:
    """Per day: mean and max of actual and forecast, MAE and bias."""
    e = _e()
    return forecast_pairs(spark, data_dir, lead).groupBy(*SERIES, F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("a").alias("actual_mean"), F.max("a").alias("actual_max"),
        F.avg("f").alias("pred_mean"), F.max("f").alias("pred_max"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))


DAILY_ERRORS_SQL = with_clause(PAIRS) + """
SELECT area, target, CAST(date_time AS DATE) AS day, count(*) AS n, avg(a) AS actual_mean, max(a) AS actual_max,
  avg(f) AS pred_mean, max(f) AS pred_max, avg(abs(f - a)) AS mae, avg(f - a) AS bias FROM pairs GROUP BY ALL"""


def worst_days(spark: SparkSession, data_dir: str, lead: int = 1, top: int = 10) -> DataFrame:
    """The ``top`` days with the largest daily MAE per area and target (rank 1 is the worst)."""
    d = forecast_pairs(spark, data_dir, lead).groupBy(*SERIES, F.to_date("date_time").alias("day")).agg(
        F.avg(F.abs(_e())).alias("mae"))
    r = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("mae").desc(), F.col("day").asc()))
    return d.withColumn("rank", r).where(F.col("rank") <= top).select(*SERIES, "rank", "day", "mae")


WORST_DAYS_SQL = with_clause(PAIRS, """
d AS (SELECT area, target, CAST(date_time AS DATE) AS day, avg(abs(f - a)) AS mae FROM pairs GROUP BY ALL)""") + """
SELECT area, target, CAST(row_number() OVER (PARTITION BY area, target ORDER BY mae DESC, day) AS INT) AS rank, day, mae
FROM d QUALIFY rank <= 10"""


def business_loss(spark: SparkSession, data_dir: str, lead: int = 1, delta: float = 1000.0) -> DataFrame:
    """Band-weighted Huber loss plus floored MAPE, spread gap and correlation terms, in MW."""
    e = _e()
    huber = F.when(F.abs(e) <= delta, e * e / 2).otherwise(delta * (F.abs(e) - delta / 2))
    g = forecast_pairs(spark, data_dir, lead).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(band_weight(F.col("a")) * huber).alias("_h"),
        F.avg(F.abs(e) / F.greatest(F.col("a"), F.lit(1000.0))).alias("_mape"),
        F.stddev_pop("f").alias("_sp"), F.stddev_pop("a").alias("_sa"), F.covar_pop("f", "a").alias("_cov"))
    gap = F.when(F.col("_sa") == 0, F.lit(0.0)).otherwise(F.pow((F.col("_sp") - F.col("_sa")) / F.col("_sa"), 2))
    corr = F.when((F.col("_sp") == 0) | (F.col("_sa") == 0), F.lit(0.0)).otherwise(
        F.col("_cov") / (F.col("_sp") * F.col("_sa")))
    return g.select(*SERIES, "n", (F.col("_h") + 0.25 * F.col("_mape") + 0.03 * gap + 0.02 * (1 - corr)).alias("loss"))


BUSINESS_LOSS_SQL = with_clause(PAIRS, """
g AS (SELECT area, target, count(*) AS n,
  avg(least(greatest(CASE WHEN a < 2500 THEN 2 WHEN a > 8000 THEN 4 ELSE 1 END, 1), 3)
      * CASE WHEN abs(f - a) <= 1000 THEN (f - a) * (f - a) / 2 ELSE 1000 * (abs(f - a) - 500) END) AS h,
  avg(abs(f - a) / greatest(a, 1000)) AS mape, stddev_pop(f) AS sp, stddev_pop(a) AS sa, covar_pop(f, a) AS cv
  FROM pairs GROUP BY ALL)""") + """
SELECT area, target, n, h + 0.25 * mape + 0.03 * CASE WHEN sa = 0 THEN 0 ELSE pow((sp - sa) / sa, 2) END
  + 0.02 * (1 - CASE WHEN sp = 0 OR sa = 0 THEN 0 ELSE cv / (sp * sa) END) AS loss FROM g"""


def profile_drift(spark: SparkSession, data_dir: str, split_date=None, lead: int = 1) -> DataFrame:
    """Training actuals' level and spread against the scoring period's forecasts, with an alert
    when the forecast spread falls below half the training spread.

    ``split_date`` defaults to the middle of the paired date range.
    """
    p = forecast_pairs(spark, data_dir, lead).withColumn("_day", F.to_date("date_time"))
    if split_date is None:
        r = p.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
        if r["lo"] is None:
            split_date = "1970-01-01"
        else:
            split_date = r["lo"] + (r["hi"] - r["lo"]) / 2
            split_date = split_date.isoformat()
    d = F.lit(str(split_date)).cast("date")
    tr = F.col("_day") < d
    ta = F.when(tr, F.col("a"))
    sf = F.when(~tr, F.col("f"))
    tails = exact_quantiles(p.where(tr), SERIES, "a", [0.05, 0.95], "_p").drop("n")
    g = p.groupBy(*SERIES).agg(
        F.avg(ta).alias("train_mean"), F.stddev_pop(ta).alias("train_sd"), F.min(ta).alias("train_min"),
        F.max(ta).alias("train_max"), F.avg(sf).alias("pred_mean"), F.stddev_pop(sf).alias("pred_sd")).join(tails, SERIES, "left")
    return g.select(*SERIES, "train_mean", "train_sd", "train_min", "train_max",
                    F.col("_p")[0].alias("train_p05"), F.col("_p")[1].alias("train_p95"), "pred_mean", "pred_sd",
                    (F.col("pred_mean") - F.col("train_mean")).alias("mean_shift"),
                    F.when(F.col("train_sd") != 0, F.col("pred_sd") / F.col("train_sd")).alias("sd_ratio"),
                    (F.col("pred_sd") < 0.5 * F.col("train_sd")).alias("alert"))


PROFILE_DRIFT_SQL = with_clause(PAIRS, """
s AS (SELECT min(CAST(date_time AS DATE)) AS lo, max(CAST(date_time AS DATE)) AS hi FROM pairs),
d AS (SELECT CAST(lo + CAST(floor((hi - lo) / 2) AS INT) AS DATE) AS d FROM s),
t AS (SELECT p.*, CAST(p.date_time AS DATE) < d.d AS tr FROM pairs p, d)""") + """
SELECT area, target, avg(a) FILTER (WHERE tr) AS train_mean, stddev_pop(a) FILTER (WHERE tr) AS train_sd,
  min(a) FILTER (WHERE tr) AS train_min, max(a) FILTER (WHERE tr) AS train_max,
  quantile_cont(a, 0.05) FILTER (WHERE tr) AS train_p05, quantile_cont(a, 0.95) FILTER (WHERE tr) AS train_p95,
  avg(f) FILTER (WHERE NOT tr) AS pred_mean, stddev_pop(f) FILTER (WHERE NOT tr) AS pred_sd,
  avg(f) FILTER (WHERE NOT tr) - avg(a) FILTER (WHERE tr) AS mean_shift,
  CASE WHEN stddev_pop(a) FILTER (WHERE tr) <> 0 THEN stddev_pop(f) FILTER (WHERE NOT tr) / stddev_pop(a) FILTER (WHERE tr) END AS sd_ratio,
  stddev_pop(f) FILTER (WHERE NOT tr) < 0.5 * stddev_pop(a) FILTER (WHERE tr) AS alert
FROM t GROUP BY area, target"""


def accuracy_by_lead(spark: SparkSession, data_dir: str, floor: float = 1000.0) -> DataFrame:
    """MAE and floored accuracy of every published lead, to see how accuracy decays with lead."""
    return forecast_pairs(spark, data_dir, None).groupBy(*SERIES, "lead").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(_e())).alias("mae"), floored_mean_accuracy(floor).alias("accuracy"))


ACCURACY_BY_LEAD_SQL = with_clause(FORECAST_LATEST, MARKET_PARSED) + """
SELECT p.area, p.target, CAST(CAST(p.date_time AS DATE) - p.version AS INT) AS lead, count(*) AS n,
  avg(abs(p.value - m.value)) AS mae,
  1 - avg(abs(greatest(p.value, 1000) - greatest(m.value, 1000)) / greatest(m.value, 1000)) AS accuracy
FROM pl p JOIN ml m ON m.market = 'day_ahead' AND m.measure = p.target AND m.area = p.area
  AND m.date_time = p.date_time + INTERVAL 15 MINUTE
WHERE p.value IS NOT NULL AND m.value IS NOT NULL GROUP BY ALL"""
