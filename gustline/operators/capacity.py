"""Installed capacity: latest positive value, restating output, bounding forecasts.

Capacity tables hold one row per kind, area and month, so they stay small next to any series
and Spark's size-checked broadcast join (``autoBroadcastJoinThreshold``) ships them to tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.values import clip, round_half_up


def latest_capacity(capacity: DataFrame) -> DataFrame:
    """Per (kind, area): the greatest (year, month) with mw > 0 and its mw; else mw 0, no month."""
    pos = F.col("mw") > 0
    best = F.max_by(F.when(pos, F.struct("year", "month", "mw")), F.when(pos, F.struct("year", "month")))
    return (capacity.groupBy("kind", "area").agg(best.alias("_b"))
            .select("kind", "area", F.col("_b.year").alias("year"), F.col("_b.month").alias("month"),
                    F.coalesce(F.col("_b.mw"), F.lit(0.0)).alias("latest_mw")))


def rescale(series: DataFrame, capacity: DataFrame, kind_col: str = "measure", digits: int = 4) -> DataFrame:
    """Add ``value_rescaled`` = value × latest / that month's capacity, where both are positive."""
    latest = latest_capacity(capacity).select(F.col("kind").alias(kind_col), "area",
                                              F.col("latest_mw").alias("_latest"))
    month = (capacity.where(F.col("mw").isNotNull()).select("kind", "area", "year", "month", "mw").distinct()
             .select(F.col("kind").alias(kind_col), "area", F.col("year").alias("_y"),
                     F.col("month").alias("_m"), F.col("mw").alias("_month_mw")))
    s = series.withColumn("_y", F.year("date_time")).withColumn("_m", F.month("date_time"))
    j = s.join(latest, [kind_col, "area"], "left").join(month, [kind_col, "area", "_y", "_m"], "left")
    ok = (F.col("_month_mw") > 0) & (F.col("_latest") > 0)
    scaled = round_half_up(F.col("value") * F.col("_latest") / F.col("_month_mw"), digits)
    return j.withColumn("value_rescaled", F.when(ok, scaled).otherwise(F.col("value"))) \
        .drop("_y", "_m", "_latest", "_month_mw")


def bound(df: DataFrame, capacity: DataFrame, value: str, kind_col: str, out: str,
          share: float = 0.98) -> DataFrame:
    """Clip ``value`` to [0, share × latest positive capacity]; no upper bound without one."""
    latest = latest_capacity(capacity).where(F.col("latest_mw") > 0) \
        .select(F.col("kind").alias(kind_col), "area", (F.col("latest_mw") * share).alias("_cap"))
    j = df.join(latest, [kind_col, "area"], "left")
    return j.withColumn(out, clip(F.col(value), 0.0, F.col("_cap"))).drop("_cap")
