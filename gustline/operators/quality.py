"""Label quality rules for metered wind and solar output.

Each rule adds one boolean column to a series frame keyed by ``keys`` and ordered by ``time``;
flags are never NULL. The power-curve rule needs a coefficient per area, fitted as the median
of output over cubed wind speed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.operators.quantiles import exact_quantiles

SERIES_KEY = ["market", "measure", "area"]


def negative(value: Column) -> Column:
    return F.coalesce(value < 0, F.lit(False))


def jumps(df: DataFrame, keys: Sequence[str], time: str, value: str, limit: float = 3000.0) -> Column:
    """|value − previous row's value| > limit; the first row of a series is never flagged."""
    prev = F.lag(value, 1).over(Window.partitionBy(*keys).orderBy(time))
    return F.coalesce(F.abs(F.col(value) - prev) > limit, F.lit(False))


def frozen(df: DataFrame, keys: Sequence[str], time: str, value: str, window: int = 12,
           floor: float = 100.0, min_rows: int = 1) -> Column:
    """value > floor and every value of the trailing ``window`` rows (fewer at the start) equal.

    Equality is tested as min == max, which is exact for decimals where a float deviation
    test is not. ``min_rows`` > 1 leaves rows whose trailing window is shorter unflagged.
    """
    w = Window.partitionBy(*keys).orderBy(time).rowsBetween(-(window - 1), Window.currentRow)
    same = F.min(value).over(w) == F.max(value).over(w)
    enough = F.count(F.lit(1)).over(w) >= min_rows
    return F.coalesce((F.col(value) > floor) & same & enough, F.lit(False))


def power_coefficient(usable: DataFrame, key: str = "area", exact: bool = True,
                      min_rows: int = 100, accuracy: int = 10000) -> DataFrame:
    """k = median of value / v³ per key over usable rows; NULL below ``min_rows`` rows.

    ``exact`` uses the exact median (mean of the two middle values); otherwise an approximate
    percentile whose rank error is about 1 / ``accuracy`` of the row count.
    """
    ratio = F.col("value") / F.pow(F.col("v"), 3)
    if exact:
        fitted = exact_quantiles(usable, [key], ratio, [0.5]).select(key, F.col("n").alias("n_usable"), F.col("quantiles")[0].alias("_k"))
    else:
        fitted = usable.groupBy(key).agg(F.count(F.lit(1)).alias("n_usable"), F.percentile_approx(ratio, 0.5, accuracy).alias("_k"))
    return fitted.select(key, "n_usable", F.when(F.col("n_usable") >= min_rows, F.col("_k")).alias("k"))


def usable_for_curve(df: DataFrame, v: str = "v", value: str = "value",
                     v_min: float = 3.0, v_max: float = 25.0) -> DataFrame:
    return df.where(F.col(v).between(v_min, v_max) & (F.col(value) > 0))


def power_curve(value: Column, v: Column, k: Column, cap: Column | None,
                high: float = 3.5, high_v: float = 6.0, low_v: float = 5.0, low_floor: float = 100.0) -> Column:
    """Output far above or below min(k·v³, capacity); no flag without v or without k."""
    expected = k * F.pow(v, 3)
    if cap is not None:
        expected = F.when(cap.isNotNull() & (cap < expected), cap).otherwise(expected)
    inf = expected <= 0
    r = value / expected
    above = (inf | (r > high)) & (v > high_v)
    below = (~inf) & (r < 1.0 / high) & (v > low_v) & (value > low_floor)
    return F.coalesce(v.isNotNull() & k.isNotNull() & (above | below), F.lit(False))


def night_output(value: Column, radiation: Column, rad_max: float = 1.0, floor: float = 50.0) -> Column:
    return F.coalesce((radiation < rad_max) & (value > floor), F.lit(False))
