"""Smoothing filters over ordered series as native window and array expressions.

Filter weights are computed once on the driver (a few dozen numbers) and embedded as literal
arrays; each row gathers its neighbours with a bounded window frame and combines them with a
SQL ``aggregate`` over the weight positions, so the work stays inside whole-stage code and no
Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gaussian_weights(sigma: float = 4.0, truncate: float = 4.0) -> list[float]:
    """Normalised Gaussian weights for offsets −r..r with r = round(truncate · sigma)."""
    r = int(truncate * sigma + 0.5)
    w = [math.exp(-0.5 * (k / sigma) ** 2) for k in range(-r, r + 1)]
    s = sum(w)
    return [x / s for x in w]


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def gaussian_smooth(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                    sigma: float = 4.0, upper_share: float = 1.05) -> DataFrame:
    """Gaussian filter of ``value`` along each series with mirrored edges, then clipped.

    Positions outside the series are reflected with the edge value repeated
    (… v1 v0 | v0 v1 … vn | vn vn−1 …), repeatedly for series shorter than the kernel. The
    result is clipped to [0, upper_share × the series maximum].
    """
    w = gaussian_weights(sigma)
    r = (len(w) - 1) // 2
    part = Window.partitionBy(*keys)
    ordered = part.orderBy(order)
    frame = ordered.rowsBetween(-r, r)
    staged = df.select("*", (F.row_number().over(ordered) - 1).alias("_pos"),
                       F.count(F.lit(1)).over(part).alias("_n"),
                       F.max(value).over(part).alias("_max"),
                       F.collect_list(F.col(value)).over(frame).alias("_vals"))
    # The frame starts at max(0, pos − r); reflected indexes always land inside it.
    expr = F.expr(f"""
        aggregate(sequence(0, {2 * r}), CAST(0 AS DOUBLE), (acc, t) ->
          acc + element_at(_w, t + 1) * element_at(_vals,
            CAST(CASE WHEN pmod(_pos + t - {r}, 2 * _n) >= _n THEN 2 * _n - 1 - pmod(_pos + t - {r}, 2 * _n)
                      ELSE pmod(_pos + t - {r}, 2 * _n) END - greatest(_pos - {r}, 0) + 1 AS INT)))""")
    smoothed = staged.withColumn("_w", _lit_array(w)).withColumn("_s", expr)
    hi = F.col("_max") * upper_share
    clipped = F.when(F.col("_s") < 0, F.lit(0.0)).when(F.col("_s") > hi, hi).otherwise(F.col("_s"))
    return smoothed.withColumn(out, clipped).drop("_pos", "_n", "_max", "_vals", "_w", "_s")


def savgol_matrix(window: int = 11, order: int = 2) -> np.ndarray:
    """Least-squares projection matrix H: H[i] · y is the fitted polynomial at position i."""
    x = np.arange(window, dtype=float) - (window - 1) / 2
    v = np.vander(x, order + 1, increasing=True)
    return v @ np.linalg.pinv(v)


def savgol_smooth(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  window: int = 11, poly: int = 2) -> DataFrame:
    """Savitzky-Golay filter within each ``keys`` group, rows in ``order``.

    Groups with fewer than ``window`` rows are returned unchanged. Interior rows take the
    centred fit; the first and last ``window // 2`` rows take the fit of the first or last
    window at their positions. Results are floored at 0.
    """
    h = savgol_matrix(window, poly)
    half = window // 2
    part = Window.partitionBy(*keys)
    ordered = part.orderBy(order)
    span = window - 1
    staged = df.select("*", (F.row_number().over(ordered) - 1).alias("_pos"),
                       F.count(F.lit(1)).over(part).alias("_n"),
                       F.collect_list(F.col(value)).over(ordered.rowsBetween(-span, span)).alias("_vals"))
    mat = F.array(*[_lit_array(row) for row in h])
    base = (F.when(F.col("_pos") < half, F.lit(0))
            .when(F.col("_pos") >= F.col("_n") - half, F.col("_n") - window)
            .otherwise(F.col("_pos") - half))
    staged = staged.withColumn("_H", mat).withColumn("_base", base.cast("int")) \
        .withColumn("_row", (F.col("_pos") - F.col("_base")).cast("int"))
    expr = F.expr(f"""
        aggregate(sequence(0, {window - 1}), CAST(0 AS DOUBLE), (acc, t) ->
          acc + element_at(element_at(_H, _row + 1), t + 1)
              * element_at(_vals, CAST(_base + t - greatest(_pos - {span}, 0) + 1 AS INT)))""")
    fitted = F.when(expr < 0, F.lit(0.0)).otherwise(expr)
    res = staged.withColumn(out, F.when(F.col("_n") >= window, fitted).otherwise(F.col(value)))
    return res.drop("_pos", "_n", "_vals", "_H", "_base", "_row")
