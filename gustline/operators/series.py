"""Ordered per-series operators: lags, fills, interpolation by position, de-accumulation.

Every operator takes the series key columns and the ordering column explicitly and works
within ``Window.partitionBy(keys).orderBy(order)``. Look-ahead values come from descending
*running* frames, never from frames that reach UNBOUNDED FOLLOWING, which Spark would
recompute for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def _running(keys, order, descending=False, include_current=True):
    o = F.col(order).desc() if descending else F.col(order).asc()
    end = Window.currentRow if include_current else -1
    return Window.partitionBy(*keys).orderBy(o).rowsBetween(Window.unboundedPreceding, end)


def add_positions(df: DataFrame, keys: Sequence[str], time: str, position: str = "_i", size: str = "_n") -> DataFrame:
    """Add each row's place in its series, from 0, and the series' number of rows, without a task per series.

    Rows are counted by day first; a row's place is that of its day plus its rank within the day.
    """
    day = [*keys, "_day"]
    dated = df.withColumn("_day", F.to_date(time))
    series_days = Window.partitionBy(*keys)
    days = (dated.groupBy(*day).agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_before", F.sum("_rows").over(series_days.orderBy("_day")) - F.col("_rows"))
            .withColumn(size, F.sum("_rows").over(series_days)).drop("_rows"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*day).orderBy(time)) - 1
    return _join_same(dated, days, day).withColumn(position, place).drop("_day", "_before")


def _join_same(rows: DataFrame, others: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the columns of ``others`` to rows with the same ``names``, where NULLs are the same too."""
    found = others.withColumnsRenamed({name: f"_of_{name}" for name in names})
    same = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in names]
    return rows.join(found, same).drop(*[f"_of_{name}" for name in names])


def _point(position: str | Column, value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.isNotNull(), F.struct((F.col(position) if isinstance(position, str) else position).alias("p"), value.alias("v")))


def _points_by_block(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], block_days: int) -> DataFrame:
    """Add ``_pos``, and for each column the last known point up to the row (``_b_``) and the next one from it on (``_a_``).

    Series are cut into blocks of days. A first pass reduces each block to its number of rows and its
    first and last known points; these few rows carry positions and values from block to block.
    """
    block = [*keys, "_block"]
    days = F.datediff(F.to_date(order), F.lit("2000-01-01").cast("date"))
    staged = df.withColumn("_block", F.floor(days / block_days)).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*block).orderBy(order)).cast("long"))
    edges = staged.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows"), *[
        edge(_point("_r", c)).alias(f"_{name}_{c}") for c in columns for name, edge in (("first", F.min), ("last", F.max))])
    edges = edges.withColumn("_before", F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block")) - F.col("_rows")).drop("_rows")

    def shifted(point: Column) -> Column:
        return _point(point["p"] + F.col("_before"), point["v"])

    earlier = {f"_last_{c}": F.last(shifted(F.col(f"_last_{c}")), ignorenulls=True).over(_running(keys, "_block", False, False)) for c in columns}
    later = {f"_first_{c}": F.last(shifted(F.col(f"_first_{c}")), ignorenulls=True).over(_running(keys, "_block", True, False)) for c in columns}
    rows = _join_same(staged, edges.withColumns(earlier | later), block)
    inside = {}
    for c in columns:
        known = _point("_r", c)
        inside[f"_b_{c}"] = F.coalesce(shifted(F.last(known, ignorenulls=True).over(_running(block, order))), F.col(f"_last_{c}"))
        inside[f"_a_{c}"] = F.coalesce(shifted(F.last(known, ignorenulls=True).over(_running(block, order, True))), F.col(f"_first_{c}"))
    return rows.withColumns(inside).withColumn("_pos", F.col("_r") + F.col("_before")).drop(
        "_block", "_r", "_before", *earlier, *later)


def last_before(c: str, keys, order, include_current=True) -> Column:
    """Last non-NULL value at (or strictly before) each row."""
    return F.last(F.col(c), ignorenulls=True).over(_running(keys, order, False, include_current))


def first_after(c: str, keys, order, include_current=True) -> Column:
    """First non-NULL value at (or strictly after) each row."""
    return F.last(F.col(c), ignorenulls=True).over(_running(keys, order, True, include_current))


def fill_edges(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
               default: float | None = 0.0, block_days: int | None = None) -> DataFrame:
    """Fill NULLs forward, then backward, then with ``default``.

    With ``block_days`` a series is filled in blocks of so many days, so that no task holds all of it.
    """
    last = F.lit(default).cast("double")
    if block_days is None:
        return df.withColumns({c: F.coalesce(F.col(c), last_before(c, keys, order), first_after(c, keys, order), last) for c in columns})
    staged = _points_by_block(df, keys, order, columns, block_days)
    filled = staged.withColumns({c: F.coalesce(F.col(c), F.col(f"_b_{c}")["v"], F.col(f"_a_{c}")["v"], last) for c in columns})
    return filled.select(*df.columns)


def interpolate_by_position(df: DataFrame, keys: Sequence[str], order: str,
                            columns: Sequence[str], block_days: int | None = None) -> DataFrame:
    """Linear interpolation over row position inside each series.

    NULLs between two values are linear in row number; leading NULLs stay NULL; trailing NULLs
    take the last value. ``block_days`` as in :func:`fill_edges`.
    """
    if block_days is None:
        staged = df.withColumn("_pos", F.row_number().over(_asc(keys, order)))
        anchors = {}
        for c in columns:
            anchors[f"_b_{c}"] = F.last(_point("_pos", c), ignorenulls=True).over(_running(keys, order))
            anchors[f"_a_{c}"] = F.last(_point("_pos", c), ignorenulls=True).over(_running(keys, order, True))
        staged = staged.withColumns(anchors)
    else:
        staged = _points_by_block(df, keys, order, columns, block_days)
    outs = {}
    for c in columns:
        b, a = F.col(f"_b_{c}"), F.col(f"_a_{c}")
        outs[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                   .when(b.isNull(), F.lit(None).cast("double"))
                   .when(a.isNull(), b["v"])
                   .otherwise(b["v"] + (a["v"] - b["v"]) * (F.col("_pos") - b["p"]) / (a["p"] - b["p"])))
    return staged.withColumns(outs).select(*df.columns)


def add_lags(df: DataFrame, keys: Sequence[str], order: str, column: str,
             lags: Sequence[int], prefix: str = "lag_", block_rows: int | None = None) -> DataFrame:
    """``lag_k`` = the value ``k`` rows earlier in the series, all in one projection.

    With ``block_rows`` a series is cut into blocks of so many rows (the longest lag at least). The
    last rows of a block also go to the next one, so that no task holds a whole series.
    """
    if block_rows is None:
        w = _asc(keys, order)
        return df.withColumns({f"{prefix}{k}": F.lag(column, k).over(w) for k in lags})
    size, margin = max(block_rows, *lags), max(lags)
    placed = add_positions(df, keys, order, "_p", "_s").withColumn("_own", F.floor(F.col("_p") / size))
    own = F.struct(F.col("_own").alias("_block"), F.lit(False).alias("_guest"))
    guest = F.struct((F.col("_own") + 1).alias("_block"), F.lit(True).alias("_guest"))
    sent = placed.select("*", F.inline(F.when(F.col("_p") % size >= size - margin, F.array(own, guest)).otherwise(F.array(own))))
    w = Window.partitionBy(*keys, "_block").orderBy("_p")
    lagged = sent.withColumns({f"{prefix}{k}": F.lag(column, k).over(w) for k in lags}).where("NOT _guest")
    return lagged.select(*df.columns, *[f"{prefix}{k}" for k in lags])



def deaccumulate(df: DataFrame, keys: Sequence[str], order: str, column: str,
                 factor: float = 1.0) -> Column:
    """(x − previous x) / factor; the first row, or one after a NULL, gives x / factor."""
    prev = F.lag(column, 1).over(_asc(keys, order))
    return (F.col(column) - F.coalesce(prev, F.lit(0.0))) / F.lit(float(factor))


def extrapolate_last(df: DataFrame, keys: Sequence[str], order: str, column: str) -> DataFrame:
    """Replace the last row of each series by 2·y[n−1] − y[n−2], from the two rows before it."""
    w = _asc(keys, order)
    is_last = F.lead(order, 1).over(w).isNull()
    ext = 2 * F.lag(column, 1).over(w) - F.lag(column, 2).over(w)
    has_prev = F.lag(order, 1).over(w).isNotNull()
    return df.withColumn(column, F.when(is_last & has_prev, ext).otherwise(F.col(column)))
