"""Caller extension points and small table utilities: table hooks, per-series pandas code, top
samples, union of parts, and dropping columns that hold a NULL."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def apply_hook(df: DataFrame, fn: Callable[..., DataFrame] | None, *args, **kwargs) -> DataFrame:
    """A caller's table-to-table function applied after a read (``df.transform``)."""
    return df if fn is None else df.transform(fn, *args, **kwargs)


def per_series(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Run a caller's pandas function once per series (``groupBy(keys).applyInPandas``).

    Arrow moves each series to a Python worker in batches; keep it for logic Spark cannot
    express, since a series is held whole in one task.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def top_samples(df: DataFrame, keys: Sequence[str], n: int, order: Column | str | None = None,
                mode: str = "highest", seed: int = 42) -> DataFrame:
    """The ``n`` highest, lowest or seeded-random rows per key (``row_number`` per key)."""
    if mode == "random":
        o = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    else:
        c = F.col(order) if isinstance(order, str) else order
        o = c.desc() if mode == "highest" else c.asc()
    w = Window.partitionBy(*keys).orderBy(o) if keys else Window.partitionBy(F.lit(1)).orderBy(o)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def union_parts(parts: Sequence[DataFrame], distinct_keys: Sequence[str] | None = None) -> DataFrame:
    """Union of per-city, per-lead or per-issue parts by column name (missing columns NULL),
    optionally reduced to distinct keys."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*distinct_keys).distinct() if distinct_keys else out


def drop_null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the columns that hold any NULL: one null-count aggregate, then a projection."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return df.drop(*[c for c in cols if counts[c] > 0])
