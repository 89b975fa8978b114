"""Keyed table changes expressed as joins and aggregates: upsert, change batches, update/delete.

Plain Parquet has no MERGE, so every operator returns the new state as a DataFrame and the
jobs write it as a new snapshot. Change batches are settled with per-key aggregates
(``max`` by sequence number), which Spark pre-aggregates map-side, so a key that receives a
large share of all changes is reduced before the shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(existing: DataFrame, batch: DataFrame, key: Sequence[str], supplied: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Insert or update ``batch`` rows on ``key``.

    For keys in both, the ``supplied`` columns come from the batch (a NULL overwrites) and the
    other columns survive; keys only in the batch take the batch row; other keys are unchanged.
    Both inputs must already hold one row per key.
    """
    e = existing.select(*columns, F.lit(True).alias("_in_e"))
    b = batch.select(*columns, F.lit(True).alias("_in_b"))
    j = e.alias("e").join(b.alias("b"), list(key), "full_outer")
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
        elif c in supplied:
            out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        else:
            out.append(F.when(F.col("e._in_e"), F.col(f"e.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return j.select(*out)


FIELDS = ("value", "comment")
APPLIED_OPS = ("insert", "update", "delete")


def change_events(changes: DataFrame, key: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Changes as events that can be settled in any order and grouping.

    ``changes`` has ``seq``, ``op``, ``set_fields`` and the fields. A delete and an insert write
    every field (NULL where not supplied), an update only the supplied ones. Unknown ops (after
    trimming and lower-casing) are dropped.
    """
    op = F.lower(F.trim(F.col("op")))
    writes = {f: F.coalesce(F.array_contains("set_fields", f), F.lit(False)) for f in fields}
    kept = changes.where(op.isin(*APPLIED_OPS))
    return kept.select(*key, F.struct("seq", (op != "delete").alias("alive")).alias("last"), *[
        F.when((op != "update") | w, F.struct("seq", F.when((op != "delete") & w, F.col(f)).alias("v"))).alias(f)
        for f, w in writes.items()])


def row_events(rows: DataFrame, key: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Rows that no change has touched yet, as events before every change."""
    seq = F.lit(None).cast("bigint").alias("seq")
    return rows.select(*key, F.struct(seq, F.lit(True).alias("alive")).alias("last"),
                       *[F.struct(seq, F.col(f).alias("v")).alias(f) for f in fields])


def settle(events: DataFrame, key: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """One event per key: the newest write of each field and the newest change of the row.

    Settled events are events again, so batches may arrive late, repeat or be split at will.
    """
    return events.groupBy(*key).agg(*[F.max(c).alias(c) for c in ("last", *fields)])


def live_rows(settled: DataFrame, key: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """The rows that settled events leave, with ``last_seq``."""
    return settled.where("last.alive").select(*key, *[F.col(f"{f}.v").alias(f) for f in fields],
                                              F.col("last.seq").alias("last_seq"))


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str],
                  fields: Sequence[str] = FIELDS) -> DataFrame:
    """Apply an ordered batch of inserts, updates and deletes to a table with one row per key.

    Per key, in ``seq`` order: delete removes the row; insert sets the supplied fields and NULLs
    the rest; update overwrites the supplied fields of an existing row and acts as insert on an
    absent key. Adds ``last_seq``. Takes one aggregate and no join.
    """
    events = row_events(base, key, fields).unionByName(change_events(changes, key, fields))
    return live_rows(settle(events, key, fields), key, fields)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (a NULL condition keeps the row)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_or_insert(df: DataFrame, key_values: dict, sets: dict, columns: Sequence[str]) -> DataFrame:
    """Set ``sets`` on the row matching ``key_values`` exactly; insert it when nothing matches.

    A NULL never matches. An inserted row has the key, the set values and NULL elsewhere.
    """
    match = F.lit(True)
    for c, v in key_values.items():
        match = match & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    updated = df.select(*[F.when(match, F.lit(sets[c])).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
                          if c in sets else F.col(c) for c in columns])
    spark = df.sparkSession
    values = {**key_values, **sets}
    row = spark.range(1).select(*[F.lit(values.get(c)).cast(df.schema[c].dataType).alias(c) for c in columns])
    missing = row.join(df.select(*key_values.keys()), list(key_values.keys()), "left_anti")
    return updated.unionByName(missing.select(*columns))
