"""Streaming jobs: the final tables equal the batch results whatever the batch grouping, and a
restart with the same checkpoint resumes without losing or repeating input."""

from __future__ import annotations

import os

import pytest
from gustline.operators import tables as table_ops
from gustline.plans.common import labels


def split_table(spark, data_dir, table, dest, parts):
    """Write the table as ``parts`` shuffled files so the stream sees several batches."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    os.makedirs(dest, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(f"{dest}/part{i:02d}")
    return dest


def stage_files(spark, src, dest, names):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        for f in os.listdir(f"{src}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{n}/{f}", f"{dest}/{n}-{f}")


def test_late_update_fills_a_field_that_no_later_change_wrote(spark):
    # Made-up changes: the later one sets value, the earlier one, arriving second, sets comment and value.
    schema = "k string, seq bigint, op string, set_fields array<string>, value double, comment string"
    late = spark.createDataFrame([("a", 3, "update", ["value", "comment"], 1.0, "late")], schema)
    first = spark.createDataFrame([("a", 5, "update", ["value"], 9.0, None)], schema)
    state = table_ops.settle(table_ops.change_events(first, ["k"]), ["k"])
    state = table_ops.settle(state.unionByName(table_ops.change_events(late, ["k"])), ["k"])
    assert [tuple(r) for r in table_ops.live_rows(state, ["k"]).collect()] == [("a", 9.0, "late", 5)]
