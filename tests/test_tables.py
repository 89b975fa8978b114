"""Keyed table changes against brute-force folds, and idempotence of the snapshot jobs."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from gustline.operators import tables as table_ops
from gustline.plans import publishing as pub
from gustline.sources import tables
from gustline.sources.tables import FORECAST_KEY

KEY = tuple(FORECAST_KEY)


def brute_force_changes(data_dir: str):
    con = duckdb.connect()
    base = con.execute(f"""
        SELECT area, target, market, date_time, version, value, comment
        FROM read_parquet('{data_dir}/power_forecast.parquet')
        QUALIFY row_number() OVER (PARTITION BY area, target, market, date_time, version
                                   ORDER BY update_time DESC, forecast_id DESC) = 1""").fetchall()
    changes = con.execute(f"""
        SELECT area, target, market, date_time, version, seq, op, set_fields, value, comment
        FROM read_parquet('{data_dir}/forecast_change.parquet') ORDER BY seq""").fetchall()
    state = {r[:5]: {"value": r[5], "comment": r[6], "last_seq": None} for r in base}
    for *key, seq, op, fields, value, comment in changes:
        key = tuple(key)
        op = (op or "").strip().lower()
        fields = fields or []
        supplied = {"value": value, "comment": comment}
        if op == "delete":
            state.pop(key, None)
        elif op == "insert" or (op == "update" and key not in state):
            state[key] = {f: (supplied[f] if f in fields else None) for f in ("value", "comment")}
            state[key]["last_seq"] = seq
        elif op == "update":
            for f in fields:
                if f in supplied:
                    state[key][f] = supplied[f]
            state[key]["last_seq"] = seq
    return [(*k, v["value"], v["comment"], v["last_seq"]) for k, v in state.items()]


@pytest.mark.parametrize("which", ["sf01", "odd", "tiny"])
def test_apply_forecast_changes_matches_sequential_fold(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in pub.apply_forecast_changes(spark, data_dir).collect()]
    assert_same_rows(got, brute_force_changes(data_dir))


def test_apply_changes_edge_cases(spark):
    # Made-up keys and changes covering delete-then-update, update on an absent key,
    # an ignored op and a supplied NULL.
    schema = "k string, value double, comment string"
    base = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), ("c", 3.0, None)], schema)
    ch = spark.createDataFrame([
        ("a", 1, "delete", [], None, None),
        ("a", 2, " Update", ["comment"], None, "new"),
        ("b", 3, "merge", ["value"], 9.0, None),
        ("c", 4, "update", ["value"], None, None),
        ("d", 5, "update", ["value"], 7.0, "ignored"),
        ("d", 6, "UPDATE", ["comment"], None, "kept"),
        ("e", 7, "insert", ["value"], 5.0, "dropped"),
        ("e", 8, "delete", [], None, None),
    ], "k string, seq bigint, op string, set_fields array<string>, value double, comment string")
    got = {r["k"]: (r["value"], r["comment"], r["last_seq"])
           for r in table_ops.apply_changes(base, ch, ["k"]).collect()}
    assert got == {"a": (None, "new", 2), "b": (2.0, "y", None), "c": (None, None, 4), "d": (7.0, "kept", 6)}


def test_upsert_twice_is_idempotent(spark, sf01, tmp_path):
    once = pub.upsert_published_forecast(spark, sf01, out_dir=str(tmp_path / "a"))
    raw = tables.forecasts(spark, sf01)
    t = dt.datetime.combine(raw.agg(F.max("version")).first()[0], dt.time())
    from gustline.operators.versions import latest_forecasts
    batch = latest_forecasts(raw.where(F.col("update_time") >= F.lit(t)))
    twice = table_ops.upsert(once, batch, FORECAST_KEY, ["data_version", "update_time", "value", "comment"],
                             tables.FORECAST_COLUMNS)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_append_fails_on_unknown_column(spark, sf01, tmp_path):
    path = str(tmp_path / "t")
    tables.forecasts(spark, sf01).limit(5).write.parquet(path)
    bad = tables.forecasts(spark, sf01).limit(2).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        pub.append_by_name(spark, bad, path)


def test_wide_publishing_appends_to_one_table(spark, tiny, tmp_path):
    from gustline.plans import publishing

    rows = [publishing.publish_forecast_wide(spark, tiny, task_name=name, out_dir=str(tmp_path)).count() for name in ("first", "second")]
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.count() == sum(rows) and {r.task for r in table.select("task").distinct().collect()} == {"first", "second"}
