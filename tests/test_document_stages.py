"""Aggregation stages against the same steps by hand, with NULLs as a document store treats them."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from gustline.sources.documents import aggregate


@pytest.fixture(scope="module")
def documents(spark):
    rows = [("x", 1, [1, None]), ("x", None, []), (None, 5, None), (None, 3, [4]), ("y", None, [None])]
    return spark.createDataFrame(rows, "k string, v int, items array<int>")


@pytest.mark.parametrize("query,expected", [
    ({"k": None}, [3, 5]), ({"v": {"$lt": 4}}, [1, 3]), ({"v": {"$ne": 5}}, [None, None, 1, 3]), ({"k": {"$in": ["y", None]}}, [None, 3, 5]),
    ({"k": {"$nin": ["x"]}}, [None, 3, 5]), ({"$or": [{"v": 1}, {"k": "y"}]}, [None, 1]), ({"k": "x", "v": {"$gte": 1, "$lte": 1}}, [1]), ({}, [None, None, 1, 3, 5]),
])
def test_match(documents, query, expected):
    found = [row.v for row in aggregate(documents, [{"match": query}]).collect()]
    assert sorted(found, key=lambda v: (v is not None, v)) == expected


def test_group_sort_and_limit(documents):
    stages = [{"$group": {"_id": "$k", "total": {"$sum": "$v"}, "mean": {"$avg": "$v"}, "all": {"$push": "$v"}, "n": {"$sum": 1}}}, {"$sort": {"_id": 1}}]
    found = aggregate(documents, stages).collect()
    assert [(r._id, r.total, r.mean, sorted(r["all"], key=str), r.n) for r in found] == [
        (None, 8, 4.0, [3, 5], 2), ("x", 1, 1.0, [1, None], 2), ("y", 0, None, [None], 1)]
    assert aggregate(documents, [*stages, {"$limit": 1}, {"$project": {"n": 1}}]).collect() == [Row(_id=None, n=2)]


def test_unwind_keeps_null_elements(documents):
    found = aggregate(documents, [{"$unwind": "$items"}, {"$project": {"k": 1, "items": 1}}]).collect()
    assert sorted(map(tuple, found), key=str) == [("x", 1), ("x", None), ("y", None), (None, 4)]


def test_unknown_parts_fail(documents):
    for stage in ({"$lookup": {}}, {"$match": {"v": {"$near": 1}}}, {"$group": {"_id": None, "n": {"$median": "$v"}}}):
        with pytest.raises(ValueError, match="unknown"):
            aggregate(documents, [stage])
