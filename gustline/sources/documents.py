"""Aggregation stages of a document store as DataFrame calls.

A pipeline is a list of stages, each a dict with one key: match, project, group, unwind, sort or limit (with or
without a leading ``$``). Values follow a document store's rules: ``"$a.b"`` names a field, other texts stand for
themselves, and dicts and lists build documents and lists. Every stage becomes one DataFrame call, so Catalyst pushes
early matches and the fields in use down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_of(expression: Any) -> Column:
    """A field, a constant, or a document or list of these."""
    if isinstance(expression, str) and expression.startswith("$"):
        return F.col(expression[1:])
    if isinstance(expression, dict):
        return F.struct(*[value_of(part).alias(name) for name, part in expression.items()])
    if isinstance(expression, list):
        return F.array(*map(value_of, expression))
    return F.lit(expression)


def _equal(field: Column, value: Any) -> Column:
    return field.eqNullSafe(F.lit(value))


def _any_equal(field: Column, values: Sequence[Any]) -> Column:
    known = field.isin([value for value in values if value is not None])
    return F.coalesce(known, F.lit(None in values))


# Equality treats NULL as a value. Greater and less never hold for it.
CONDITIONS: dict[str, Callable[[Column, Any], Column]] = {
    "$eq": _equal, "$ne": lambda field, value: ~_equal(field, value),
    "$gt": lambda field, value: field > value, "$gte": lambda field, value: field >= value,
    "$lt": lambda field, value: field < value, "$lte": lambda field, value: field <= value,
    "$in": _any_equal, "$nin": lambda field, values: ~_any_equal(field, values),
    "$regex": lambda field, pattern: field.rlike(pattern),
}


def _kept(values: Column) -> Column:
    """The values of collected one-field documents, which NULLs survive in."""
    return F.transform(values, lambda held: held["v"])


# Sums count NULL as 0, averages and extremes skip it, and lists keep it.
ACCUMULATORS: dict[str, Callable[[Column], Column]] = {
    "$sum": lambda value: F.sum(F.coalesce(value, F.lit(0))), "$avg": F.avg, "$min": F.min, "$max": F.max,
    "$push": lambda value: _kept(F.collect_list(F.struct(value.alias("v")))),
    "$addToSet": lambda value: _kept(F.collect_set(F.struct(value.alias("v")))),
}


def _known(table: dict[str, Callable], name: str, kind: str) -> Callable:
    if name not in table:
        raise ValueError(f"unknown {kind}: {name}")
    return table[name]


def condition(query: dict[str, Any]) -> Column:
    """Whether a document fits a match query; all of its parts must hold."""
    parts = [F.lit(True)]
    for name, wanted in query.items():
        if name in ("$and", "$or"):
            parts.append(reduce(and_ if name == "$and" else or_, map(condition, wanted)))
        elif isinstance(wanted, dict):
            parts += [_known(CONDITIONS, operator, "condition")(F.col(name), value) for operator, value in wanted.items()]
        else:
            parts.append(_equal(F.col(name), wanted))
    return reduce(and_, [F.coalesce(part, F.lit(False)) for part in parts])


def _project(df: DataFrame, fields: dict[str, Any]) -> DataFrame:
    left_out = [name for name, value in fields.items() if value in (0, False) and not isinstance(value, str)]
    chosen = {name: value for name, value in fields.items() if name not in left_out}
    if not chosen:
        return df.drop(*left_out)
    own = ["_id"] if "_id" in df.columns and "_id" not in fields else []
    return df.select(*own, *[(F.col(name) if value in (1, True) else value_of(value)).alias(name) for name, value in chosen.items()])


def _group(df: DataFrame, fields: dict[str, Any]) -> DataFrame:
    totals = []
    for name, accumulator in fields.items():
        if name != "_id":
            (kind, value), = accumulator.items()
            totals.append(_known(ACCUMULATORS, kind, "accumulator")(value_of(value)).alias(name))
    keyed = df.groupBy(value_of(fields["_id"]).alias("_id"))
    return keyed.agg(*totals) if totals else df.select(value_of(fields["_id"]).alias("_id")).distinct()


def _unwind(df: DataFrame, path: str | dict[str, Any]) -> DataFrame:
    options = path if isinstance(path, dict) else {"path": path}
    name = options["path"].lstrip("$")
    explode = F.explode_outer if options.get("preserveNullAndEmptyArrays") else F.explode
    return df.select(*[explode(name).alias(name) if column == name else F.col(f"`{column}`") for column in df.columns])


def _sort(df: DataFrame, fields: dict[str, int]) -> DataFrame:
    return df.orderBy(*[F.col(name).asc_nulls_first() if way > 0 else F.col(name).desc_nulls_last() for name, way in fields.items()])


STAGES: dict[str, Callable[[DataFrame, Any], DataFrame]] = {
    "match": lambda df, query: df.where(condition(query)), "project": _project, "group": _group, "unwind": _unwind,
    "sort": _sort, "limit": lambda df, n: df.limit(n),
}


def aggregate(documents: DataFrame, stages: Sequence[dict[str, Any]]) -> DataFrame:
    """Run the stages over the documents, in order. An unknown stage, condition or accumulator fails."""
    for stage in stages:
        (name, value), = stage.items()
        documents = _known(STAGES, name.removeprefix("$"), "stage")(documents, value)
    return documents
