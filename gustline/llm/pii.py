"""Personal data: finds e-mail, IP, card and phone numbers, and the terms that give their owners away.

A term is a word without the punctuation around it. It discloses an entity (one e-mail address, one number) when most documents that hold the term hold
the entity next to it: seeing the term then tells nearly as much as seeing the entity. Co-occurrence is
counted over all documents: in how many the term stands within `REACH` characters of the
entity, however often, and in how many it occurs at all. The share is smoothed by how
many independent surroundings bear it out, each of which halves the doubt, so that two or three can be enough
for a term that stands nowhere else. Copies of one passage, also if changed on one side of the entity, are one
surrounding. Terms above the threshold are replaced wherever they occur.

Null texts count as empty, and repeated rows as documents of their own. Positions are code points, ends exclusive. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import WORD_CLASS, read_table, text_or_empty

#: Pattern of each kind, in the order of reports. A match starts where the previous one ended or where its
#: first run of characters starts, which finds the same matches as trying every character, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that a text without any match mostly fails.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
#: Characters around an entity in which terms count as near; the least share of a term's documents that must hold
#: the entity near it, exclusive; characters on each side that tell surroundings apart; and how many rows may be broadcast.
REACH, DISCLOSURE, SURROUNDINGS, BROADCAST_ROWS = 60, 0.5, 240, 100_000
#: A word from its first letter or digit to its last.
TERM = rf"[\p{{L}}\p{{N}}](?:{WORD_CLASS}*[\p{{L}}\p{{N}}\p{{M}}])?"
SPAN = "struct<kind:string,start:int,end:int>"


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: F.when(F.length(part) > 3, False).otherwise(F.substring(part, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def _luhn(digits: Column) -> Column:
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def find_spans(text: Column, kind: str, pattern: str, is_valid) -> Column:
    """The valid matches of a pattern as an array of SPAN."""
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def extend(state: Column, piece: Column) -> Column:
        first = state["at"] + piece["gap"]
        last = first + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"))
        spans = F.when(is_valid(piece["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(last.alias("at"), spans.alias("spans"))

    return F.aggregate(F.filter(pieces, lambda piece: piece["match"].isNotNull()), start, extend, lambda state: state["spans"])


def entity_spans(text: Column) -> Column:
    """All base spans of a text, by kind and then by start."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(*[
        F.when(text.rlike(HINTS[kind]), find_spans(text, kind, pattern, lambda match, kind=kind: _is_valid(kind, match))).otherwise(none)
        for kind, pattern in PATTERNS.items()])


def terms_of(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def disclosing_terms(documents: DataFrame, text_column: str = "text", threshold: float = DISCLOSURE) -> DataFrame:
    """The terms whose presence reveals a protected entity, one row each."""
    texts = documents.select(text_or_empty(text_column).alias("body"))
    found = texts.withColumn("span", F.explode(entity_spans(F.col("body"))))
    before, far = (F.greatest(F.col("span.start") - reach, F.lit(0)) for reach in (REACH, SURROUNDINGS))
    near = found.select(
        text_key(F.col("body")).alias("text_key"), F.col("span.start").alias("start"), F.expr("substring(body, span.start + 1, span.end - span.start)").alias("entity"),
        F.concat(F.when(before == 0, " ").otherwise(""), F.substring("body", before + 1, F.col("span.start") - before)).alias("left"),
        F.concat(F.substring("body", F.col("span.end") + 1, F.lit(REACH)), F.when(
            F.length("body") <= F.col("span.end") + REACH, " ").otherwise("")).alias("right"),
        _side(F.substring("body", far + 1, F.col("span.start") - far)).alias("before"),
        _side(F.substring("body", F.col("span.end") + 1, F.lit(SURROUNDINGS))).alias("after"))
    # Words that the window cuts, and what the entity is part of, aren't words of the text.
    left, right = (F.regexp_replace(side, f"^{WORD_CLASS}+|{WORD_CLASS}+$", "") for side in ("left", "right"))
    near = near.select("entity", "text_key", "start", "before", "after", F.explode(terms_of(F.concat_ws(" ", left, right))).alias("term"))
    # A place in a text is there once for each document with that text.
    places = near.groupBy("entity", "term", "text_key", "before", "after", "start").agg(F.count("*").alias("copies")).checkpoint()
    together = (places.groupBy("entity", "term", "text_key").agg(F.max("copies").alias("copies"))
                .groupBy("entity", "term").agg(F.sum("copies").alias("together")))
    pairs = places.groupBy("entity", "term").agg(*[F.count_distinct(name).alias(name) for name in ("text_key", "before", "after")])
    smoothed = F.col("together") * (1 - F.pow(F.lit(0.5), F.least("text_key", "before", "after")))
    pairs = pairs.join(together, ["entity", "term"]).groupBy("term").agg(F.max(smoothed).alias("together"))
    # The texts that hold a term near any entity are fewer than all that hold it: common words are out already.
    seen = places.select("term", "text_key").distinct().groupBy("term").agg(F.count("*").alias("seen"))
    candidates = pairs.join(seen, "term").where(F.col("together") > threshold * F.col("seen")).drop("seen").checkpoint()
    every = texts.select(F.explode(terms_of(F.col("body"))).alias("term"))
    totals = every.join(_broadcast_if_small(candidates), "term").groupBy("term", "together").agg(F.count("*").alias("total"))
    return totals.where(F.col("together") > threshold * F.col("total")).select("term").checkpoint()


def _side(text: Column) -> Column:
    """What tells one side of an entity from others; a side without words is told apart by its text."""
    return F.when(text.rlike(WORD_CLASS), F.xxhash64(text)).otherwise(F.xxhash64("body"))


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def terms_by_text(documents: DataFrame, terms: DataFrame, text_column: str = "text") -> DataFrame:
    """(text_key, terms) of the texts that hold any of the terms, marked for broadcast if they are few."""
    text = text_or_empty(text_column)
    every = documents.select(text_key(text).alias("text_key"), F.explode(terms_of(text)).alias("term"))
    held = every.join(_broadcast_if_small(terms), "term").groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    return _broadcast_if_small(held.checkpoint())


def text_key(text: Column) -> Column:
    """A digest that stands for a text in joins."""
    return F.md5(text)


def find_private(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """(row, base, added) of each row: the spans of entities, and those of the terms that disclose them."""
    held = terms_by_text(documents, disclosing_terms(documents, text_column), text_column)
    text = text_or_empty(F.col("row")[text_column])
    rows = documents.select(F.struct("*").alias("row")).withColumn("text_key", text_key(text)).join(held, "text_key", "left")
    added = F.when(F.col("terms").isNotNull(), find_spans(
        text, "term", TERM, lambda match: F.array_contains("terms", match)))
    return rows.select("row", entity_spans(text).alias("base"), F.coalesce(added, F.array().cast(f"array<{SPAN}>")).alias("added"))


def report_private(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = [_count("base", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return find_private(documents).select(
        F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed(F.concat("base", "added")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _replace(text: Column, kind: str, pattern: str, is_valid) -> Column:
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.concat(
        gap, F.when(match.isNull(), "").when(is_valid(match), f"<{kind.upper()}>").otherwise(match)))
    return F.array_join(pieces, "")


def redact_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data replaced in the text; other columns stay, null texts stay null."""
    held = terms_by_text(documents, disclosing_terms(documents, text_column), text_column)
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("body"))
    rows = rows.withColumn("text_key", text_key(text_or_empty("body"))).join(held, "text_key", "left")
    for kind, pattern in PATTERNS.items():
        replaced = _replace(F.col("body"), kind, pattern, lambda match, kind=kind: _is_valid(kind, match))
        rows = rows.withColumn("body", F.when(F.col("body").rlike(HINTS[kind]), replaced).otherwise(F.col("body")))
    without_terms = _replace(F.col("body"), "term", TERM, lambda match: F.array_contains("terms", match))
    rows = rows.withColumn("body", F.when(F.col("terms").isNotNull(), without_terms).otherwise(F.col("body")))
    return rows.select(*[(F.col("body") if name == text_column else F.col("row")[name]).alias(name) for name in documents.columns])
