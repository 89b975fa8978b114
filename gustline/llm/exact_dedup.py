"""Exact deduplication: equal texts are grouped by a 128-bit content hash and confirmed byte by byte.

Texts are equal when they are identical after lower-casing A to Z. A null text counts as empty, so
null and empty texts form one group. Of each group the row with the largest id stays (null ids count
as smallest). A group may hold any share of the rows: counts are pre-aggregated, and the byte
comparison spreads a group's rows over `salts` cells, each of which gets one copy of the kept text.
The digest is that of the text in lower case of every alphabet, which is quick to compute; texts that
differ only in the case of accented letters share it and are told apart by the comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import ascii_lower, read_table, text_or_empty

SALTS = 1024

EXACT_COPIES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
           FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM t WINDOW same AS (PARTITION BY body)
"""


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.md5(text)


def _with_digests(documents: DataFrame, id_column: str, text_column: str, salts: int,
                  hashed: Callable[[Column], Column]) -> DataFrame:
    rows = documents.select(F.struct("*").alias("row"))
    cell = F.coalesce(F.pmod(F.xxhash64(F.col("row")[id_column]), F.lit(salts)), F.lit(0))
    return rows.select("row", F.col("row")[id_column].alias("id"),
                       hashed(F.lower(text_or_empty(F.col("row")[text_column]))).alias("digest"), cell.alias("cell"))


def shared_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS,
                   hashed: Callable[[Column], Column] = content_hash) -> tuple[DataFrame, DataFrame]:
    """The cells of digests that several rows share, and those rows as (row, id, digest, cell, body, group, keep_id, group_size).

    group is null where a row's text equals that of the digest's largest id, else the text itself. The rows
    are written to the checkpoint folder, since several steps read them.
    """
    cells = (_with_digests(documents.select(id_column, text_column), id_column, text_column, salts, hashed)
             .groupBy("digest", "cell").agg(F.count("*").alias("n"), F.max("id").alias("last_id")))
    digests = cells.groupBy("digest").agg(F.sum("n").alias("n"), F.max("last_id").alias("last_id")).where("n > 1").drop("n")
    shared = cells.select("digest", "cell").join(digests, "digest").checkpoint()
    rows = (_with_digests(documents, id_column, text_column, salts, hashed).join(shared, ["digest", "cell"])
            .withColumn("body", ascii_lower(text_or_empty(F.col("row")[text_column]))).checkpoint())
    first = (rows.where(F.col("id").eqNullSafe(F.col("last_id"))).groupBy("digest").agg(F.min("body").alias("first_body")))
    rows = rows.join(shared.select("digest", "cell").join(first, "digest"), ["digest", "cell"]).withColumn(
        "group", F.when(F.col("body") != F.col("first_body"), F.col("body"))).drop("first_body", "last_id")
    parts = rows.groupBy("digest", "group", "cell").agg(F.count("*").alias("n"), F.max("id").alias("keep_id"))
    sizes = parts.groupBy("digest", "group").agg(F.sum("n").alias("group_size"), F.max("keep_id").alias("keep_id"))
    # The size of a group goes to its cells first, so that the rows of a very large group stay spread over them.
    sizes = _join_same(parts.select("digest", "group", "cell"), sizes, ["digest", "group"])
    return shared, _join_same(rows, sizes, ["digest", "group", "cell"])


def _join_same(rows: DataFrame, others: DataFrame, names: list[str]) -> DataFrame:
    """Join on columns of equal names, where nulls are equal."""
    same = [F.col(f"rows.{name}").eqNullSafe(F.col(f"others.{name}")) for name in names]
    added = [f"others.{name}" for name in others.columns if name not in names]
    return rows.alias("rows").join(others.alias("others"), same).select("rows.*", *added)


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """(id, keep_id, group_size, text_sha256) of each row; repeated rows stay separate and count separately."""
    thin = documents.select(id_column, text_column)
    rows = thin.select(F.col(id_column).alias("id"), F.sha2(ascii_lower(text_or_empty(text_column)), 256).alias("text_sha256"))
    _, shared = shared_digests(thin, id_column, text_column, **options)
    groups = (shared.select(F.col("id").alias("shared_id"), F.sha2("body", 256).alias("sha"), "keep_id", "group_size").distinct())
    return (rows.join(groups, F.col("id").eqNullSafe(F.col("shared_id")) & (F.col("text_sha256") == F.col("sha")), "left")
            .select("id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each document of the corpus, with the size of its group of equal texts."""
    return exact_groups(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one row of each group of equal texts; repeated rows leave one too."""
    cells, shared = shared_digests(documents, id_column, text_column)
    single = _with_digests(documents, id_column, text_column, SALTS, content_hash).join(cells, ["digest", "cell"], "left_anti")
    kept = (shared.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy("digest", "group")
            .agg(F.first("row").alias("row")))
    return single.select("row.*").unionByName(kept.select("row.*"))
