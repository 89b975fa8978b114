"""Text column helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder that holds one `<name>.parquet` for each table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text: Column | str) -> Column:
    """A text column with nulls as empty texts."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character, accented letters too, as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The maximal runs of characters other than space, tab and the line-break controls."""
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda word: word != "")
