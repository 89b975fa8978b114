"""Quality rules kept as a ledger: each rule is evaluated once and stored as one bit beside its measurements.

A policy is a version name with the rules that reject a document. Applying another policy, or asking
what a rule alone costs, reads the stored bits and never the texts again. Null and empty texts have no
words and fail the rule on short texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import SPACE_CLASS, WORD_CLASS, read_table, text_or_empty, words

WINDOW = 8
#: Name and SQL condition of each rule, over the measurements; a rule's bit is its place in this list.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "100 * n_symbols > 15 * n_words"),
    ("duplicate_lines", "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines"),
    ("shouting", "100 * n_exclamations > 30 * n_words"),
    ("word_length", "word_chars > 25 * n_words"),
    ("stuttering", "100 * n_stutters > 50 * n_words"),
]
#: The rules that reject a document, for each version of the policy.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "full": [name for name, _ in RULES],
}


def measure(text: Column) -> dict[str, Column]:
    """Measurements of a text that need no word positions."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CLASS))
    return {
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(SPACE_CLASS)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!+")),
        "lines": lines,
    }


def with_repeated_words(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """Turn the column hashes (of a text's words, in order) into n_repeat_words.

    It counts the words inside windows of `window` words that occur at least twice in the text, the first
    occurrence included. Windows are compared by 64-bit hashes within one text.
    """
    starts = F.sequence(F.lit(1), F.size("hashes") - (window - 1))
    rows = rows.withColumn("windows", F.when(F.size("hashes") >= window, F.transform(
        starts, lambda i: F.xxhash64(F.slice("hashes", i, window)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda hashed, i: F.struct(hashed.alias("hashed"), i.alias("at"))))))
    pairs = F.zip_with(_but_last("sorted"), _but_first("sorted"), lambda a, b: F.when(
        a["hashed"] == b["hashed"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("places", F.array_sort(F.array_distinct(F.flatten(pairs))))
    steps = F.zip_with(_but_last("places"), _but_first("places"), lambda a, b: F.least(b - a, F.lit(window)))
    covered = F.aggregate(steps, F.lit(window), lambda total, step: total + step)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "hashes", "windows", "sorted", "places")


def _but_last(name: str) -> Column:
    return F.slice(name, F.lit(1), F.size(name) - 1)


def _but_first(name: str) -> Column:
    return F.slice(name, F.lit(2), F.size(name) - 1)


def quality_ledger(documents: DataFrame, text_column: str = "text", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """(row, measurements, failed): row holds the whole input row, failed has one bit for each rule that it fails."""
    rows = documents.select(F.struct("*").alias("row"))
    text = text_or_empty(F.col("row")[text_column])
    rows = rows.select("row", F.transform(words(text), lambda word: F.xxhash64(word)).alias("hashes"),
                       *[column.alias(name) for name, column in measure(text).items()])
    stutters = F.zip_with(_but_last("hashes"), _but_first("hashes"), lambda a, b: a == b)
    rows = rows.select("row", "hashes", F.size("hashes").cast("long").alias("n_words"),
                       F.when(F.size("hashes") > 1, F.size(F.filter(stutters, lambda same: same)))
                       .otherwise(0).cast("long").alias("n_stutters"),
                       *[F.col(name).cast("long").alias(name) for name in ("word_chars", "n_symbols", "n_exclamations")],
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    rows = with_repeated_words(rows)
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, condition) in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    # inline() keeps later filters on the ledger from being merged into the expressions above, where a text
    # would be split again for each of its words.
    values = [name for name in rows.columns if name not in ("row", "lines")]
    return rows.select("row", F.inline(F.array(F.struct(*values, failed.alias("failed")))))


def policy_mask(policy: str, rules: list[tuple[str, str]] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(rules) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = "full", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that would stay without it. One small aggregate."""
    mask = policy_mask(policy, rules)
    names = [(i, name) for i, (name, _) in enumerate(rules) if mask >> i & 1]
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    sums = [F.struct(F.lit(name).alias("rule"),
                     F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << i)) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
                     F.coalesce(F.sum(F.when(F.col("failed") == 1 << i, F.col("count"))), F.lit(0)).alias("n_only_this"))
            for i, name in names]
    return counts.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def score_documents(spark: SparkSession, data_dir: str, policy: str = "full") -> DataFrame:
    """Measurements and verdict of each document of the corpus."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "failed")


def keep_good_documents(documents: DataFrame, text_column: str = "text", policy: str = "full") -> DataFrame:
    """The documents, all columns unchanged, that pass the policy."""
    return quality_ledger(documents, text_column).where(passes(policy)).select("row.*")
