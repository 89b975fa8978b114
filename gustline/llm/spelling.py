"""Spelling variants: words of a corpus that lie one edit apart, grouped under the much more frequent spelling.

The search is a dynamic programme over a sorted word list. The list is scanned once, with the edit matrix rows of
the current word's prefixes against all later words kept on a stack. A word reuses the rows of the prefix that it
shares with the word before it, each row holds only the band within one edit of the diagonal, and words whose shared
prefix is already more than one edit away from everything left are skipped.

Two words one edit apart share the first or the last half of the shorter one. So the vocabulary is dealt out by these
halves, as two kinds of sorted lists: of words as they are written, and of words written backwards. Each list holds
words of two neighbouring lengths that share a half, which bounds its size, and no pair of lists has to meet.

Null texts have no words, and a null id counts as an empty one. Repeated rows count as often as they occur. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import ascii_lower, read_table

MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5
#: One in so many words loses a character, as a steady source of misspellings.
SLIP = 199
OUTPUT_ROWS = 10_000


def count_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT, slip: int | None = SLIP) -> DataFrame:
    """(word, n) of the frequent words in lower case; with `slip`, a fixed share of the occurrences loses one character."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    found = documents.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    found = found.select("id", ascii_lower(F.col("run")).alias("word"))
    if slip:
        h, at = F.col("h"), F.pmod(F.col("h"), F.length("word")).cast("int")
        found = found.withColumn("h", F.crc32(F.concat_ws(":", "id", "word"))).select(
            F.when(h % slip == 0, F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word"))))
            .otherwise(F.col("word")).alias("word"))
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def scan_sorted(words: list[str], shared: int) -> Iterator[tuple[int, np.ndarray]]:
    """(i, later words one edit from word i) for sorted distinct words that have their first `shared` characters in common."""
    lengths = np.array([len(word) for word in words])
    codes = np.zeros((len(words), lengths.max() + 3), np.int32)  # one empty place before each word, two behind it
    for i, word in enumerate(words):
        codes[i, 1:len(word) + 1] = np.frombuffer(word.encode("utf-32-le"), np.int32)
    common = np.concatenate([[shared], (codes[1:] != codes[:-1]).argmax(axis=1) - 1]).tolist()
    # By prefix length, from `shared` on: the words still within one edit, and their distances to the prefix from
    # their own prefixes that are one shorter, as long and one longer.
    stack = [(np.arange(len(words)), np.repeat(np.int32([[1 if shared else 2], [0], [1]]), len(words), axis=1))]
    for i, word in enumerate(words):
        del stack[common[i] - shared + 1:]
        near, band = stack[-1]
        for depth in range(shared + len(stack) - 1, len(word)):
            if not len(near):
                break
            differs = codes[near, depth:depth + 3].T != codes[i, depth + 1]
            shorter = np.minimum(band[0] + differs[0], band[1] + 1)
            equal = np.minimum(np.minimum(band[1] + differs[1], band[2] + 1), shorter + 1)
            longer = np.minimum(band[2] + differs[2], equal + 1)
            band = np.stack([shorter, equal, longer])
            open_ = (band.min(axis=0) <= 1) & (near > i)
            near, band = near[open_], band[:, open_]
            stack.append((near, band))
        if len(near):
            offset = lengths[near] - len(word)
            inside = np.flatnonzero((np.abs(offset) <= 1) & (near > i))
            yield i, near[inside[band[offset[inside] + 1, inside] == 1]]


def _near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (list, backwards, length, word, n) in order: each word's number of near words in a list, and the best of them."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    out: list[tuple] = []
    for (backwards, length, _), members in groupby(rows(), itemgetter(0, 1, 2)):
        words, counts = zip(*((row[3], row[4]) for row in members))
        if len(words) == 1:
            continue
        half, found = length // 2, {}
        for i, others in scan_sorted(list(words), half):
            for j in others.tolist():
                # Longer pairs have a list of their own, and so have pairs that also share their first half.
                if min(len(words[i]), len(words[j])) == length and not (backwards and words[i][len(words[i]) - half:] == words[j][len(words[j]) - half:]):
                    for a, b in ((i, j), (j, i)):
                        found.setdefault(a, []).append((-counts[b], words[b][::-1] if backwards else words[b]))
        out += [(words[a][::-1] if backwards else words[a], len(near), *min(near)) for a, near in found.items()]
        if len(out) >= OUTPUT_ROWS:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    word, near, count, best = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.int64()), pa.array(count, pa.int64()),
                                       pa.array(best, pa.string())], ["word", "n_near", "minus_n", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of the words (word, n) with a word one edit away; near is the most frequent of these.

    Of equally frequent ones it is the first in code-point order. Words must be distinct.
    """
    lengths = F.array(F.length("word") - 1, F.length("word"))
    lists = vocabulary.select("word", "n", F.explode(lengths).alias("length")).select(
        "n", "length", F.inline(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelled")),
                                        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelled")))))
    lists = lists.select("backwards", "length", F.substring("spelled", F.lit(1), F.floor(F.col("length") / 2).cast("int")).alias("half"),
                         "spelled", "n")
    found = (lists.repartition("backwards", "length", "half").sortWithinPartitions("backwards", "length", "half", "spelled")
             .mapInArrow(_near_in_lists, "word string, n_near long, minus_n long, near string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.minus_n")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of the pairs (word, form): the last word that is reached from form to form.

    Each round doubles the steps taken, and counts grow at each step, so a few rounds end it.
    """
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = chains.join(chains.select(F.col("word").alias("root"), F.col("root").alias("next")), "root")
        if further.isEmpty():
            return chains
        chains = (chains.join(further.select("word", "next"), "word", "left")
                  .select("word", F.coalesce("next", "root").alias("root")).checkpoint())


def group_variants(vocabulary: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word (word, n); form is its most frequent near word, if it occurs
    `min_ratio` times as often, and root is where following the forms ends."""
    near = near_words(vocabulary)
    fits = F.col("near_n") >= min_ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", F.when(fits, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("near_n")).alias("form_n")).checkpoint()
    roots = follow_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent words of the corpus with their near words and the spelling that each one stands for."""
    return group_variants(count_words(read_table(spark, data_dir, "documents")).checkpoint())
