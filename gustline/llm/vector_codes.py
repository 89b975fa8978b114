"""Product-quantised vector codes: each vector is cut into parts, and each part is named by its nearest codebook entry.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their components, and the
search goes outward from the part's own sum. A gap between two sums, squared and divided by the dimension, is never
more than the squared distance, so the search ends once that bound strictly exceeds the best distance; ties go to the
lower entry. All arithmetic is on whole numbers, so codes don't depend on how rows are spread over tasks.

Codebooks are fitted on all rows. Each round reads the vectors once and adds up the parts of each entry inside the
tasks; only these sums, whose number depends on the codebooks' size alone, reach the driver.

Rows whose vector is null, or holds a null or non-finite component, are dropped, and so are vectors of another length
than that of the smallest id. Lengths that the number of parts doesn't divide are filled up with zeros. Repeated rows
count as often as they occur; null ids come last. With fewer rows than entries, codebooks are as small as the table.
Components are held within `component_limit`, far outside the range of embeddings. An empty table gives no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Groups that the rows of one label are dealt to while the label's total is joined to them.
CELLS = 1024


@dataclass(frozen=True)
class Codebooks:
    """Whole-number codebook entries by part, entry and position, for vectors of `length` components times `scale`."""

    entries: np.ndarray
    length: int
    scale: int = SCALE

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def component_limit(width: int) -> int:
    """The largest whole-number component for which distances between parts of `width` components fit 64 bits."""
    return (1 << 30) // max(width, 1)


def split_parts(vectors: np.ndarray, parts: int, scale: int = SCALE) -> np.ndarray:
    """Vectors (rows, components) as whole numbers (rows, parts, width)."""
    width = -(-vectors.shape[1] // parts)
    limit = component_limit(width)
    whole = np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(len(vectors), parts, width)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest of `entries` for each row of `values`, by equal-average search."""
    width, sums = values.shape[1], values.sum(axis=1)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    ends = np.concatenate([[0], entries.sum(axis=1)[order], [0]])  # places 0 and len + 1 lie outside
    right = np.searchsorted(ends[1:-1], sums) + 1
    left = right - 1
    best = np.full(len(values), np.iinfo(np.int64).max // max(width, 1))
    chosen = np.full(len(values), len(entries))
    rows = np.arange(len(values))
    while len(rows):
        below, above = left[rows], right[rows]
        gap_below, gap_above = sums[rows] - ends[below], ends[above] - sums[rows]
        go_below = (below > 0) & ((above > len(entries)) | (gap_below <= gap_above))
        gap = np.where(go_below, gap_below, gap_above)
        open_ = ((below > 0) | (above <= len(entries))) & (gap * gap <= best[rows] * width)
        rows, go_below, place = rows[open_], go_below[open_], np.where(go_below, below, above)[open_]
        entry = order[place - 1]
        distance = np.square(values[rows] - entries[entry]).sum(axis=1)
        better = (distance < best[rows]) | (distance == best[rows]) & (entry < chosen[rows])
        best[rows[better]], chosen[rows[better]] = distance[better], entry[better]
        left[rows[go_below]] -= 1
        right[rows[~go_below]] += 1
    return chosen, best


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def _part_sums(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Sums of the parts nearest to each entry, with their number as one more component."""
    entries, length, scale = codebooks.entries, codebooks.length, codebooks.scale
    parts, size, width = entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            values = split_parts(_matrix(batch.column(0), length), parts, scale)
            for part in range(parts):
                nearest, _ = nearest_entries(values[:, part], entries[part])
                np.add.at(totals[part], nearest, np.pad(values[:, part], ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["place", "total"])

    totals = np.zeros(parts * size * (width + 1), np.int64)
    for place, total in vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    return totals.reshape(parts, size, width + 1)


def fit_codebooks(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks that start as the parts of the smallest ids and move to the mean of their parts in each round."""
    usable = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(_usable(F.col("vector")))
    lead = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    length = len(lead[0]["vector"]) if lead else 0
    vectors = usable.where(F.size("vector") == length)
    first = [row["vector"] for row in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    start = split_parts(np.array(first, np.float64).reshape(len(first), length), parts, scale).transpose(1, 0, 2)
    codebooks = Codebooks(start, length, scale)
    for _ in range(rounds if length else 0):
        totals = _part_sums(vectors.select("vector"), codebooks)
        sums, counts = totals[..., :-1], totals[..., -1:]
        codebooks = Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries), length, scale)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: Codebooks, vector_column: str = "embedding") -> DataFrame:
    """(row, code, error) of each usable row: row holds all its columns, code two hex digits for each part."""
    entries, length, scale = codebooks.entries, codebooks.length, codebooks.scale

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = split_parts(_matrix(batch.column(1), length), len(entries), scale)
            found = [nearest_entries(values[:, part], entries[part]) for part in range(len(entries))]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["row", "code", "error"])

    found = rows.select(F.struct("*").alias("row"), F.col(vector_column).alias("vector")).where(
        _usable(F.col("vector")) & (F.size("vector") == length))
    return found.mapInArrow(encode, f"row {found.schema['row'].dataType.simpleString()}, code string, error long")


def decode_vectors(code: Column, codebooks: Codebooks) -> Column:
    """The vector that a code stands for: the middle of each whole-number component's range, in the original scale."""
    books = F.lit(((codebooks.entries + 0.5) / codebooks.scale).tolist())
    numbers = F.transform(F.sequence(F.lit(0), F.lit(len(codebooks.entries) - 1)), lambda part: F.get(
        F.get(books, part), F.conv(F.substring(code, 2 * part + 1, 2), 16, 10).cast("int")))
    return F.slice(F.flatten(numbers), 1, codebooks.length)


def with_label_totals(coded: DataFrame) -> DataFrame:
    """Add label_error, the error of all rows with an equal label (nulls together), to rows with label, error and vec_id."""
    dealt = coded.withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(CELLS)))
    cells = dealt.groupBy("label", "cell").agg(F.sum("error").alias("cell_error"))
    totals = cells.groupBy("label").agg(F.sum("cell_error").alias("label_error")).withColumnRenamed("label", "of")
    spread = (cells.join(totals, F.col("label").eqNullSafe(F.col("of")))
              .select("of", F.col("cell").alias("in_cell"), "label_error"))
    return (dealt.join(spread, F.col("label").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell")))
            .drop("of", "in_cell", "cell"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = fit_codebooks(rows)
    coded = encode_vectors(rows, codebooks).select("row.vec_id", "row.label", "code", "error").checkpoint()
    return with_label_totals(coded).select("vec_id", "code", "error", "label_error",
                                           F.lit(codebooks.digest()).alias("codebooks_sha256"))
