"""Quality scores by votes of the nearest labelled documents in a latent space.

A text becomes two groups of hashed features: its words (runs of letters and digits, A to Z as a to z), and its
shape: triples of character kinds (upper case, lower case, digit, each punctuation mark and so on) and how often a
word or line repeats the one before. For each group, the labelled sample's weighted counts give latent axes
(singular vectors). How much the groups count in a similarity is what predicts the sample's own labels best, each
document judged by the others. Every document is then compared with all sample vectors by blocked matrix
products, and its most similar neighbours vote, weighted by cosine similarity; neighbours as similar as the last all vote.

The sample has at most `SAMPLE` labelled documents of each class, picked by a hash of their ids, so what
is fitted on the driver and sent to the executors has a fixed bound. Null and empty texts have no
features and get the share of good documents in the sample as score, as do all texts if nothing is labelled.
Repeated rows are scored alike. Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import read_table

#: Sampled documents of each label; hashed features of each group; latent axes of each; voters; documents compared at once.
SAMPLE, SHAPE_FEATURES, WORD_FEATURES, AXES, NEIGHBOURS, BLOCK = 2000, 1024, 4096, 48, 15, 512
FEATURES = SHAPE_FEATURES + WORD_FEATURES
#: Similarities that differ by less are ties.
TIE = 1e-6
#: Shares of the words in a similarity, the shape having the rest, that are tried; of equally good ones the first.
WORD_SHARES = (0.5, 0.35, 0.65, 0.2, 0.8, 0.1)
REPEATED_WORD, FRESH_WORD, REPEATED_LINE, FRESH_LINE = range(4)


def _shapes() -> np.ndarray:
    """A small number for each byte of UTF-8: letters by case, digits, and each other ASCII character by itself."""
    shapes = np.arange(256, dtype=np.uint32)
    for group in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"):
        shapes[[ord(c) for c in group]] = ord(group[0])
    shapes[128:] = ord("a")
    return shapes


SHAPES = _shapes()
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def _run_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes that are inside something, in order."""
    starts = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.zeros(len(data), np.uint64)
    first[starts] = starts
    place = np.arange(len(data), dtype=np.uint64) - np.maximum.accumulate(first)
    values = np.where(inside, data + np.uint64(1), np.uint64(0))
    with np.errstate(over="ignore"):
        return np.add.reduceat(values * (place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)) ** np.uint64(3), starts)


def _repeats(hashes: np.ndarray) -> tuple[int, int]:
    """How many runs equal the run before them, and how many don't."""
    same = int((hashes[1:] == hashes[:-1]).sum())
    return same, len(hashes) - same


def features(text: str) -> np.ndarray:
    """Square roots of the shares of a text's features within their group: SHAPE_FEATURES, then WORD_FEATURES of them."""
    counts = np.zeros(FEATURES, np.float32)
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return counts
    shape, word = counts[:SHAPE_FEATURES], counts[SHAPE_FEATURES:]
    kinds = SHAPES[data]
    triples = (kinds[:-2] * np.uint32(31) + kinds[1:-1]) * np.uint32(31) + kinds[2:]
    shape[4:] = np.bincount(triples * np.uint32(2654435761) % np.uint32(SHAPE_FEATURES - 4), minlength=SHAPE_FEATURES - 4)
    wide = data.astype(np.uint64)
    shape[[REPEATED_WORD, FRESH_WORD]] = _repeats(_run_hashes(wide, (data != 0x20) & ((data < 9) | (data > 13))))
    shape[[REPEATED_LINE, FRESH_LINE]] = _repeats(_run_hashes(wide, data != 0x0A))
    hashes = _run_hashes(LOWER[data].astype(np.uint64), IN_WORD[data])
    with np.errstate(over="ignore"):
        places = ((hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) % np.uint64(WORD_FEATURES)
    word[:] = np.bincount(places.astype(np.int64), minlength=WORD_FEATURES)
    for group in (shape, word):
        group[:] = np.sqrt(group / max(group.sum(), 1))
    return counts


def _units(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def latent_axes(sample: np.ndarray, axes: int) -> np.ndarray:
    """A matrix that weights features by their rarity in the sample and maps them to its first singular vectors."""
    weights = 1 + np.log((1 + len(sample)) / (1 + (sample > 0).sum(0)))
    weighted = sample * weights
    basis = np.random.default_rng(0).normal(size=(sample.shape[1], axes + 16))
    for _ in range(5):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
    vectors = basis @ np.linalg.svd(weighted @ basis, full_matrices=False)[2][:axes].T
    return (weights[:, None] * vectors).astype(np.float32)


class NeighbourVotes:
    """Latent axes and sample vectors, fitted on a bounded sample of features and labels (0 or 1)."""

    def __init__(self, sample: np.ndarray, labels: np.ndarray, axes: int = AXES):
        self.labels = labels.astype(np.float32)
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.word_share = WORD_SHARES[0]
        if len(labels):
            self.axes = [latent_axes(group, axes) for group in np.split(sample, [SHAPE_FEATURES], axis=1)]
            self.word_share = self._best_share(sample)
            self.vectors = self.project(sample).T.copy()

    def _best_share(self, sample: np.ndarray) -> float:
        shape, word = self._groups(sample)
        errors = []
        for share in WORD_SHARES:
            error = 0.0
            for start in range(0, len(sample), BLOCK):
                rows = slice(start, start + BLOCK)
                similar = (1 - share) * (shape[rows] @ shape.T) + share * (word[rows] @ word.T)
                similar[np.arange(len(similar)), np.arange(start, start + len(similar))] = -1
                error += float(((self._vote(similar) - self.labels[rows]) ** 2).sum())
            errors.append(round(error / len(sample), 4))
        return WORD_SHARES[int(np.argmin(errors))]

    def _groups(self, rows: np.ndarray) -> list[np.ndarray]:
        return [_units(group @ axes) for group, axes in zip(np.split(rows, [SHAPE_FEATURES], axis=1), self.axes)]

    def project(self, rows: np.ndarray) -> np.ndarray:
        """The latent vectors of rows of features, of length 1, or 0 without features."""
        shape, word = self._groups(rows)
        return _units(np.hstack([shape * (1 - self.word_share) ** 0.5, word * self.word_share ** 0.5])).astype(np.float32)

    def _vote(self, similar: np.ndarray) -> np.ndarray:
        last = max(similar.shape[1] - NEIGHBOURS, 0)
        least = np.partition(similar, last, axis=1)[:, last:last + 1]
        votes = np.where(similar >= least - TIE, np.maximum(similar, 0), 0) ** 4
        total = votes.sum(1)
        return np.where(total > 0, votes @ self.labels / np.maximum(total, 1e-12), self.prior).astype(float)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The share of good neighbours of each row of features, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(rows), self.prior)
        return np.clip(self._vote(self.project(rows) @ self.vectors), 0, 1)


def fit_votes(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
              text_column: str = "text") -> NeighbourVotes:
    """Fit on up to `sample` documents of each label; labelled has (doc_id, label), and rows without a label don't count."""
    ranked = labelled.where("label IS NOT NULL").select("doc_id", "label")
    chosen = None
    for label in (0, 1):
        some = ranked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id").mapInArrow(_sample_rows, "doc_id long, label int, features binary")
            .toPandas().sort_values(["doc_id", "label"]))
    matrix = np.frombuffer(b"".join(rows.features), np.float32).reshape(-1, FEATURES)
    return NeighbourVotes(matrix, rows.label.to_numpy())


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [features(text.as_py() or "").tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"].cast(pa.int32()),
                                          pa.array(vectors, pa.binary())], ["doc_id", "label", "features"])


def score_texts(spark: SparkSession, votes: NeighbourVotes, text: Column) -> Column:
    """The quality score of a text column, from 0 to 1."""
    shared = spark.sparkContext.broadcast(votes)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for start in range(0, len(texts), BLOCK):
            rows = np.stack([features(text.as_py() or "") for text in texts[start:start + BLOCK]])
            scores.append(shared.value.score(rows))
        return pa.array(np.concatenate(scores), pa.float64())

    return score(text)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    votes = fit_votes(documents, labels)
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score_texts(spark, votes, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
