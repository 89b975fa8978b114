"""Best-fit decreasing packing of token pieces into sequences of fixed capacity.

Pieces are placed longest first, each into the open sequence with the least room that still fits, found
in a segment tree over the possible remaining capacities. Pieces of one length are interchangeable and so
are sequences with the same room, so the placement is worked out for whole runs of equal pieces from a
count of pieces by length: at most `capacity` rows reach the driver, whatever the size of the corpus, and
the result is that of one packing over all pieces. Each piece then looks up its place by its rank among
the pieces of its length.

Null and empty texts give one piece that holds the end token only. Repeated rows are packed as often as
they occur. An empty table gives an empty layout.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.bpe import Vocabulary, default_vocabulary, read_ranks
from gustline.llm.text import read_table

CAPACITY, END_TOKEN = 1024, 2
#: Groups that the pieces of one length are dealt to while they are numbered.
DEALS = 1024
#: Texts of more characters go to ByteBpe, which gives the same ids: a pattern matcher's stack doesn't hold very long runs of white space.
LONG_TEXT = 200_000
#: How the public byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = np.dtype([(name, np.int64) for name in ("length", "rank", "per_sequence", "sequence", "offset")])


@functools.lru_cache(maxsize=2)
def _encoding(content: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})


def token_pieces(documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_token: int = END_TOKEN,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document's ids, cut into pieces of `capacity`; the first may be shorter."""
    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return vocabulary.bpe().encode([text])[0]
        return _encoding(vocabulary.content()).encode_to_numpy(text, disallowed_special=())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, checks = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_token).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for a, b in zip(bounds, bounds[1:]):
                    rows.append(row)
                    starts.append(a)
                    lengths.append(b - a)
                    checks.append(zlib.crc32(ids[a:b]))
            pieces = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class RoomTree:
    """Segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)

    def mark(self, room: int, present: bool) -> None:
        node = room + self._leaves
        self._any[node] = present
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least `length` that is present."""
        node = length + self._leaves
        while not self._any[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        return node - self._leaves


def place_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for counts of pieces by length, as runs sorted by length and rank.

    The pieces of a run, by rank from `rank` on, fill consecutive sequences from `sequence` on, with
    `per_sequence` of them in each, the first of them at `offset`.
    """
    tree, open_sequences, runs, opened = RoomTree(capacity), {}, [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            open_sequences.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, n = opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = open_sequences[room].pop()
                if not open_sequences[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            for start, size, per in ((first, full, each), (first + full, int(rest > 0), rest)):
                if size:
                    runs.append((length, rank, per, start, capacity - room))
                    leave(room - per * length, start, size)
                    rank, left = rank + size * per, left - size * per
            used = full + (rest > 0)
            leave(room, first + used, n - used)
    return np.sort(np.array(runs, RUN), order=["length", "rank"])


def best_fit(pieces: DataFrame, capacity: int = CAPACITY, deals: int = DEALS) -> DataFrame:
    """The pieces (any columns, with length from 1 to capacity) with sequence_id and offset added.

    The pieces are written to the checkpoint folder, since they are counted first and placed then.
    """
    names = pieces.columns
    dealt = pieces.select(F.struct("*").alias("piece"), F.col("length").alias("size"),
                          F.pmod(F.xxhash64(*names), F.lit(deals)).alias("deal")).checkpoint()
    counts = dealt.groupBy("size", "deal").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("deal")) - F.col("n"))
    totals = {row["size"]: row["n"] for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    within = F.row_number().over(Window.partitionBy("size", "deal").orderBy("piece")) - 1
    ranked = dealt.withColumn("within", within).join(before.drop("n"), ["size", "deal"])
    place = _placer(pieces.sparkSession, place_runs(totals, capacity))
    return (ranked.withColumn("place", place(F.col("size"), F.col("before") + F.col("within")))
            .select("piece.*", "place.sequence_id", "place.offset"))


def _placer(spark: SparkSession, runs: np.ndarray):
    shared = spark.sparkContext.broadcast(runs)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        runs, size, rank = shared.value, np.asarray(size), np.asarray(rank)
        reach = np.int64(1) << 44  # more pieces than one length can have
        run = runs[np.searchsorted(runs["length"] * reach + runs["rank"], size * reach + rank, side="right") - 1]
        sequence, nth = np.divmod(rank - run["rank"], run["per_sequence"])
        return pa.StructArray.from_arrays([pa.array(run["sequence"] + sequence), pa.array(run["offset"] + nth * size)],
                                          ["sequence_id", "offset"])

    return place


def pack_corpus(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary)


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The layout of sequences that hold all documents: one row for each piece."""
    tokens = Vocabulary(documents.sparkSession, vocabulary or default_vocabulary("byte_bpe_50k.json"))
    return best_fit(token_pieces(documents, tokens))
