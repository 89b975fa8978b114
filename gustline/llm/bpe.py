"""Byte-level BPE encoding and decoding in batches, with pre-tokenisation by array scans.

A batch of texts becomes one array of code points. Each code point gets a class (letter, number, space
before a word, apostrophe of a contraction and so on), and each class is a function from state to state.
Composing these functions is associative, so a doubling scan finds the state before every character, and
a table of (state, class) tells where a pre-token starts. No regular expression runs. The pre-tokens are
then merged into ids, once for each distinct one while it stays in a bounded cache.

Null texts count as empty and give no ids. Decoding the ids gives back the UTF-8 bytes of the text.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.text import read_table, text_or_empty

#: The characters that the split pattern of the public rank files takes as white space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pre-tokens kept with their ids in one Python worker; characters scanned and ids decoded at once.
CACHED_PIECES, CHUNK_CHARS, CHUNK_IDS = 200_000, 500_000, 250_000

LETTER, NUMBER, OTHER, SPACE_INSIDE, SPACE_BEFORE_WORD, LAST_SPACE, QUOTE_1, QUOTE_2 = range(8)
IN_WORD, IN_NUMBER, IN_OTHER, IN_SPACE, AFTER_SPACE, AFTER_LAST, ONE_LEFT, TWO_LEFT, CONTRACTED = range(9)
N_STATES = 9


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class `kind`, and whether a pre-token starts at it."""
    if kind == LETTER:
        if state in (TWO_LEFT, ONE_LEFT):
            return (ONE_LEFT if state == TWO_LEFT else CONTRACTED), False
        return IN_WORD, state not in (IN_WORD, AFTER_SPACE)
    if kind == NUMBER:
        return IN_NUMBER, state not in (IN_NUMBER, AFTER_SPACE)
    if kind in (OTHER, QUOTE_1, QUOTE_2):
        if kind == OTHER or state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, state not in (IN_OTHER, AFTER_SPACE)
        return (ONE_LEFT if kind == QUOTE_1 else TWO_LEFT), True
    if kind == SPACE_INSIDE:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_SPACE if kind == SPACE_BEFORE_WORD else AFTER_LAST), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions of the classes (8 to 15: at the start of a text), compositions, constant results, and starts.

    A function is a number; 255 in the third table marks functions whose result depends on the state.
    """
    functions = [tuple(_step(s, k)[0] for s in range(N_STATES)) for k in range(8)]
    functions += [(_step(AFTER_LAST, k)[0],) * N_STATES for k in range(8)]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    todo = list(known)
    while todo:
        first = todo.pop()
        for second in list(known):
            for f in (tuple(second[s] for s in first), tuple(first[s] for s in second)):
                if f not in known:
                    known[f] = len(known)
                    todo.append(f)
    composed = np.zeros((256, 256), np.uint8)
    for first, i in known.items():
        for second, j in known.items():
            composed[i, j] = known[tuple(second[s] for s in first)]
    constant = np.full(256, 255, np.uint8)
    for f, i in known.items():
        if len(set(f)) == 1:
            constant[i] = f[0]
    starts = np.array([[_step(s, k)[1] for k in range(8)] for s in range(N_STATES)])
    return np.array([known[f] for f in functions], np.uint8), composed.reshape(-1), constant, starts.reshape(-1)


@functools.cache
def _codepoint_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_INSIDE of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[SPACES] = SPACE_INSIDE
    return table


def split_points(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of joined texts start; text_starts has the place of each text's first code point, in order."""
    functions, composed, constant, starts = _automaton()
    kinds = _codepoint_classes()[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[text_starts] = True
    first[-1] = True
    before_word = kinds == SPACE_INSIDE
    before_word[:-1] &= kinds[1:] != SPACE_INSIDE
    before_word &= ~first[1:]
    kinds[before_word] = np.where(codes[before_word] == 0x20, SPACE_BEFORE_WORD, LAST_SPACE)
    _mark_contractions(codes, kinds, first)
    scanned = functions[kinds + np.uint8(8) * first[:-1]]
    reach = 1
    while (constant[scanned] == 255).any():  # each round doubles how many characters a function covers
        scanned[reach:] = composed[scanned[:-reach].astype(np.uint16) << 8 | scanned[reach:]]
        reach *= 2
    states = np.empty(len(codes), np.uint8)
    states[1:] = constant[scanned[:-1]]
    states[:1] = AFTER_LAST
    return np.flatnonzero(starts[states << 3 | kinds] | first[:-1])


def _mark_contractions(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> None:
    """Set the classes of apostrophes that s, t, m, d, re, ve or ll follows within the same text."""
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[~first[quotes + 1]]
    after = codes[quotes + 1]
    kinds[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = QUOTE_1
    longer = ~first[quotes + 2]
    quotes, after = quotes[longer], after[longer]
    pairs = after.astype(np.uint64) << np.uint64(32) | codes[quotes + 2]
    kinds[quotes[np.isin(pairs, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64))]] = QUOTE_2


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, or of a byte-level tokenizer's JSON file without its special tokens."""
    if content[:1] != b"{":
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    tokenizer = json.loads(content)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {added["content"] for added in tokenizer["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}


class _PieceCache(dict):
    """Pre-token to its place in the list of id runs; a missing one is merged on demand."""

    def __init__(self, merge):
        super().__init__()
        self.merge, self.ids, self.ends = merge, array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.ids.extend(self.merge(piece))
        self.ends.append(len(self.ids))
        self[piece] = place = len(self.ends) - 2
        return place


class ByteBpe:
    """Encoder and decoder for the content of one vocabulary file."""

    def __init__(self, content: bytes):
        self._content = content
        ranks = read_ranks(content)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._ends = np.cumsum([0, *map(len, tokens)])

    @functools.cached_property
    def _merge(self) -> Callable[[str], list[int]]:
        """The pair merging of one pre-token; made on first use, since workers that only decode don't need it."""
        import tiktoken

        ranks = read_ranks(self._content)
        return tiktoken.Encoding("ranks", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @functools.cached_property
    def _cache(self) -> _PieceCache:
        return _PieceCache(self._merge)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and where each text's ids start, with the total at the end."""
        ids, counts = [np.zeros(0, np.int32)], []
        for chunk in _chunks(texts):
            chunk_ids, chunk_counts = self._encode_chunk(chunk)
            ids.append(chunk_ids)
            counts.append(chunk_counts)
        return np.concatenate(ids), np.concatenate([[0], *counts]).cumsum()

    def _encode_chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        text_ends = np.cumsum([len(t) for t in texts])
        text_starts = np.concatenate([[0], text_ends[:-1]])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        points = split_points(codes, text_starts[text_starts < len(codes)])
        bounds = [*points.tolist(), len(joined)]
        if len(self._cache) > CACHED_PIECES:
            self._cache = _PieceCache(self._merge)
        cache = self._cache
        places = np.fromiter(map(cache.__getitem__, [joined[a:b] for a, b in zip(bounds, bounds[1:])]), np.int64, len(points))
        ends = np.array(cache.ends)
        lengths = ends[places + 1] - ends[places]
        totals = np.concatenate([[0], lengths.cumsum()])
        ids = np.array(cache.ids, np.int32)[_runs(ends[places], lengths)]
        return ids, totals[np.searchsorted(points, text_ends)] - totals[np.searchsorted(points, text_starts)]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
        """The bytes of each text, from the joined ids and where each text's ids start; the inverse of encode()."""
        first = 0
        while first < len(starts) - 1:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK_IDS, side="right")) - 1)
            part = ids[starts[first]:starts[last]]
            lengths = self._ends[part + 1] - self._ends[part]
            totals = np.concatenate([[0], lengths.cumsum()])
            data = self._bytes[_runs(self._ends[part], lengths)].tobytes()
            bounds = totals[starts[first:last + 1] - starts[first]].tolist()
            yield from (data[a:b] for a, b in zip(bounds, bounds[1:]))
            first = last


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    before = lengths.cumsum() - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of up to CHUNK_CHARS characters together; a longer text stands alone."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


@functools.lru_cache(maxsize=2)
def _worker_bpe(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A vocabulary file, read once on the driver and sent to each executor (a few MB at most)."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self._content = spark.sparkContext.broadcast(file.read())

    def content(self) -> bytes:
        """The file's bytes."""
        return self._content.value

    def bpe(self) -> ByteBpe:
        """This Python worker's encoder, made on first use."""
        return _worker_bpe(self.content())

    def encode(self, text: Column) -> Column:
        """The ids of a text as array<int>."""
        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            ids, starts = self.bpe().encode(text.as_py() for text in texts)
            return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))

        return encode(text_or_empty(text))

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for."""
        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            starts = np.asarray(lists.offsets) - lists.offsets[0].as_py()
            return pa.array(self.bpe().decode(np.asarray(lists.flatten()), starts), pa.binary())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    tokens = Vocabulary(spark, vocabulary or default_vocabulary("byte_bpe_50k.tiktoken"))
    ids = read_table(spark, data_dir, "documents").select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2(tokens.decode(F.col("ids")), 256).alias("decoded_sha256"))
