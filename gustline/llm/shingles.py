"""Sets of word shingles as 64-bit hashes, with minwise signatures, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS, MINHASHES, CHUNK_BYTES = 3, 128, 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_BASE = 0x5851F42D4C957F2D
_POWERS = {1: _powers(_BASE, 1 << 16), -1: _powers(pow(_BASE, -1, 1 << 64), 1 << 16)}
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power(sign: int, size: int) -> np.ndarray:
    if len(_POWERS[sign]) < size:
        _POWERS[sign] = _powers(_BASE if sign > 0 else pow(_BASE, -1, 1 << 64), 2 * size)
    return _POWERS[sign][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ values >> np.uint64(32)) * _ODD
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of each word of lower-cased bytes that start a text at 0 and end with a space."""
    space = (data == 0x20) | (data >= 9) & (data <= 13)
    edges = np.diff(space.view(np.int8), prepend=1)
    starts = np.flatnonzero(edges == -1)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    terms = np.where(space, np.uint64(0), data + np.uint64(1)) * _power(1, len(data))
    lengths = (np.flatnonzero(edges == 1)[-len(starts):] - starts).astype(np.uint64)
    return starts, mix(np.add.reduceat(terms, starts) * _power(-1, len(data))[starts] + lengths * _ODD)


def shingle_hashes(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts, joined and with repeats, and where each text's begin, with the total at the end.

    A text with fewer words than a shingle has one hash, of all its words; one without words has none.
    """
    encoded = [text.encode() + b" " for text in texts]
    ends = np.cumsum([len(text) for text in encoded])
    places, words = _word_hashes(_LOWER[np.frombuffer(b"".join(encoded), np.uint8)])
    counts = np.diff(np.searchsorted(places, ends), prepend=0)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    left = np.repeat(counts.cumsum(), counts) - np.arange(len(words))  # words from here to the end of the text
    hashes = np.zeros(len(words), np.uint64)
    for i in range(size):
        hashes = mix(hashes + np.where(left > i, padded[i:len(words) + i], np.uint64(i + 1)))
    first = left == np.repeat(counts, counts)
    totals = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return hashes[(left >= size) | first], np.concatenate([[0], totals.cumsum()])


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MINHASHES minwise values of 16 bits for each text with shingles; texts without have zeros."""
    out = np.zeros((len(bounds) - 1, MINHASHES), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(hashes * factor, bounds[full])
            out[full, i] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def describe(texts: list[str], size: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct shingle hashes in order, signature) of each text."""
    first = 0
    while first < len(texts):
        last, total = first, 0
        while last < len(texts) and (last == first or total + len(texts[last]) <= CHUNK_BYTES):
            total += len(texts[last])
            last += 1
        hashes, bounds = shingle_hashes(texts[first:last], size)
        signed = signatures(hashes, bounds)
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            yield np.unique(hashes[a:b]), signed[i]
        first = last
