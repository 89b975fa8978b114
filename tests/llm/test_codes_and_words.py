"""Vector codes, spelling variants and fingerprints against plain Python; all odd rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import fingerprints, spelling, vector_codes
from gustline.llm.text import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, str]:
    """Codes and errors by id, with every distance worked out in whole numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for _, v in cut:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for k, found in members.items():
                books[p][k] = [sum(column) // len(found) for column in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut}
    return {i: ("".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near)) for i, near in found.items()}, digest


def test_codes_match_a_full_search(spark, folder):
    rows = [tuple(r) for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    expected, digest = plain_codes([(i, v) for i, v, _ in rows])
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += expected.get(i, ("", 0))[1]
    labels = {i: label for i, _, label in rows}
    found = vector_codes.compress_embeddings(spark, folder).collect()
    assert {(r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == {
        (i, code, error, by_label[labels[i]], digest) for i, (code, error) in expected.items()}
    assert len(found) == len(expected)


def test_nearest_entries_keeps_the_lower_of_equal_entries():
    rng = np.random.default_rng(3)
    for size, width in ((1, 3), (5, 2), (16, 4)):
        values, entries = rng.integers(-4, 5, (500, width)), rng.integers(-4, 5, (size, width))
        distances = np.square(values[:, None] - entries).sum(axis=2)
        nearest, best = vector_codes.nearest_entries(values, entries)
        assert (nearest == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 0.25], 1, "x"), (2, None, 1, "x"), (3, [nan, 0.0, 0.0], 1, "x"), (4, [0.0, inf, 0.0], 1, "x"), (5, [0.0, None, 0.0], 1, "x"),
            (6, [1.0], None, "x"), (7, [3e38, -3e38, 0.0], None, "x"), (7, [3e38, -3e38, 0.0], None, "x"), (None, [0.5, -0.5, 0.25], None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row string")
    books = vector_codes.fit_codebooks(table, parts=2)
    coded = vector_codes.encode_vectors(table, books)
    found = coded.select("row.vec_id", "row.row", "code", "error").collect()
    assert sorted((str(r.vec_id), r.error) for r in found) == [("1", 0), ("7", 0), ("7", 0), ("None", 0)]
    back = coded.where("row.vec_id = 1").select(vector_codes.decode_vectors(F.col("code"), books).alias("v")).first().v
    assert back == pytest.approx([0.5, -0.5, 0.25], abs=1 / 4096)
    empty = table.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    """Every word's near words by way of all words with one character left out."""
    holes: dict[tuple, set] = {}
    for word in counts:
        for i in range(len(word)):
            holes.setdefault(word[:i] + word[i + 1:], set()).add(word)
    near: dict[str, set] = {word: set() for word in counts}
    for hole, words in holes.items():
        for a, b in combinations(sorted(words | ({hole} & counts.keys())), 2):
            if one_edit(a, b):
                near[a].add(b)
                near[b].add(a)
    forms = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda other: (-counts[other], other))
            if counts[best] >= 5 * counts[word]:
                forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), counts.get(form)))
    return rows


def test_spelling_variants_match_plain_python(spark, folder):
    counts = Counter()
    for doc_id, text in read_table(spark, folder, "documents").select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    frequent = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    found = [tuple(r) for r in spelling.spelling_variants(spark, folder).collect()]
    assert len(found) == len(frequent) and set(found) == plain_variants(frequent)


def test_near_words_of_a_dense_vocabulary(spark):
    rng = Random(5)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(900)})
    counts = {word: rng.choice([5, 5, 30, 200, 2000]) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(r) for r in spelling.group_variants(table).collect()]
    assert len(found) == len(words) and set(found) == plain_variants(counts)


def test_words_of_odd_documents(spark):
    long = "Spelling " * 50_000
    rows = [(1, None, "x"), (2, "", "x"), (None, "Étéééé " * 6, "x"), (4, long, "x"), (5, "speling " * 7, "x"), (5, "speling " * 7, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {r.word: r for r in spelling.group_variants(spelling.count_words(table, slip=None)).collect()}
    assert {word: r.n for word, r in found.items()} == {"spelling": 50_000, "speling": 14, "Étéééé": 6}
    assert found["speling"].root == "spelling"
    assert spelling.group_variants(spelling.count_words(table.limit(0))).count() == 0


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def similarity(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_estimate_shingle_similarity(spark, folder):
    texts = sorted((r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").select("doc_id", "text").collect())
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, folder).collect()}
    assert len(found) == len(texts)
    errors, prints = [], {}
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        errors += [row.near_edited - similarity(text, edited), row.near_next - similarity(text, after)]
    assert abs(np.mean(errors)) < 0.01 and np.sqrt(np.mean(np.square(errors))) < 0.03 and np.abs(errors).max() < 0.2


def test_fingerprints_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(100_000))
    texts = [None, "", " \n", "one", "ONE", "one two", long, long + " more", "É", "é"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    packed = {r.id: r.p for r in table.select("id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()}
    assert packed[0] is packed[1] is packed[2] is None and packed[3] == packed[4] != packed[5] and packed[8] != packed[9]
    pairs = spark.createDataFrame([(packed[a], packed[b]) for a, b in ((0, 1), (0, 3), (3, 4), (3, 5), (6, 7))], "a array<long>, b array<long>")
    likes = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert likes[:3] == [1.0, 0.0, 1.0] and likes[3] < 0.2 and likes[4] > 0.95


def test_next_rows_of_scattered_and_repeated_ids(spark):
    rng = Random(1)
    ids = [rng.choice([rng.randint(-50, 50), rng.randint(-10**15, 10**15)]) for _ in range(700)] + [7] * 300 + [None] * 3
    rows = sorted(((i, f"t{k}") for k, i in enumerate(ids)), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "id long, text string")
    found = fingerprints.with_next(table, "id", {"following": "text"}, "text").collect()
    assert {r.text: r.following for r in found} == {a[1]: b[1] for a, b in zip(rows, rows[1:] + rows[:1])}
    assert len(found) == len(rows)
    assert fingerprints.with_next(table.limit(0), "id", {"following": "text"}, "text").count() == 0
    assert fingerprints.with_next(table.where("id = 7").limit(1), "id", {"following": "text"}, "text").first().following is not None
