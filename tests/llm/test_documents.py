"""Jobs on documents, compared with SQL and with plain Python over small tables; all odd rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from gustline.llm import exact_dedup, near_dup, pii, quality_rules
from gustline.llm.text import read_table

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, id string, row string, n_words string"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def texts_of(spark, folder: str) -> list[tuple]:
    return [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]


def odd_rows(spark):
    """Nulls, empty and long texts, ties, a repeated row, and columns named like those that jobs use inside."""
    long = " ".join(f"word{i}" for i in range(20_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, long.upper()), (6, "short"), (6, "short"), (None, "short"), (7, "É"), (8, "é")]
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], DOCUMENTS)


def test_exact_copies_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_texts_that_share_a_digest_are_told_apart(spark, folder):
    documents = read_table(spark, folder, "documents")
    columns = ["id", "keep_id", "group_size"]
    exact = exact_dedup.exact_groups(documents).select(columns).collect()
    weak = exact_dedup.exact_groups(documents, hashed=lambda text: (F.length(text) % 40).cast("string")).select(columns).collect()
    assert sorted(weak, key=str) == sorted(exact, key=str)


def test_a_hot_group_is_spread_over_partitions(spark):
    table = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "the same").otherwise(F.concat(
        F.lit("pair "), F.floor(F.col("id") / 4).cast("string"))).alias("text")).repartition(8)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        _, rows = exact_dedup.shared_digests(table)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 8000 and max(sizes) < 1500


def test_one_row_stays_of_equal_texts(spark):
    kept = exact_dedup.drop_exact_copies(odd_rows(spark))
    assert kept.columns == ["doc_id", "text", "id", "row", "n_words"]
    assert sorted((r.doc_id for r in kept.collect())) == [2, 3, 5, 6, 7, 8]
    assert exact_dedup.drop_exact_copies(odd_rows(spark).limit(0)).count() == 0


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if seen[window] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_counts(spark, folder):
    texts = dict(texts_of(spark, folder))
    for row in quality_rules.score_documents(spark, folder).collect():
        expected = plain_measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.base_failed and row.kept)


def test_quality_policy_and_ablations_read_the_bits(spark):
    fine = " ".join(f"word{i}" for i in range(40))
    rows = [(1, fine, "", "", ""), (2, "too short", "", "", ""), (3, fine.replace(" ", " | "), "", "", ""), (4, None, "", "", "")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    assert [r.doc_id for r in quality_rules.keep_good_documents(documents).collect()] == [1]
    told = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(quality_rules.quality_ledger(documents)).collect()}
    assert told["few_words"] == (2, 2) and told["many_symbols"] == (1, 1) and told["shouting"] == (0, 0)
    assert quality_rules.keep_good_documents(odd_rows(spark)).count() == 2


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(WORD, (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_components(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(i for i in sets if sets[i]), 2):
        if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_components_match_all_pairs(spark, folder):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_copies(spark, folder).collect()}
    assert found == plain_components(texts_of(spark, folder), 3, 85)


def test_near_components_of_a_large_group_descend_several_levels(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i % 60 * 3] + [f"own{i}"] + words[i % 60 * 3 + 1:])) for i in range(240)]
    found = near_dup.near_components(spark.createDataFrame(rows, "doc_id long, text string"), words=3, similarity=0.85, node_rows=40)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_components(rows, 3, 85)


def test_copies_that_link_only_to_one_original_of_a_large_group(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [set(Random(k).sample(range(4, 196, 4), 7)) for k in range(200)]
    rows = [(k, " ".join(f"own{k}" + word if i in changed[k] else word for i, word in enumerate(words))) for k in range(200)]
    assert len({component for _, component in plain_components(rows, 3, 80).values()}) == 200
    rows.append((200, " ".join(words)))
    found = near_dup.near_components(spark.createDataFrame(rows, "doc_id long, text string"), words=3, similarity=0.8, node_rows=20)
    assert {r.id: r.component_id for r in found.collect()} == dict.fromkeys(range(201), 0)


def test_near_copies_of_odd_rows(spark):
    found = {(r.id, r.n_shingles): r.component_id for r in near_dup.near_components(odd_rows(spark)).collect()}
    assert found == {(1, 0): 1, (2, 0): 2, (3, 0): 3, (4, 19_996): 4, (5, 19_996): 4, (6, 1): 6, (None, 1): None, (7, 1): 7, (8, 1): 8}
    kept = near_dup.drop_near_copies(odd_rows(spark))
    assert kept.columns == ["doc_id", "text", "id", "row", "n_words"] and kept.count() == 9
    assert near_dup.near_components(odd_rows(spark).limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_private_spans_match_plain_search(spark, folder):
    texts = dict(texts_of(spark, folder))
    for row in pii.report_private(spark, folder).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if passes(kind, m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans.startswith(",".join(spans))


def test_terms_that_disclose_an_address_are_replaced(spark):
    # Invented name, address and numbers.
    rows = [(i, f"a{i} mail {i} of Zorblax to joe@x.example now b{i} c{i}") for i in range(8)]
    rows += [(20 + i, "mail of now to") for i in range(12)] + [(40, "Zorblax wrote"), (41, None), (42, "call +1 (555) 010-9999 or 10.0.0.256")]
    clean = {r.doc_id: r.text for r in pii.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[3] == "a3 mail 3 of <TERM> to <EMAIL> now b3 c3"
    assert (clean[25], clean[40], clean[41], clean[42]) == ("mail of now to", "<TERM> wrote", None, "call <PHONE> or 10.0.0.256")
    assert pii.redact_documents(odd_rows(spark)).columns == ["doc_id", "text", "id", "row", "n_words"]


def test_a_text_that_repeats_an_address_counts_once(spark):
    # Invented address and words.
    repeated = " ".join(f"{'x' * 70} a{i} gearbox joe@x.example b{i} {'y' * 70}" for i in range(6))
    rows = [(0, repeated)] + [(i, f"the gearbox number {i}") for i in range(1, 10)]
    clean = {r.doc_id: r.text for r in pii.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[3] == "the gearbox number 3" and "gearbox <EMAIL>" in clean[0]


def test_a_name_beside_an_address_in_few_texts_is_replaced_unless_they_are_copies(spark):
    # Invented names and addresses.
    rows = [(i, f"a{i} wrote Zorblax joe@x.example b{i}") for i in range(2)]
    rows += [(10 + i, f"a{10 + i} wrote Quimby ann@y.example in the same passage") for i in range(2)]
    rows += [(20 + i, "they wrote in the same passage") for i in range(9)]
    clean = {r.doc_id: r.text for r in pii.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (clean[1], clean[11]) == ("a1 wrote <TERM> <EMAIL> b1", "a11 wrote Quimby <EMAIL> in the same passage")


def test_terms_are_words_without_the_punctuation_around_them(spark):
    # Invented names and addresses.
    rows = [(i, f"a{i} (Zorblax), joe@x.example b{i}") for i in range(4)]
    rows += [(10, "ask 'Zorblax', or Zorblax-Hill"), (11, "Mail: none"), (12, "!" * 200_000 + "Zorblax" + "." * 200_000)]
    rows += [(20 + i, f"b{i} Mail:ann{i}@y.example c{i}") for i in range(4)]
    clean = {r.doc_id: r.text for r in pii.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == "a1 (<TERM>), <EMAIL> b1"
    assert (clean[10], clean[11]) == ("ask '<TERM>', or Zorblax-Hill", "Mail: none")
    assert clean[12] == "!" * 200_000 + "<TERM>" + "." * 200_000 and clean[21] == "b1 Mail:<EMAIL> c1"
    assert pii.redact_documents(odd_rows(spark).limit(0)).count() == 0
