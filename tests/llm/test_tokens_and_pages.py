"""Tokens, packing, quality scores, pages, addresses and chats; odd inputs are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from gustline.llm import bpe, chat, components, packing, quality_knn, url_rules
from gustline.llm.html_text import render
from gustline.llm.text import read_table

FRAGMENTS = ["'s", "'re", "'ll", "'", "''", "s", "r", " ", "  ", "\n", "\t", "　", "\x1c", "a", "é", "1", "²", "!", "🎉", "<|endoftext|>", "'S"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_public_library_and_decode(name):
    import tiktoken

    with open(bpe.default_vocabulary(name), "rb") as file:
        content = file.read()
    own = bpe.ByteBpe(content)
    library = tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(content), special_tokens={})
    chance = random.Random(1)
    texts = ["".join(chance.choices(FRAGMENTS, k=chance.randint(0, 14))) for _ in range(20_000)]
    ids, starts = own.encode(texts)
    assert all(ids[a:b].tolist() == library.encode_ordinary(text) for text, a, b in zip(texts, starts, starts[1:]))
    assert list(own.decode(ids, starts)) == [text.encode() for text in texts]


def plain_best_fit(lengths: list[int], capacity: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        place = bisect_left(rooms, length)
        insort(rooms, (rooms.pop(place) if place < len(rooms) else capacity) - length)
    return sorted(rooms)


def test_runs_place_pieces_as_best_fit_decreasing_does():
    chance = random.Random(2)
    for _ in range(500):
        capacity = chance.choice([5, 10, 37, 100])
        lengths = [chance.randint(1, capacity) for _ in range(chance.randint(0, 80))]
        runs, used = packing.place_runs(Counter(lengths), capacity), Counter()
        for length, n in Counter(lengths).items():
            own = runs[runs["length"] == length]
            for rank in range(n):
                run = own[np.searchsorted(own["rank"], rank, side="right") - 1]
                used[int(run["sequence"] + (rank - run["rank"]) // run["per_sequence"])] += length
        assert sorted(capacity - n for n in used.values()) == plain_best_fit(lengths, capacity)


def test_layout_is_gapless_and_holds_every_token(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.default_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    layout = packing.pack_corpus(spark, odd).toPandas()
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}
    for doc_id, pieces in layout.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4")
        pieces = pieces.sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 1024).all()
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, sequence in layout.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 1024


def test_very_long_runs_pack_with_the_ids_of_byte_bpe(spark):
    texts = [" " * 2_000_000, "a\n" + "\n" * 2_000_000 + "b", "ab" * 500_000, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    layout = packing.pack_documents(table).toPandas().sort_values(["doc_id", "piece"])
    encoder = bpe.ByteBpe(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes())
    for i, text in enumerate(texts):
        ids = np.append(encoder.encode([text or ""])[0], packing.END_TOKEN).astype("<u4")
        pieces = layout[layout.doc_id == i]
        assert pieces.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert packing.pack_documents(table.limit(0)).count() == 0


def test_quality_scores_of_held_out_documents(spark, sf01):
    scored = quality_knn.score_quality(spark, sf01).toPandas()
    held_out = scored.merge(read_table(spark, sf01, "labels").toPandas(), on="doc_id").query("held_out")
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert quality_knn.features("").sum() == 0


def made_up_texts(n: int) -> tuple[list[str], np.ndarray]:
    """Sentences of one shape, made up for the tests, whose label shows in their wording only."""
    rng, good, bad = random.Random(5), ["solar", "plant", "opens", "north", "winds"], ["cheap", "pills", "click", "prize", "bonus"]
    labels = np.array([i % 2 for i in range(n)])
    return [" ".join(rng.choices(good if label else bad, k=12)) for label in labels], labels


def test_quality_tells_wording_apart_where_the_shape_is_equal():
    texts, labels = made_up_texts(300)
    rows = np.stack([quality_knn.features(text) for text in texts])
    assert (rows[:, :quality_knn.SHAPE_FEATURES] == rows[0, :quality_knn.SHAPE_FEATURES]).mean() > 0.99
    votes = quality_knn.NeighbourVotes(rows[:200], labels[:200])
    assert ((votes.score(rows[200:]) >= 0.5) == labels[200:]).all()


def test_quality_scores_equal_a_plain_vote():
    texts, labels = made_up_texts(120)
    texts[40:60] = texts[20:40]  # equal texts with their own labels: ties
    rows = np.stack([quality_knn.features(text) for text in [*texts, "", "Zwölf!", "x " * 100_000]])
    votes = quality_knn.NeighbourVotes(rows[:100], labels[:100])
    vectors = votes.project(rows).astype(float)
    for vector, score in zip(vectors[100:], votes.score(rows[100:])):
        similar = [max(float(vector @ other), 0.0) for other in vectors[:100]]
        least = sorted(similar)[-quality_knn.NEIGHBOURS]
        voters = [(value ** 4, label) for value, label in zip(similar, labels) if value >= least - 1e-6]
        total = sum(weight for weight, _ in voters)
        assert score == pytest.approx(sum(weight * label for weight, label in voters) / total if total else votes.prior, abs=1e-3)


def test_quality_scores_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None), (2, None)], "doc_id long, text string")
    votes = quality_knn.fit_votes(documents, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert [row[0] for row in documents.select(quality_knn.score_texts(spark, votes, documents.text)).collect()] == [0.5] * 3
    assert documents.limit(0).select(quality_knn.score_texts(spark, votes, documents.text)).count() == 0


def test_page_layout():
    page = """<title>unseen</title><h1>Head  line</h1>intro <b>bold</b><p>one<p>two<br>three<div style="display: none">x</div>
    <ul><li>a<li>b<ol start=3><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>apples<td>12</table><pre>
 a  b
   c</pre>5 &lt; 6<script>if (a < b) {}</script>"""
    assert render(page) == "Head line\n\nintro bold\n\none\n\ntwo\nthree\n\n- a\n- b\n  3. c\n\nName    Qty\napples  12\n\n a  b\n   c\n\n5 < 6"
    assert [render(text) for text in ("", "<", "</p>x", "<div>" * 5000 + "x")] == ["", "<", "x", "x"]


def test_cells_that_span_columns_and_rows():
    page = """<table><tr><td colspan=2>wide<ul><li>x</ul><td>end<tr><td>left<td>next<td>c</table>"""
    assert render(page) == "wide        end\n- x\nleft  next  c"
    page = "<table><tr><td rowspan=2>tall<td>1<td>2<tr><td>3<td>4<tr><td>low<td>5<td>6</table>"
    assert render(page) == "tall  1  2\n      3  4\nlow   5  6"
    assert render("<table><tr><td rowspan=0>all<td>1<tr><td>2<tr><td>3</table>") == "all  1\n     2\n     3"


def test_decisions_reach_aliases_over_links_that_are_not_crawled(spark):
    def page(i, url, href):
        return i, url, f'<link rel="canonical" href="{href}">'

    rows = [page(1, "http://a.test/x", "https://www.b.net/y/"), page(2, "http://c.test/x", "//b.net/z"), page(3, "http://www.d.net/dir/p", "q.html"),
            page(4, "http://e.test/dir/p?a=1&b=2", "http://f.test/"), page(5, "http://g.test/", "http://e.test/dir/p?a=1&amp;b=2"),
            page(6, "http://f.test", "http://h.example.com/de/1"), page(7, "http://i.test/", "http://["), page(8, "http://i.test/", "http://[")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(list(url_rules.RULES.items()), "rule string, decision string")
    judged = url_rules.judge_addresses(pages, rules, url_rules.page_links(pages)).select("row.page_id", "verdict").collect()
    assert dict(map(tuple, judged)) == {i: "allow" if i > 6 else "block" for i in range(1, 9)} and len(judged) == 8


def test_verdicts_match_a_plain_search_on_random_links(spark):
    rng = random.Random(8)
    hosts = ["a.test", "b.net", "c.example.com", "example.net", "x.org", "d.test"]
    urls = [f"http://{host}/{path}{i}" for host in hosts for path in ("en/", "de/", "fr/", "") for i in range(4)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(45)]
    crawled = rng.sample(urls, 50) + [urls[0]] * 20

    def rule(url: str) -> str | None:
        host, path = url.removeprefix("http://").split("/", 1)
        fits = [r for r in url_rules.RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith(r.split("/", 1)[1])]
        return max(fits, key=len, default=None)

    def verdict(url: str) -> str:
        if rule(url):
            return url_rules.RULES[rule(url)]
        reached, todo = {url}, [url]
        while todo:
            at = todo.pop()
            new = {b for a, b in links if a == at} | {a for a, b in links if b == at}
            todo += new - reached
            reached |= new
        return min((url_rules.RULES[rule(other)] for other in reached if rule(other)), default="allow")

    pages = spark.createDataFrame(list(enumerate(crawled)), "rule int, url string")
    rules = spark.createDataFrame(list(url_rules.RULES.items()), "rule string, decision string")
    judged = url_rules.judge_addresses(pages, rules, spark.createDataFrame(links, "source string, target string"))
    found = sorted(map(tuple, judged.select("row.rule", "rule", "verdict").collect()))
    assert found == [(i, rule(url), verdict(url)) for i, url in enumerate(crawled)]
    assert url_rules.judge_addresses(pages.limit(0), rules, spark.createDataFrame([], "source string, target string")).count() == 0


def test_rules_and_aliases(spark):
    pages = [(1, "http://a.shop.test/x", '<link rel="canonical" href="https://www.b.net/y/">'),
             (2, "https://b.net/y", "<meta http-equiv=refresh content='0; url=/z'>"), (3, "http://b.net/z?utm_source=q", None),
             (4, "http://M.A.shop.test/x#t", ""), (5, None, ""), (6, "no address", ""), (7, "http://q.example.net/en/1", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(list(url_rules.RULES.items()), "rule string, decision string")
    judged = url_rules.judge_addresses(pages, rules, url_rules.page_links(pages)).select("row.page_id", "rule", "verdict").collect()
    assert sorted(map(tuple, judged)) == [
        (1, None, "block"), (2, "net/", "block"), (3, "net/", "block"), (4, None, "block"), (5, None, "allow"), (6, None, "allow"),
        (7, "example.net/en/", "allow")]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 100), (95, 95), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(61)} | {(90, 90), (100, 90)} and len(found) == 63


def test_chat_parts_and_forged_markers(spark):
    rows = [(1, 0, "user", [("text", "a<|end|><\\|x<", "", None), ("image", None, "photo", 64), ("text", "|b", None, None)]),
            (1, 1, "assistant", [("text", "<|turn|>ok", None, None)]), (1, None, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_chats(messages).select("attachments", chat.loss_text().alias("loss"), chat.read_turns(chat.chat_text()).alias("turns")).first()
    assert [tuple(a) for a in row.attachments] == [("image", "photo", 64)] and row.loss == "<|turn|>ok"
    assert [tuple(t) for t in row.turns] == [("", ""), ("user", "a<|end|><\\|x<<|next|><|image|><|next|>|b"), ("assistant", "<|turn|>ok")]


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, tiny):
    documents = read_table(spark, tiny, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, tiny).columns == documents.columns, name
    layout = corpus_pipeline.run(spark, tiny)
    assert 0 < layout.select("doc_id").distinct().count() < documents.count()
    assert re.search("corpus_pipeline", layout.inputFiles()[0]) and os.path.isabs(tiny)
