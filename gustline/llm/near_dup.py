"""Near-duplicate detection by a chosen-path set similarity join over word shingles.

Every document is a set of shingles with a minwise signature. A tree deals documents to nodes: each node
chooses one or two places of the signature, and its documents go to the child of the value they have
there, so that similar documents stay together on some path while others part. Nodes with few documents
are compared exhaustively; several independent trees make up for paths on which a pair parts. Large nodes
descend on more paths, as many as it takes for a pair to meet as surely at any depth as after the first
levels. A large node that this doesn't make easier to compare, because its documents are too alike, stays.

Comparing signatures in the nodes gives clusters that hold every likely link: a pair right at the threshold is missed
about once in 10,000 times by its signatures, and as rarely because it parts in every tree, unless others connect it. Only then are the full sets
of clustered documents brought together, once each, and links confirmed on them. A cluster too large for
one task is confirmed node by node instead, so no task holds many more than `NODE_ROWS` sets. The large nodes
that stay are dealt to parts; all documents of a node that these leave unconnected then meet in pairs of
parts. Links are joined to components by Spark rounds; copies of one set are represented by the smallest id from the start.

Null texts, and texts without words, have empty sets and are linked with nothing. Rows without an id
are linked with nothing either. Ids should be unique; repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.shingles import MINHASHES, describe, mix
from gustline.llm.text import read_table

#: Independent trees; levels that every document descends before nodes are counted; rows of a node that are
#: compared in one task; the most pairs that a node's children may have, as a share of its own; rows sent to every executor.
TREES, FIRST_LEVELS, NODE_ROWS, WORTHWHILE, BROADCAST_ROWS = 8, 2, 4096, 0.8, 500_000
#: Standard errors by which signatures may fall short of the threshold: for a likely link, and for a pair whose full sets decide.
LIKELY_ERRORS, CONFIRM_ERRORS = 4, 6


def _parting(parted: float, similarity: float, share: float) -> float:
    """How likely a pair parts on all paths of a node, if it does so with a chance of `parted` in each child that it shares."""
    one = 1 - similarity + similarity * parted
    return one * (1 - share * (1 - one))


def _shares(similarity: float) -> tuple[float, float]:
    """The shares of nodes that choose two places: in the first levels, and in later ones.

    The first gives 1 / similarity places on average; the second is what keeps a pair from parting more often than before.
    """
    first, parted = min(1.0, 1 / similarity - 1), 0.0
    for _ in range(FIRST_LEVELS):
        parted = _parting(parted, similarity, first)
    one = 1 - similarity + similarity * parted
    return first, min(1.0, (1 - parted / one) / (1 - one)) if 0 < one < 1 else 0.0


def _descend(nodes: np.ndarray, signatures: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and their child nodes; a `share` of the nodes chooses two places, the others one."""
    second = np.flatnonzero(mix(nodes ^ np.uint64(0xA5A5)) % np.uint64(10_000) < np.uint64(10_000 * share))
    rows = np.concatenate([np.arange(len(nodes)), second])
    choice = mix(nodes)
    places = np.concatenate([choice, (choice[second] >> np.uint64(20)) + np.uint64(1)]) % np.uint64(MINHASHES)
    values = signatures[rows, places.astype(np.int64)]
    return rows, mix(nodes[rows] + (places << np.uint64(16) | values) * np.uint64(2) + np.uint64(1))


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, MINHASHES)


def _lists(rows: np.ndarray, nodes: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(nodes[order].view(np.int64)))


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_id, signature) of documents (id, text)."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signed = [], [], []
            for hashes, signature in describe([text.as_py() or "" for text in batch["text"]], words):
                sizes.append(len(hashes))
                ids.append(hashlib.md5(hashes).digest() if len(hashes) else None)
                signed.append(signature.tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                              pa.array(signed, pa.binary())], ["id", "n_shingles", "set_id", "signature"])

    return documents.mapInArrow(summarise, "id long, n_shingles long, set_id binary, signature binary")


def tree_nodes(sets: DataFrame, similarity: float, trees: int = TREES, node_rows: int = NODE_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """(node, id) of the nodes with 2 to `node_rows` documents of (id, signature), and of larger ones whose documents are alike."""
    first_share, later_share = _shares(similarity)

    @F.arrow_udf("array<long>")
    def start(signed: pa.Array) -> pa.Array:
        signatures, n = _signature_rows(signed), len(signed)
        rows = np.tile(np.arange(n), trees)
        nodes = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), n)
        for _ in range(FIRST_LEVELS):
            taken, nodes = _descend(nodes, signatures[rows], first_share)
            rows = rows[taken]
        return _lists(rows, nodes, n)

    @F.arrow_udf("array<long>")
    def descend(node: pa.Array, signed: pa.Array) -> pa.Array:
        return _lists(*_descend(np.asarray(node).view(np.uint64), _signature_rows(signed), later_share), len(node))

    def counted(members: DataFrame) -> DataFrame:
        return members.join(members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node").checkpoint()

    members = counted(sets.select("id", F.explode(start("signature")).alias("node")))
    done, alike = members.where(F.col("n") <= node_rows).select("node", "id"), None
    large = members.where(F.col("n") > node_rows)
    while not large.isEmpty():
        children = counted(large.join(sets.select("id", "signature"), "id").select(
            "id", F.col("node").alias("parent"), F.col("n").alias("n_parent"), F.explode(descend("node", "signature")).alias("node")))
        most = WORTHWHILE * F.col("n_parent") * (F.col("n_parent") - 1)
        stuck = (children.groupBy("parent", "n_parent").agg(F.sum(F.col("n") - 1).alias("pairs"))
                 .where(F.col("pairs") > most).select("parent").checkpoint())
        stay = large.join(stuck.withColumnRenamed("parent", "node"), "node", "left_semi").select("node", "id")
        alike = stay if alike is None else alike.unionByName(stay)
        children = children.join(stuck, "parent", "left_anti").select("node", "id", "n")
        done = done.unionByName(children.where(F.col("n") <= node_rows).select("node", "id"))
        large = children.where(F.col("n") > node_rows)
    return done, alike


def _parts_of_alike(members: DataFrame, node_rows: int) -> DataFrame:
    """Deal large nodes to parts that share the node's smallest id."""
    firsts = members.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    dealt = members.join(firsts, "node").withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(2 * F.col("n") / node_rows)))
    dealt = dealt.select(F.xxhash64("node", "part").alias("node"), F.explode(F.array("id", "first")).alias("id"))
    return dealt.distinct()


def _pairs_of_parts(members: DataFrame, components: DataFrame, node_rows: int) -> DataFrame:
    """(block, id, component) in which any two documents of a node that are in different components meet.

    The node's largest component needs to meet the rest only, so a node that is connected already has no blocks.
    """
    rows = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n"))
    nodes = sizes.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    nodes = nodes.select("node", F.col("main.component").alias("main"), F.ceil(2 * (F.col("n") - F.col("main.n")) / node_rows).alias("rest_parts"),
                         F.ceil(2 * F.col("main.n") / node_rows).alias("main_parts"))
    is_main, dealt = F.col("component") == F.col("main"), F.xxhash64("id")
    part = F.when(is_main, F.col("rest_parts") + F.pmod(dealt, "main_parts")).otherwise(F.pmod(dealt, "rest_parts"))
    last = F.when(is_main, F.col("rest_parts")).otherwise(F.col("rest_parts") + F.col("main_parts")) - 1
    met = rows.join(nodes, "node").select("node", "id", "component", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    return met.select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id", "component")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in order of the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch[key])
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[0][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(bounds[:-2], bounds[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(bounds[-2]))
    if held:
        yield pa.Table.from_batches(held)


def _stars(ids: np.ndarray, signatures: np.ndarray, least: float, linked=None) -> tuple[np.ndarray, np.ndarray]:
    """Each id that is connected to a smaller one, and the smallest id (the ids are in order) that it is connected to.

    Rows are connected if their signatures agree in a share of at least `least` and, with `linked`, if
    linked(i, j) confirms it. Rows that are connected already are not compared again.
    """
    labels = np.arange(len(ids))
    for i in range(len(ids) - 1):
        others = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
        alike = (signatures[others] == signatures[i]).mean(1)
        near = np.flatnonzero(alike >= least)
        for j in others[near[np.argsort(-alike[near], kind="stable")]].tolist():
            if labels[i] != labels[j] and (linked is None or linked(i, j)):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    members = np.flatnonzero(labels != np.arange(len(ids)))
    return ids[members], ids[labels[members]]


def _link_batches(stars: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for star in stars:
        if len(star[0]):
            held.append(star)
        if len(held) == 1000:
            yield _link_batch(held)
            held = []
    if held:
        yield _link_batch(held)


def _link_batch(stars: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([star[k] for star in stars]), pa.int64()) for k in (0, 1)], ["a", "b"])


def _likely_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(a, b) that connect the documents of each node whose signatures are alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _link_batches(_stars(np.asarray(group["id"]), _signature_rows(group["signature"]), least)
                                 for group in _groups(batches, "node"))

    rows = members.join(sets.select("id", "signature"), "id").repartition("node").sortWithinPartitions("node", "id")
    return rows.mapInArrow(compare, "a long, b long")


def _alike_across(blocks: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """(id, block) of the rows (block, id, component) whose signature is like that of another component's row in the block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "block"):
            components, signatures = np.asarray(group["component"]), _signature_rows(group["signature"])
            alike = np.zeros(len(components), bool)
            for i in range(len(components) - 1):
                others = np.flatnonzero(components[i + 1:] != components[i]) + i + 1
                near = others[(signatures[others] == signatures[i]).mean(1) >= least] if len(others) else others
                alike[near] = True
                alike[i] |= len(near) > 0
            if alike.any():
                yield from group.select(["id", "block"]).filter(pa.array(alike)).combine_chunks().to_batches()

    rows = blocks.join(sets.select("id", "signature"), "id").repartition("block").sortWithinPartitions("block", "id")
    return rows.mapInArrow(compare, "id long, block long")


def _confirmed_links(documents: DataFrame, blocks: DataFrame, words: int, similarity: float, least: float) -> DataFrame:
    """(a, b) that connect the documents of each block (id, block) whose full sets are similar enough."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = list(describe([text.as_py() or "" for text in part["text"]], words))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["blocks"], pa.array([hashes.tobytes() for hashes, _ in found], pa.binary()),
                     pa.array([signature.tobytes() for _, signature in found], pa.binary())], ["id", "blocks", "hashes", "signature"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _link_batches(confirm_block(group) for group in _groups(batches, "block"))

    def confirm_block(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(hashes.as_py(), np.uint64) for hashes in group["hashes"]]

        def linked(i: int, j: int) -> bool:
            total = len(sets[i]) + len(sets[j])
            if min(len(sets[i]), len(sets[j])) * 100 < round(100 * similarity) * max(len(sets[i]), len(sets[j])):
                return False
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= round(100 * similarity) * (total - shared)

        return _stars(np.asarray(group["id"]), _signature_rows(group["signature"]), least, linked)

    wanted = blocks.groupBy("id").agg(F.collect_list("block").alias("blocks"))
    wanted = F.broadcast(wanted) if blocks.count() <= BROADCAST_ROWS else wanted
    sets = documents.join(wanted, "id").mapInArrow(load, "id long, blocks array<long>, hashes binary, signature binary")
    rows = sets.select("id", "hashes", "signature", F.explode("blocks").alias("block"))
    return rows.repartition("block").sortWithinPartitions("block", "id").mapInArrow(confirm, "a long, b long")


def near_components(documents: DataFrame, words: int = 5, similarity: float = 0.8, id_column: str = "doc_id",
                    text_column: str = "text", trees: int = TREES, node_rows: int = NODE_ROWS) -> DataFrame:
    """(id, n_shingles, component_id) of each row; component_id is the smallest id that links can reach.

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity of at least
    `similarity` (compared in whole percent).
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    every = shingle_sets(texts, words).checkpoint()
    firsts = (every.where("set_id IS NOT NULL AND id IS NOT NULL").groupBy("set_id")
              .agg(F.min("id").alias("id"), F.min("signature").alias("signature")).checkpoint())
    error = math.sqrt(similarity * (1 - similarity) / MINHASHES)
    least, least_confirmed = similarity - LIKELY_ERRORS * error, similarity - CONFIRM_ERRORS * error
    members, alike = tree_nodes(firsts, similarity, trees, node_rows)
    if alike is not None:
        members = members.unionByName(_parts_of_alike(alike, node_rows)).checkpoint()
    clusters = connected_components(_likely_links(members, firsts, least)).withColumnRenamed("node", "id").checkpoint()
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    clusters = clusters.join(sizes, "component")
    whole = clusters.where(F.col("n") <= node_rows).select("id", F.col("component").alias("block"))
    parts = members.join(clusters.where(F.col("n") > node_rows).select("id", "component"), "id").select(
        "id", F.xxhash64("node", "component").alias("block"))
    links = _confirmed_links(texts, whole.unionByName(parts).checkpoint(), words, similarity, least_confirmed)
    components = connected_components(links).toDF("id", "component")
    if alike is not None:
        components = components.checkpoint()
        apart = _alike_across(_pairs_of_parts(alike, components, node_rows), firsts, least).checkpoint()
        more = _confirmed_links(texts, apart, words, similarity, least_confirmed)
        components = connected_components(more.unionByName(components.toDF("a", "b"))).toDF("id", "component")
    components = components.withColumnRenamed("id", "first_id")
    found = firsts.select("set_id", F.col("id").alias("first_id")).join(components, "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component")).checkpoint()
    return every.select("id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: three-word shingles, similarity of at least 0.85."""
    found = near_components(read_table(spark, data_dir, "documents"), words=3, similarity=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, without those that a near copy with a smaller id stands for."""
    found = near_components(documents, id_column=id_column, text_column=text_column)
    dropped = found.where("id != component_id").select("id").distinct().checkpoint()
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    return documents.join(dropped, documents[id_column].cast("long") == dropped["id"], "left_anti")
