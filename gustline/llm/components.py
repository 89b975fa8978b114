"""Connected components of a link table, computed by Spark rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that the links of one node are dealt to, so that a node with very many links does not fill one task.
CELLS = 256


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; component is the least node that can be reached.

    `links` has two columns of one type; direction, repeats, self-links and nulls do not matter. Each round
    links the neighbours of every node to the least of them, and is written to the checkpoint folder.
    """
    first, second = (F.col(name) for name in links.columns)
    stars = _ordered(links.where(first != second), first, second).checkpoint()
    before, state = None, _fingerprint(stars)
    while state != before:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = F.least("node", "least")
        larger = _with_least(both).where(F.col("root") > F.col("node"))
        stars = _ordered(larger.select(F.col("root").alias("node"), least.alias("least")), F.col("node"), F.col("least"))
        smaller = _with_least(stars).select("node", "least", F.explode(F.array("node", "root")).alias("member"))
        stars = _ordered(smaller.where("member != least"), F.col("member"), F.col("least")).checkpoint()
        before, state = state, _fingerprint(stars)
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)


def _ordered(links: DataFrame, first: Column, second: Column) -> DataFrame:
    return links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root")).distinct()


def _with_least(links: DataFrame) -> DataFrame:
    """The links (node, root) with the least root of their node."""
    dealt = links.withColumn("cell", F.pmod(F.xxhash64("root"), F.lit(CELLS)))
    cells = dealt.groupBy("node", "cell").agg(F.min("root").alias("least"))
    nodes = cells.groupBy("node").agg(F.min("least").alias("least"))
    return dealt.join(cells.select("node", "cell").join(nodes, "node"), ["node", "cell"]).drop("cell")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
