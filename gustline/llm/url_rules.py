"""Block and allow rules for web addresses, carried over to the aliases of an address.

A rule names a host and the start of a path, such as `example.net/en/`; it fits the host and all its
subdomains. The longest rule that fits decides. An address that no rule fits takes the decision of its
aliases: addresses that differ only in scheme, `www.` or `m.`, tracking parameters, fragment or a final
slash, and those that redirects and canonical links connect, over any number of steps. Rules count for
every address that a link starts from or leads to, crawled or not. An allow rule on one alias outweighs
block rules on others; without any, the address is allowed.

A null address, or one without `://`, has an empty host and path, fits no rule and is allowed. Repeated rows
stay separate and get the same verdict. An address may be that of any share of the rows: it is judged once,
and its verdict goes to `CELLS` groups of its rows.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gustline.llm.components import connected_components
from gustline.llm.text import ascii_lower, read_table, text_or_empty

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Groups that the rows of one address are dealt to.
CELLS = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address, without query and fragment."""
    url = text_or_empty(url)
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def alias_key(url: Column) -> Column:
    """What addresses of the same page have in common; null where there is no host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(text_or_empty(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|gclid|fbclid)="))), "&")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, "/+$", ""), F.lit("?"), kept))


def _resolved(source: str | None, target: str) -> str:
    try:
        return urljoin(source or "", unescape(target))
    except ValueError:  # such as an unfinished IPv6 host
        return target


@F.arrow_udf(StringType())
def resolve_link(source: pa.Array, target: pa.Array) -> pa.Array:
    """The full address of a link as it is written in a page of address `source`."""
    return pa.array(map(_resolved, source.to_pylist(), target.to_pylist()), pa.string())


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) of the canonical links and immediate redirects that pages declare."""
    tag = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
    found = pages.select(F.col(url).alias("source"), F.explode(F.array(
        F.regexp_extract(text_or_empty(html), tag, 1), F.regexp_extract(text_or_empty(html), refresh, 1))).alias("target"))
    return found.where("target != ''").select("source", resolve_link(F.col("source"), F.col("target")).alias("target"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, decision) of the distinct addresses (host, path) that a rule (rule, decision) fits."""
    split = rules.select("rule", "decision", F.substring_index("rule", "/", 1).alias("suffix"),
                         F.regexp_extract("rule", "/.*", 0).alias("start"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    ends = addresses.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    return (ends.join(split, "suffix").where(F.col("path").startswith(F.col("start"))).groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "decision"), F.struct(F.length("rule"), "rule")).alias("best"))
            .select("host", "path", "best.*"))


def judge_addresses(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """(row, host, path, rule, verdict) of each row; links has (source, target) addresses that lead to one page."""
    def address(column: Column) -> list[Column]:
        host, path = host_and_path(column)
        return [host.alias("host"), path.alias("path"), F.coalesce(alias_key(column), F.lit("")).alias("key")]

    name = ["host", "path", "key"]
    rows = pages.select(F.struct("*").alias("row"), *address(F.col(url)), F.pmod(F.xxhash64(*pages.columns), F.lit(CELLS)).alias("cell"))
    cells = rows.select(*name, "cell").distinct()
    ends = [links.select(*address(F.col(end))) for end in ("source", "target")]
    known = cells.select(*name).unionByName(ends[0]).unionByName(ends[1]).distinct()
    known = known.join(fitting_rules(known, rules), ["host", "path"], "left")
    groups = connected_components(links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b")))
    known = known.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    decided = known.where("rule IS NOT NULL").groupBy("group").agg(F.min("decision").alias("inherited"))
    judged = known.join(decided, "group", "left").select(
        *name, "rule", F.coalesce("decision", "inherited", F.lit("allow")).alias("verdict"))
    return rows.join(cells.join(judged, name), [*name, "cell"]).select("row", "host", "path", "rule", "verdict")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict of every crawled page's address."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, decision string")
    judged = judge_addresses(pages.select("page_id", "url"), rules, page_links(pages))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
