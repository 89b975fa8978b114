"""City graph operators: pairwise correlation from sufficient statistics, graph edges, attention.

Pairwise correlation never emits a row per city pair and hour. City values are laid out as one
row per (province, hour) holding an array indexed by city; each task folds its rows into
per-province matrices of pairwise sums with one matrix product (``mapInPandas``), and a small
aggregate adds the task partials. Work per hour is C² flops for C cities, with no shuffle of
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_SUMS_SCHEMA = ("province string, i int, j int, n double, sx double, sy double, sxx double, "
                    "syy double, sxy double")


def city_index(values: DataFrame, key: str = "province", node: str = "city") -> DataFrame:
    """(province, city, idx, n_nodes): a dense 0-based index of the cities of each province."""
    nodes = values.select(key, node).distinct()
    w = Window.partitionBy(key).orderBy(node)
    return nodes.select(key, node, (F.row_number().over(w) - 1).alias("idx"),
                        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("n_nodes"))


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[str, list[np.ndarray]] = {}
    for pdf in batches:
        for prov, g in pdf.groupby("province", sort=False):
            c = int(g["n_nodes"].iloc[0])
            x = np.full((len(g), c), np.nan)
            for r, (idx, vals) in enumerate(zip(g["idx"], g["vals"])):
                x[r, np.asarray(idx, dtype=int)] = np.asarray(vals, dtype=float)
            m = (~np.isnan(x)).astype(float)
            x0 = np.nan_to_num(x)
            x2 = x0 * x0
            parts = [m.T @ m, x0.T @ m, m.T @ x0, x2.T @ m, m.T @ x2, x0.T @ x0]
            if prov in acc:
                acc[prov] = [a + b for a, b in zip(acc[prov], parts)]
            else:
                acc[prov] = parts
    rows = []
    for prov, (n, sx, sy, sxx, syy, sxy) in acc.items():
        iu, ju = np.triu_indices(n.shape[0], k=1)
        rows.append(pd.DataFrame({"province": prov, "i": iu.astype("int32"), "j": ju.astype("int32"),
                                  "n": n[iu, ju], "sx": sx[iu, ju], "sy": sy[iu, ju], "sxx": sxx[iu, ju],
                                  "syy": syy[iu, ju], "sxy": sxy[iu, ju]}))
    if rows:
        yield pd.concat(rows, ignore_index=True)


def pair_correlation(values: DataFrame, value: str, key: str = "province", node: str = "city",
                     time: str = "date_time") -> DataFrame:
    """|Pearson correlation| of every node pair of a key over the times both are non-NULL.

    0 when fewer than two common times or when either side is constant there. Returns
    (key, src, dst, corr) with src < dst.
    """
    idx = city_index(values, key, node)
    v = values.where(F.col(value).isNotNull()).join(idx, [key, node])
    rows = v.groupBy(key, time).agg(F.first("n_nodes").alias("n_nodes"),
                                    F.collect_list(F.struct("idx", F.col(value).alias("v"))).alias("_p"))
    rows = rows.select(F.col(key).alias("province"), "n_nodes", F.transform("_p", lambda s: s["idx"]).alias("idx"),
                       F.transform("_p", lambda s: s["v"]).alias("vals"))
    partial = rows.mapInPandas(
        _pair_sums, PAIR_SUMS_SCHEMA)
    s = partial.groupBy("province", "i", "j").agg(*[F.sum(c).alias(c) for c in
                                                    ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n, sx, sy = F.coalesce("n", F.lit(0)), F.col("sx"), F.col("sy")
    vx = n * F.col("sxx") - sx * sx
    vy = n * F.col("syy") - sy * sy
    cov = n * F.col("sxy") - sx * sy
    tiny = 1e-9
    flat = (vx <= tiny * n * F.col("sxx")) | (vy <= tiny * n * F.col("syy"))
    corr = F.when((n < 2) | flat, F.lit(0.0)).otherwise(F.abs(cov / F.sqrt(vx * vy)))
    names = idx.select(F.col(key).alias("province"), F.col("idx"), F.col(node).alias("_name"))
    pairs = (names.withColumnRenamed("idx", "i").withColumnRenamed("_name", "src")
             .join(names.withColumnRenamed("idx", "j").withColumnRenamed("_name", "dst"), "province").where("i < j"))
    out = pairs.join(s, ["province", "i", "j"], "left")
    return out.select(F.col("province").alias(key), "src", "dst", F.least(corr, F.lit(1.0)).alias("corr"))


def correlation_edges(nodes: DataFrame, corr: DataFrame, has_data: DataFrame, threshold: float = 0.45,
                      self_loop: float = 0.15, floor: float = 0.001) -> DataFrame:
    """Weighted directed edges of each province's city graph.

    ``nodes``: (province, city, cap); ``corr``: (province, src, dst, corr) with src < dst;
    ``has_data``: (province, city) of nodes with data. Coupling
    c(i, j) = ln(1 + cap_i)·ln(1 + cap_j) / ln(1 + max cap)². With two or more data nodes, data
    pairs get (corr − threshold)·c where positive and a node without data links to every other
    node at threshold·c (``floor`` if 0); otherwise every pair gets max(c, floor). Every node
    has a self-loop. Edges of weight 0 are dropped.
    """
    n = (nodes.join(has_data.withColumn("_data", F.lit(True)), ["province", "city"], "left")
         .withColumn("_data", F.coalesce("_data", F.lit(False)))
         .withColumn("_lc", F.log1p(F.coalesce("cap", F.lit(0.0)))))
    per_prov = n.groupBy("province").agg(F.max("_lc").alias("_lmax"), F.count_if("_data").alias("_n_data"))
    a = n.select("province", F.col("city").alias("src"), F.col("_lc").alias("_la"), F.col("_data").alias("_da"))
    b = n.select("province", F.col("city").alias("dst"), F.col("_lc").alias("_lb"), F.col("_data").alias("_db"))
    pairs = a.join(b, "province").where(F.col("src") != F.col("dst")).join(per_prov, "province")
    key_lo = F.least("src", "dst")
    key_hi = F.greatest("src", "dst")
    cj = corr.select("province", F.col("src").alias("_lo"), F.col("dst").alias("_hi"), "corr")
    pairs = pairs.withColumn("_lo", key_lo).withColumn("_hi", key_hi).join(cj, ["province", "_lo", "_hi"], "left")
    c = F.when(F.col("_lmax") > 0, F.col("_la") * F.col("_lb") / (F.col("_lmax") * F.col("_lmax"))).otherwise(F.lit(0.0))
    both = F.col("_da") & F.col("_db")
    many = F.col("_n_data") >= 2
    data_w = (F.coalesce(F.col("corr"), F.lit(0.0)) - threshold) * c
    fallback = F.when(threshold * c > 0, threshold * c).otherwise(F.lit(floor))
    w = (F.when(many & both, F.when(data_w > 0, data_w).otherwise(F.lit(0.0)))
         .when(many, fallback)
         .otherwise(F.greatest(c, F.lit(floor))))
    edges = pairs.select("province", "src", "dst", w.alias("weight")).where(F.col("weight") > 0)
    loops = nodes.select("province", F.col("city").alias("src"), F.col("city").alias("dst"),
                         F.lit(self_loop).alias("weight"))
    return edges.unionByName(loops)


def _attention_layer(w, b, a_src, a_dst, layer_norm: bool, slope: float, eps: float):
    """A function from batches of hours to batches of mixed nodes and attention shares."""
    w, b, a_src, a_dst = (np.asarray(p, dtype=float) for p in (w, b, a_src, a_dst))

    def one_hour(nodes, x, src, dst, weight):
        place = {name: i for i, name in enumerate(nodes) if name is not None}
        links = [(place[s], place[d], v, s, d) for s, d, v in zip(src, dst, weight) if s in place and d in place]
        if not links:
            return [], [], [], [], [], []
        j, i = np.array([e[0] for e in links]), np.array([e[1] for e in links])
        h = np.einsum("koi,ni->kno", w, np.stack(x)) + b[:, None, :]
        raw = np.einsum("kno,ko->kn", h, a_src)[:, i] + np.einsum("kno,ko->kn", h, a_dst)[:, j]
        score = np.where(raw > 0, raw, raw * slope) + np.array([e[2] for e in links])
        heads, every = len(w), slice(None)
        top = np.full((heads, len(nodes)), -np.inf)
        np.maximum.at(top, (every, i), score)
        share = np.exp(score - top[:, i])
        total = np.zeros((heads, len(nodes)))
        np.add.at(total, (every, i), share)
        alpha = share / total[:, i]
        mixing = np.zeros((heads, len(nodes), len(nodes)))
        np.add.at(mixing, (every, i, j), alpha)
        reached = np.unique(i)
        out = (mixing @ h).transpose(1, 0, 2).reshape(len(nodes), -1)[reached]
        if layer_norm:
            out = (out - out.mean(axis=1, keepdims=True)) / np.sqrt(out.var(axis=1, keepdims=True) + eps)
        return ([nodes[k] for k in reached], out.tolist(), [e[3] for e in links], [e[4] for e in links],
                [e[2] for e in links], alpha.tolist())

    def attend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mixed = [one_hour(*row) for row in zip(batch["nodes"], batch["x"], batch["src"], batch["dst"], batch["weight"])]
            columns = list(zip(*mixed)) if mixed else [[]] * 6
            yield pd.DataFrame({"province": batch["province"], "time": batch["time"],
                                **{n: pd.Series(list(c), index=batch.index, dtype=object)
                                   for n, c in zip(("nodes", "out", "src", "dst", "weight", "alpha"), columns)}})
    return attend


def attend_by_hour(node_x: DataFrame, edges: DataFrame, w: Sequence[Sequence[Sequence[float]]],
                   b: Sequence[Sequence[float]], a_src: Sequence[Sequence[float]],
                   a_dst: Sequence[Sequence[float]], layer_norm: bool = True, slope: float = 0.2,
                   eps: float = 1e-5) -> DataFrame:
    """One graph-attention layer with given parameters, as one row per province and time.

    ``node_x``: (province, time, node, x array); ``edges``: (province, src, dst, weight). For head
    k: h = W_k x + b_k; score(i, j) = LeakyReLU(a_src_k·h_i + a_dst_k·h_j) + weight(j → i);
    α = softmax over the neighbours j of i that have a row at that time; out_i = Σ_j α_ij h_j; heads
    are concatenated and, optionally, layer-normalised.

    A province's nodes and links meet as arrays, so only node rows are shuffled, never a row per
    link and time. Result: ``nodes`` and their ``out`` vectors; ``src``, ``dst`` and ``weight`` of
    each link; ``alpha``, an array over the links per head. Nodes without a neighbour are left out.
    """
    node = F.struct("node", F.col("x").cast("array<double>").alias("x"))
    hours = node_x.groupBy("province", "time").agg(F.array_sort(F.collect_list(node)).alias("_n"))
    links = edges.groupBy("province").agg(F.array_sort(F.collect_list(F.struct("dst", "src", "weight"))).alias("_e"))
    laid = hours.join(links, "province").select(
        "province", "time", F.col("_n.node").alias("nodes"), F.col("_n.x").alias("x"), F.col("_e.src").alias("src"),
        F.col("_e.dst").alias("dst"), F.col("_e.weight").alias("weight"))
    time = laid.schema["time"].dataType.simpleString()
    return laid.mapInPandas(
        _attention_layer(w, b, a_src, a_dst, layer_norm, slope, eps),
        f"province string, time {time}, nodes array<string>, out array<array<double>>, src array<string>, "
        "dst array<string>, weight array<double>, alpha array<array<double>>")


def mixed_nodes(attended: DataFrame) -> DataFrame:
    """(province, time, node, out) from :func:`attend_by_hour`."""
    pairs = F.explode(F.arrays_zip(F.col("nodes").alias("node"), F.col("out").alias("out")))
    return attended.select("province", "time", pairs.alias("_p")).select("province", "time", "_p.node", "_p.out")


def attention_shares(attended: DataFrame) -> DataFrame:
    """(province, time, head, src, dst, weight, alpha) from :func:`attend_by_hour`, for aggregates that follow at once."""
    heads = attended.select("province", "time", "src", "dst", "weight", F.posexplode("alpha").alias("head", "_a"))
    link = F.arrays_zip(F.col("src").alias("src"), F.col("dst").alias("dst"), F.col("weight").alias("weight"),
                        F.col("_a").alias("alpha"))
    return heads.select("province", "time", "head", F.inline(link))
