"""City graph jobs: pairwise forecast correlation, the weighted graph, node features and attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.timefn import calendar_terms
from gustline.functions.values import nan_to_null
from gustline.operators import graph as g
from gustline.operators.aggregate import region_mean
from gustline.plans.common import city_hourly
from gustline.plans.sqlparts import WEATHER_LATEST, with_clause
from gustline.sources import tables

CITY_FEATURES = ["windspeed_100m", "windspeed_200m", "shortwave_radiation_instant", "temperature_2m"]
REGION_FEATURES = ["windspeed_100m", "shortwave_radiation_instant"]
GLOBAL_FEATURES = ["hour_sin", "hour_cos", "month_sin", "month_cos", "minute_sin", "minute_cos"]


def site_correlation(spark: SparkSession, data_dir: str, measure: str = "windspeed_100m") -> DataFrame:
    """|Pearson correlation| of each pair of a province's cities' hourly forecasts (src < dst)."""
    c = city_hourly(spark, data_dir, [measure], ("province", "city", "date_time"))
    return g.pair_correlation(c, measure)


SITE_CORRELATION_SQL = with_clause(WEATHER_LATEST, """
c AS (SELECT province, city, date_time, sum(windspeed_100m) / count(*) AS v FROM lw GROUP BY ALL),
p AS (SELECT DISTINCT a.province, a.city AS src, b.city AS dst FROM c a JOIN c b ON a.province = b.province AND a.city < b.city),
j AS (SELECT a.province, a.city AS src, b.city AS dst, a.v AS x, b.v AS y FROM c a JOIN c b
      ON a.province = b.province AND a.city < b.city AND a.date_time = b.date_time
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
s AS (SELECT province, src, dst, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, corr(x, y) AS r FROM j GROUP BY ALL)""") + """
SELECT p.province, p.src, p.dst, CASE WHEN s.n IS NULL OR s.n < 2 OR s.vx <= 1e-12 OR s.vy <= 1e-12 THEN 0.0
  ELSE least(abs(s.r), 1.0) END AS corr
FROM p LEFT JOIN s USING (province, src, dst)"""


def correlation_graph(spark: SparkSession, data_dir: str, threshold: float = 0.45,
                      province: str | None = None) -> DataFrame:
    """Each province's weighted city graph from wind forecast correlation and wind capacity.

    ``province`` builds one province's graph, filtering before the station ranking."""
    city = city_hourly(spark, data_dir, ["windspeed_100m"], ("province", "city", "date_time"), province=province)
    corr = g.pair_correlation(city, "windspeed_100m")
    nodes = tables.cities(spark, data_dir).select("province", "city", F.col("wind_weight_mw").alias("cap"))
    if province is not None:
        nodes = nodes.where(F.col("province") == province)
    has_data = city.where(F.col("windspeed_100m").isNotNull()).select("province", "city").distinct()
    return g.correlation_edges(nodes, corr, has_data, threshold)


CORRELATION_GRAPH_SQL = SITE_CORRELATION_SQL.replace("\nSELECT p.province, p.src", ",\ncr AS (SELECT p.province, p.src", 1) \
    .rstrip() + """),
nd AS (SELECT ci.province, ci.city, ln(1 + coalesce(ci.wind_weight_mw, 0)) AS lc,
       EXISTS (SELECT 1 FROM c WHERE c.province = ci.province AND c.city = ci.city AND c.v IS NOT NULL) AS dat
       FROM city_info ci),
pv AS (SELECT province, max(lc) AS lmax, count(*) FILTER (WHERE dat) AS nd FROM nd GROUP BY province),
pr AS (SELECT a.province, a.city AS src, b.city AS dst, a.dat AS da, b.dat AS db,
       CASE WHEN pv.lmax > 0 THEN a.lc * b.lc / (pv.lmax * pv.lmax) ELSE 0 END AS cc, pv.nd
       FROM nd a JOIN nd b ON a.province = b.province AND a.city <> b.city JOIN pv ON pv.province = a.province),
w AS (SELECT pr.province, pr.src, pr.dst, CASE
        WHEN nd >= 2 AND da AND db THEN greatest((coalesce(cr.corr, 0) - 0.45) * cc, 0)
        WHEN nd >= 2 THEN CASE WHEN 0.45 * cc > 0 THEN 0.45 * cc ELSE 0.001 END
        ELSE greatest(cc, 0.001) END AS weight
      FROM pr LEFT JOIN cr ON cr.province = pr.province AND cr.src = least(pr.src, pr.dst) AND cr.dst = greatest(pr.src, pr.dst))
SELECT province, src, dst, weight FROM w WHERE weight > 0
UNION ALL SELECT province, city, city, 0.15 FROM city_info"""


def node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors per (province, valid hour, city node).

    A city's own measures belong to it, a region's means belong to the region's member cities,
    and calendar terms go to every node. Non-finite values become 0. ``feature_names`` gives
    the order of the ``x`` array.
    """
    city = city_hourly(spark, data_dir, CITY_FEATURES, ("province", "city", "date_time"))
    info = tables.cities(spark, data_dir).select("city", "region")
    reg = region_mean(city.select("province", "city", "date_time", *REGION_FEATURES),
                      tables.cities(spark, data_dir), REGION_FEATURES)
    reg = reg.where(F.col("region") != "all").select(
        "province", "region", "date_time", *[F.col(m).alias(f"region_{m}") for m in REGION_FEATURES])
    j = city.join(info, "city", "left").join(reg, ["province", "region", "date_time"], "left")
    terms = calendar_terms("date_time")
    names = ([f"city_{m}" for m in CITY_FEATURES] + [f"region_{m}" for m in REGION_FEATURES] + GLOBAL_FEATURES)
    cols = ([F.col(m) for m in CITY_FEATURES] + [F.col(f"region_{m}") for m in REGION_FEATURES]
            + [terms[t] for t in GLOBAL_FEATURES])
    finite = [F.coalesce(nan_to_null(c.cast("double")), F.lit(0.0)) for c in cols]
    return j.select("province", F.col("date_time").alias("time"), F.col("city").alias("node"),
                    F.array(*finite).alias("x"), F.array(*[F.lit(n) for n in names]).alias("feature_names"))


def _identity_params(dim: int, heads: int = 1):
    eye = [[1.0 if i == j else 0.0 for j in range(dim)] for i in range(dim)]
    return [eye] * heads, [[0.0] * dim] * heads, [[0.0] * dim] * heads, [[0.0] * dim] * heads


def graph_attention(spark: SparkSession, data_dir: str, params=None, layer_norm: bool = False) -> DataFrame:
    """Node features mixed over the city graph with attention parameters given by the caller.

    ``params`` = (W, b, a_src, a_dst) per head; the default is one identity head with zero
    attention vectors, so the coefficients are the softmax of the edge weights.
    """
    nodes = node_features(spark, data_dir)
    dim = len(CITY_FEATURES) + len(REGION_FEATURES) + len(GLOBAL_FEATURES)
    w, b, a_src, a_dst = params if params is not None else _identity_params(dim)
    edges = correlation_graph(spark, data_dir)
    return g.mixed_nodes(g.attend_by_hour(nodes, edges, w, b, a_src, a_dst, layer_norm=layer_norm))


def attention_by_site(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Attention averaged over time and heads per city pair beside the input edge weight, with
    each source's mean, max and self share (dominant above 0.5, diffuse below 0.3)."""
    nodes = node_features(spark, data_dir)
    dim = len(CITY_FEATURES) + len(REGION_FEATURES) + len(GLOBAL_FEATURES)
    w, b, a_src, a_dst = params if params is not None else _identity_params(dim)
    edges = correlation_graph(spark, data_dir)
    shares = g.attention_shares(g.attend_by_hour(nodes, edges, w, b, a_src, a_dst))
    pair = shares.groupBy("province", "src", "dst").agg(F.avg("alpha").alias("attention"),
                                                        F.first("weight").alias("edge_weight"))
    per_src = pair.groupBy("province", "src").agg(
        F.avg("attention").alias("src_mean"), F.max("attention").alias("src_max"),
        F.max(F.when(F.col("src") == F.col("dst"), F.col("attention"))).alias("self_share"))
    role = (F.when(F.col("self_share") > 0.5, F.lit("dominant"))
            .when(F.col("self_share") < 0.3, F.lit("diffuse")).otherwise(F.lit("mixed")))
    return pair.join(per_src.withColumn("source_role", role), ["province", "src"])
