"""Graph and basket operators over edge tables (src, dst) and item baskets: summary statistics,
local clustering coefficients, connected components, frequent itemsets and association rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.session import cut_lineage

#: Neighbours that one pass over bitmaps compares.
BIT_PLACES = 4096


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (a, b) with a < b; self-loops removed."""
    e = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).where(F.col("a") != F.col("b"))
    return e.distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def degrees(edges: DataFrame) -> DataFrame:
    return both_directions(edges).groupBy("u").agg(F.count(F.lit(1)).alias("degree")).withColumnRenamed("u", "node")


def graph_summary(edges: DataFrame) -> DataFrame:
    """nodes, edges and mean degree (2 edges / nodes, 0 without nodes) of an undirected edge table."""
    d = degrees(edges)
    stats = d.agg(F.count(F.lit(1)).alias("nodes"), F.coalesce(F.sum("degree"), F.lit(0)).alias("_deg"))
    return stats.select(
        F.col("nodes").cast("bigint"), (F.col("_deg") / 2).cast("bigint").alias("edges"),
        F.when(F.col("nodes") == 0, F.lit(0.0)).otherwise(F.col("_deg") / F.col("nodes")).alias("mean_degree"),
    )


def _bits(nodes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes, and for each of them one bit for every place it has."""
    rows, at = np.unique(nodes, return_inverse=True)
    words = np.zeros(len(rows) * BIT_PLACES // 64, np.uint64)
    np.add.at(words, at * (BIT_PLACES // 64) + (places >> 6), np.uint64(1) << (places & 63).astype(np.uint64))
    return rows, words.reshape(len(rows), -1)


def _common(pairs: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every pair (x, y) the number of z with (x, z) in ``left`` and (y, z) in ``right``."""
    found = np.zeros(len(pairs), np.int64)
    between = np.intersect1d(left[:, 1], right[:, 1])
    left, right = (side[np.argsort(side[:, 1])] for side in (left, right))
    for start in range(0, len(between), BIT_PLACES):
        span = between[start : start + BIT_PLACES]
        tables = []
        for side in (left, right):
            part = side[np.searchsorted(side[:, 1], span[0]) : np.searchsorted(side[:, 1], span[-1], "right")]
            place = np.searchsorted(span, part[:, 1])
            known = span[place] == part[:, 1]
            tables.append(_bits(part[known, 0], place[known]))
        at = [np.minimum(np.searchsorted(rows, pairs[:, k]), len(rows) - 1) for k, (rows, _) in enumerate(tables)]
        both = np.flatnonzero((tables[0][0][at[0]] == pairs[:, 0]) & (tables[1][0][at[1]] == pairs[:, 1]))
        for some in np.array_split(both, len(both) // 20_000 + 1):
            shared = tables[0][1][at[0][some]] & tables[1][1][at[1][some]]
            found[some] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
    return found


def _triangles_of_cell(edges: pd.DataFrame) -> pd.DataFrame:
    """(node, triangles) of triangles a < b < c whose sides ab, bc and ac are the edges of side 0, 1 and 2."""
    ends, side = edges[["a", "b"]].to_numpy(), edges["side"].to_numpy()
    ab, bc, ac = (ends[side == k] for k in range(3))
    if not (len(ab) and len(bc) and len(ac)):
        return pd.DataFrame({"node": [], "triangles": []})
    over_ac, over_ab = _common(ac, ab, bc[:, ::-1]), _common(ab, ac, bc)
    nodes = np.concatenate([ac[:, 0], ac[:, 1], ab[:, 1]])
    counts = pd.Series(np.concatenate([over_ac, over_ac, over_ab])).groupby(nodes).sum()
    return pd.DataFrame({"node": counts.index, "triangles": counts.to_numpy()})


def triangles_per_node(edges: DataFrame, cell_edges: int = 2_000_000) -> DataFrame:
    """(node, degree, triangles) for every node on an edge (distinct edges a < b between whole numbers).

    Nodes are dealt to groups, and every three groups in order form a cell. A triangle a < b < c belongs to the
    cell of its nodes' groups, which gets the edges that can be its sides: about ``cell_edges`` for each
    side. Cells count common neighbours on bitmaps, so paths of two edges, which can outnumber the
    edges a thousand times, never become rows.
    """
    edges = cut_lineage(edges.select(F.col("a").cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b")))
    groups = max(1, math.ceil(math.sqrt(edges.count() / cell_edges)))
    first, second = (F.pmod(F.xxhash64(c), F.lit(groups)).cast("int") for c in ("a", "b"))
    sides = [lambda g: (first, second, g), lambda g: (g, first, second), lambda g: (first, g, second)]

    def cells(k: int) -> Column:
        """The cells in which an edge can be side ``k``: the third node may lie in any group."""
        number = lambda i, j, l: (i * groups + j) * groups + l
        return F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.struct(F.lit(k).alias("side"), number(*sides[k](g)).alias("cell")))

    dealt = edges.select("a", "b", F.explode(F.concat(*map(cells, range(3)))).alias("_s")).select("a", "b", "_s.side", "_s.cell")
    found = dealt.groupBy("cell").applyInPandas(_triangles_of_cell, "node bigint, triangles bigint")
    tri = found.groupBy("node").agg(F.sum("triangles").alias("triangles"))
    return degrees(edges).join(tri, "node", "left").select("node", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Local clustering coefficient 2T / (d (d - 1)) per node (0 when d < 2), and the mean over nodes."""
    t = triangles_per_node(edges)
    coef = F.when(F.col("degree") < 2, F.lit(0.0)).otherwise(
        2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    c = cut_lineage(t.withColumn("coefficient", coef))
    avg = c.agg(F.avg("coefficient")).first()[0]
    return c.select(F.col("node").cast("bigint"), F.col("degree").cast("bigint"), F.col("triangles").cast("bigint"),
                    "coefficient", F.lit(avg).cast("double").alias("average"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the smallest node id reachable from the node.

    Minimum-label propagation: every round each node takes the smallest label among itself and its
    neighbours, until no label changes. Each round is a join and an aggregation; the label table is
    checkpointed so lineage stays one round long.
    """
    spark = edges.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    adj = cut_lineage(both_directions(edges).coalesce(parts))
    labels = cut_lineage(adj.select(F.col("u").alias("node")).distinct().withColumn("component", F.col("node")))
    while True:
        offers = adj.join(labels.withColumnRenamed("node", "v").withColumnRenamed("component", "_c"), "v").groupBy(
            F.col("u").alias("node")).agg(F.min("_c").alias("_m"))
        nxt = labels.join(offers, "node", "left").select(
            "node", F.least("component", F.coalesce("_m", F.col("component"))).alias("component"),
            (F.coalesce("_m", F.col("component")) < F.col("component")).alias("_changed"))
        nxt = cut_lineage(nxt.coalesce(parts))
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("bigint"), F.col("component").cast("bigint"), F.col("size").cast("bigint"))


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """(items, size, count, support) of itemsets contained in at least ``min_support`` of baskets.

    Parallel FP-growth (Spark ML): baskets are split into item-group conditional databases, so
    mining is spread over tasks by item group.
    """
    from pyspark.ml.fpm import FPGrowth

    n = baskets.count()
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).fit(baskets)
    freq = model.freqItemsets
    return freq.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("count"), (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules A -> C for every split of each frequent itemset into disjoint non-empty A and C."""
    big = itemsets.where(F.col("size") >= 2)
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)
    splits = big.select(
        "items", "support",
        F.explode(F.transform(masks, lambda m: F.struct(
            F.filter("items", lambda x, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), F.lit(2)) == 1).alias("antecedent"),
            F.filter("items", lambda x, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), F.lit(2)) == 0).alias("consequent"),
        ))).alias("s"),
    ).select("s.antecedent", "s.consequent", "support")
    sup = itemsets.select("items", F.col("support").alias("_s"))
    j = splits.join(sup.withColumnRenamed("items", "antecedent").withColumnRenamed("_s", "_sa"), "antecedent") \
        .join(sup.withColumnRenamed("items", "consequent").withColumnRenamed("_s", "_sc"), "consequent")
    conf = F.col("support") / F.col("_sa")
    out = j.withColumn("confidence", conf).where(F.col("confidence") >= min_confidence)
    return out.select(
        "antecedent", "consequent", "support", "confidence",
        (F.col("confidence") / F.col("_sc")).alias("lift"),
        (F.col("support") - F.col("_sa") * F.col("_sc")).alias("leverage"),
        F.when(F.col("confidence") >= 1.0, F.lit(None)).otherwise((1 - F.col("_sc")) / (1 - F.col("confidence")))
        .cast("double").alias("conviction"),
    )
