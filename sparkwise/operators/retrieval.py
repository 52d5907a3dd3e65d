"""Exact vector search through an inverted file, and prompts made from what it finds.

Stored vectors are dealt to cells around centroids. The true distance from a centroid to its farthest vector
is the cell's radius, so no vector of a cell can be nearer to a query than the query's distance to the
centroid less that radius. A query first searches the cells closest to it; the k-th distance found there then
rules out all cells but those whose bound is lower. The hits are the true nearest vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.operators.windows import top_k_per_group
from sparkwise.session import cut_lineage

#: At most so many cells, vectors that place their centroids, and queries that one task compares with a cell.
MOST_CELLS, SAMPLE_VECTORS, QUERIES_PER_TASK = 2_000, 40_000, 20_000

VECTORS = "id bigint, vector array<double>"


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``."""
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _few(batches: Iterator[pd.DataFrame], rows: int = 100) -> Iterator[pd.DataFrame]:
    """The batches in small parts: a query can visit every cell, and each visit repeats its vector."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _centroids(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    centres = sample[:cells]
    for _ in range(rounds):
        nearest = _apart(sample, centres).argmin(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        centres = np.zeros((len(used), sample.shape[1]))
        np.add.at(centres, nearest, sample)
        centres /= np.bincount(nearest)[:, None]
    return centres


def _directions(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` at length 1; rows without a vector, or with one of zeros or gaps, are left out."""
    values = F.transform(F.col(vector), lambda v: v.cast("double"))
    rows = df.select(F.col(key).cast("bigint").alias("id"), values.alias("vector"))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    return rows.withColumn("size", size).where("size > 0 and not isnan(size)").select("id", F.transform("vector", lambda v: v / F.col("size")).alias("vector"))


def nearest_by_angle(queries: DataFrame, stored: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The ``k`` stored vectors with the highest cosine for each query: ``query_id``, ``rank``, ``hit_id``, ``cosine``.

    Ties go to the lower id. Rows without a direction are no queries and no hits.
    """
    stored, queries = cut_lineage(_directions(stored, key, vector)), cut_lineage(_directions(queries, key, vector))
    n = stored.count()
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()["vector"]
    if not n:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("hit_id"), F.lit(0.0).alias("cosine")).limit(0)
    centres = _centroids(np.stack(sample), min(MOST_CELLS, max(1, int(n**0.5))))
    blocks = -(-queries.count() // QUERIES_PER_TASK) or 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches, 1_000):
            apart = _apart(np.stack(batch["vector"]), centres)
            yield batch.assign(cell=apart.argmin(axis=1), away=apart.min(axis=1))

    dealt = cut_lineage(stored.mapInPandas(deal, f"{VECTORS}, cell int, away double"))
    cells = dealt.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).toPandas().sort_values("cell")
    numbers, radius, sizes = (cells[c].to_numpy() for c in ("cell", "radius", "n"))
    # One copy of a cell for each block of queries, so that no task has to take all queries.
    shelves = dealt.select("id", "vector", "cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Without a limit, the closest cells that hold ``k`` vectors; with one, the others that may hold nearer ones."""
        for batch in _few(batches):
            apart = _apart(np.stack(batch["vector"]), centres[numbers])
            order = np.argsort(apart, axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            first = np.zeros(apart.shape, bool)
            np.put_along_axis(first, order, before < k, axis=1)
            if "limit" in batch:
                first = ~first & (apart - radius <= batch["limit"].to_numpy()[:, None] + 1e-6)
            at, cell = np.nonzero(first)
            yield batch[["id", "vector"]].iloc[at].assign(cell=numbers[cell])

    def search(seekers: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        ids, values, found = cell["id"].to_numpy(), np.stack(cell["vector"]), []
        for start in range(0, len(seekers), 500):
            part = seekers.iloc[start : start + 500]
            cosine = np.round(np.stack(part["vector"]) @ values.T, 12)
            best = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
            asked, near = np.repeat(part["id"].to_numpy(), best.shape[1]), np.take_along_axis(cosine, best, axis=1)
            found.append(pd.DataFrame({"query_id": asked, "hit_id": ids[best].ravel(), "cosine": near.ravel()}))
        return pd.concat(found)

    def hits(seekers: DataFrame) -> DataFrame:
        sent = seekers.mapInPandas(visits, f"{VECTORS}, cell int").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        pairs = sent.groupBy("cell", "block").cogroup(shelves.groupBy("cell", "block"))
        return pairs.applyInPandas(lambda s, c: search(s, c) if len(s) and len(c) else pd.DataFrame(columns=["query_id", "hit_id", "cosine"]), "query_id bigint, hit_id bigint, cosine double")

    order = [F.desc("cosine"), F.col("hit_id")]
    near = cut_lineage(top_k_per_group(hits(queries), ["query_id"], order, k))
    # On vectors of length 1, distance is sqrt(2 - 2 cosine).
    limit = near.groupBy(F.col("query_id").alias("id")).agg(F.sqrt(F.greatest(2 - 2 * F.min("cosine"), F.lit(0.0))).alias("limit"))
    others = hits(queries.join(limit, "id"))
    both = near.drop("rank").unionByName(others)
    return top_k_per_group(both, ["query_id"], order, k).select("query_id", "rank", "hit_id", "cosine")


def prompts(hits: DataFrame, questions: DataFrame, passages: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """For each question its ``prompt``, made from the hit passages in rank order, and their ``sources``.

    Passages of equal text appear once. A question without hits has an empty context and no sources.
    """
    found = hits.join(passages.select(F.col(key).alias("hit_id"), F.col(text).alias("passage"), F.col(source).alias("source")), "hit_id")
    context = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "passage", "source", "hit_id"))).alias("hits"))
    parts = F.array_distinct(F.filter(F.coalesce("hits.passage", F.array()), lambda p: p.isNotNull()))
    asked = questions.select(F.col(key).alias("query_id"), F.col(text).alias("question"))
    return asked.join(context, "query_id", "left").select(
        "query_id",
        "question",
        F.coalesce("hits.hit_id", F.array().cast("array<bigint>")).alias("passage_ids"),
        F.array_distinct(F.filter(F.coalesce("hits.source", F.array()), lambda s: s.isNotNull())).alias("sources"),
        F.concat_ws("\n\n", F.lit("Answer from these passages only."), F.array_join(parts, "\n\n"), F.concat(F.lit("Question: "), "question")).alias("prompt"),
    )
