"""Local outlier factors over exact nearest neighbours, found with a space-partitioning tree.

Medians of a bounded sample split the table into cells of similar size. A row's k-th neighbour among its
own cell's rows gives a radius outside of which no nearer neighbour can lie, so the row then visits only the
cells whose box touches that radius. Inside a cell, a tree over its rows skips boxes in the same way.

Rows with equal features are one point with a weight, so copies cost nothing and never meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.operators.windows import global_rank
from sparkwise.session import cut_lineage

#: Points that a cell should hold, and points of the sample that the cells are made from. Beyond their
#: quotient times a thousand points, cells grow instead of the sample.
CELL_POINTS, SAMPLE_POINTS = 4_000, 40_000

#: Points below which a tree compares instead of splitting.
LEAF_POINTS = 64


def _halves(points: np.ndarray, rows: np.ndarray) -> tuple[int, float]:
    """The column in which ``rows`` spread most, and a value there that leaves some of them on either side."""
    inside = points[rows]
    column = int(np.argmax(np.ptp(inside, axis=0)))
    middle = float(np.median(inside[:, column]))
    return column, middle if middle > inside[:, column].min() else float(np.nextafter(middle, np.inf))


def _cells(sample: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """A tree as a list: node ``i`` splits at its column and value into nodes ``2 i + 1`` and ``2 i + 2``."""
    nodes, parts = [], [np.arange(len(sample))]
    while len(parts) < cells:
        part = parts.pop(0)
        split = _halves(sample, part) if len(part) > 1 else (0, 0.0)
        nodes.append(split)
        low = sample[part, split[0]] < split[1]
        parts += [part[low], part[~low]]
    return nodes


def _to_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distance of each point to a box; never more than to any point inside."""
    return np.sqrt((np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=1))


def _within(points: np.ndarray, sought: np.ndarray, radius: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of a sought place and a point within its radius, with their distance."""
    stack = [(np.arange(len(points)), np.arange(len(sought)))]
    while stack:
        rows, seekers = stack.pop()
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        seekers = seekers[_to_box(sought[seekers], low, high) <= radius[seekers]]
        if len(seekers) and len(rows) > LEAF_POINTS and (low < high).any():
            column, value = _halves(points, rows)
            left = points[rows, column] < value
            stack += [(rows[left], seekers), (rows[~left], seekers)]
        elif len(seekers):
            for part in np.array_split(seekers, -(-len(seekers) // 10_000)):
                apart = np.sqrt(((sought[part][:, None] - points[rows]) ** 2).sum(axis=2))
                i, j = np.nonzero(apart <= radius[part][:, None])
                yield part[i], rows[j], apart[i, j]


def _nearest(points: np.ndarray, weight: np.ndarray, sought: np.ndarray, radius: np.ndarray, k: int) -> pd.DataFrame:
    """For each sought place its nearest points within the radius that weigh ``k`` + 1, and all as near as the last."""
    found = list(_within(points, sought, radius))
    at, row, distance = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
    near = pd.DataFrame({"at": at, "row": row, "distance": distance, "weight": weight[row]}).sort_values(["at", "distance"])
    # The place itself is one of the points and counts once too much: hence k + 1.
    before = near.groupby("at")["weight"].cumsum() - near["weight"]
    last = near["distance"].where(before < k + 1).groupby(near["at"]).transform("max")
    return near[near["distance"] <= last]


def _first_radius(points: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """For each point, the distance within which points of its own part of a tree weigh more than ``k``."""
    radius, stack = np.full(len(points), np.inf), [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        inside = points[rows]
        if len(rows) > max(LEAF_POINTS, 4 * k) and (inside != inside[0]).any():
            column, value = _halves(points, rows)
            left = inside[:, column] < value
            stack += [part for part in (rows[left], rows[~left])]
            continue
        for part in np.array_split(rows, -(-len(rows) // 1000)):
            apart = np.sqrt(((points[part][:, None] - inside) ** 2).sum(axis=2))
            order = np.argsort(apart, axis=1)
            enough = np.cumsum(weight[rows][order], axis=1) > k
            at = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
            radius[part] = np.where(enough[:, -1], np.take_along_axis(apart, at, axis=1)[:, 0], np.inf)
    return radius


def weighted_neighbours(points: DataFrame, k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """All neighbours of each point (``id``, ``features``, ``weight``) up to the distance of its ``k``-th nearest row.

    Columns ``id``, ``other``, ``distance``, ``weight`` and ``reach``, the ``k``-th distance. A point of weight w is
    w rows in one place, so it is also its own neighbour, w - 1 times at distance 0.
    """
    n = points.count()
    sample = points.orderBy(F.xxhash64("features")).limit(SAMPLE_POINTS).select("features").collect()
    sampled = np.array([r["features"] for r in sample], float)
    nodes = _cells(sampled, min(-(-n // cell_points), -(-len(sampled) // 40)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, at = np.stack(batch["features"]), np.zeros(len(batch), int)
            for node, (column, value) in enumerate(nodes):  # children come after their parents
                here = at == node
                at[here] = 2 * node + 1 + (values[here, column] >= value)
            yield batch.assign(cell=at)

    dealt = cut_lineage(points.mapInPandas(deal, "id bigint, features array<double>, weight bigint, cell int"))

    def radii(cell: pd.DataFrame) -> pd.DataFrame:
        values, weight = np.stack(cell["features"]), cell["weight"].to_numpy()
        near = _nearest(values, weight, values, _first_radius(values, weight, k), k)
        radius = np.full(len(cell), np.inf)
        enough = near.groupby("at").agg({"distance": "max", "weight": "sum"}).query(f"weight > {k}")
        radius[enough.index] = enough["distance"]
        return cell[["id", "features"]].assign(radius=radius)

    reach = dealt.groupBy("cell").applyInPandas(radii, "id bigint, features array<double>, radius double")
    columns = range(sampled.shape[1] if len(sampled) else 0)
    bounds = dealt.groupBy("cell").agg(
        F.array(*[F.min(F.col("features")[c]) for c in columns]).alias("low"),
        F.array(*[F.max(F.col("features")[c]) for c in columns]).alias("high"),
    )
    boxes = [(r["cell"], np.array(r["low"]), np.array(r["high"])) for r in bounds.collect()]

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, radius = np.stack(batch["features"]), batch["radius"].to_numpy()
            for cell, low, high in boxes:
                yield batch[_to_box(values, low, high) <= radius].assign(cell=cell)

    visits = reach.mapInPandas(visit, "id bigint, features array<double>, radius double, cell int")

    def search(seekers: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        values, sought = np.stack(cell["features"]), np.stack(seekers["features"])
        near = _nearest(values, cell["weight"].to_numpy(), sought, seekers["radius"].to_numpy(), k)
        ids = {"id": seekers["id"].to_numpy()[near["at"]], "other": cell["id"].to_numpy()[near["row"]]}
        return pd.DataFrame(ids | {"distance": near["distance"].to_numpy(), "weight": near["weight"].to_numpy()})

    found = visits.groupBy("cell").cogroup(dealt.groupBy("cell")).applyInPandas(search, "id bigint, other bigint, distance double, weight bigint")
    # One copy of the row itself is no neighbour.
    found = found.withColumn("weight", F.col("weight") - (F.col("id") == F.col("other")).cast("bigint")).where("weight > 0")
    near = F.array_sort(F.collect_list(F.struct("distance", "other", "weight")))
    start = F.struct(F.lit(0).cast("bigint").alias("rows"), F.lit(0.0).alias("reach"))
    kth = F.aggregate(
        "near",
        start,
        lambda a, x: F.when(a["rows"] >= k, a).otherwise(F.struct((a["rows"] + x["weight"]).alias("rows"), x["distance"].alias("reach"))),
        lambda a: a["reach"],
    )
    return (
        found.groupBy("id")
        .agg(near.alias("near"))
        .withColumn("reach", kth)
        .select("id", "reach", F.explode("near").alias("n"))
        .where(F.col("n.distance") <= F.col("reach"))
        .select("id", "n.other", "n.distance", "n.weight", "reach")
    )


def local_outlier_factors(df: DataFrame, key: str, features: list[str], k: int = 20, share: float = 0.1, cell_points: int = CELL_POINTS) -> DataFrame:
    """``key``, ``lof`` and ``is_outlier``, which marks the ``share`` of rows with the highest factors.

    Rows with a missing feature are left out. Rows whose neighbours all lie in the same place have a factor
    of 1; of equal factors, those of lower keys are marked first.
    """
    rows = df.select(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") + 0.0 for c in features]).alias("features"))
    rows = rows.where(~F.exists("features", lambda v: v.isNull() | F.isnan(v)))
    points = rows.groupBy("features").agg(F.count("*").alias("weight"))
    points = cut_lineage(points.select(F.monotonically_increasing_id().alias("id"), "features", "weight"))
    near = cut_lineage(weighted_neighbours(points, k, cell_points))

    def mean(value):
        return F.sum(F.col("weight") * value) / F.sum("weight")

    others = near.groupBy(F.col("id").alias("other")).agg(F.first("reach").alias("other_reach"))
    far = mean(F.greatest("distance", "other_reach"))
    density = near.join(others, "other").groupBy("id").agg(far.alias("far"))
    density = cut_lineage(density.select("id", F.when(F.col("far") > 0, 1 / F.col("far")).otherwise(float("inf")).alias("density")))
    around = near.join(density.select(F.col("id").alias("other"), F.col("density").alias("other_density")), "other")
    factor = F.when(F.col("density") == float("inf"), 1.0).otherwise(F.col("around") / F.col("density"))
    factors = around.groupBy("id").agg(mean(F.col("other_density")).alias("around")).join(density, "id").select("id", factor.alias("lof"))
    scored = cut_lineage(rows.join(points, "features").join(factors, "id", "left").select("key", F.coalesce("lof", F.lit(1.0)).alias("lof")))
    marked = int(share * scored.count() + 1e-9)
    ranked = global_rank(scored.withColumn("order", -F.col("lof")), ["order", "key"], "place")
    return ranked.select(F.col("key").alias(key), "lof", (F.col("place") <= marked).alias("is_outlier"))
