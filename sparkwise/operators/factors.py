"""Item vectors from co-occurrence counts, without a table of the pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.functions.hashing import normal
from sparkwise.session import cut_lineage


def co_occurrence_vectors(members: DataFrame, group: str, item: str, rank: int, passes: int) -> DataFrame:
    """(item, vector): products of two vectors approximate in how many groups both items occur.

    ``members`` has a row for every item of a group. The vectors are the leading eigenvectors of the count
    matrix, scaled by the roots of their eigenvalues; its diagonal holds each item's own number of groups. A pass
    multiplies them by the matrix: every group sums its items' vectors, then every item sums its groups'.
    So a group of n items costs n rows, not the n * n / 2 pairs. Every second pass (and the last) makes the directions
    orthogonal again, for which only a matrix of ``rank`` x ``rank`` numbers reaches the driver. With
    fewer independent items than ``rank``, the remaining numbers are 0.
    """
    names = [f"v{k}" for k in range(rank)]
    schema = f"{item} {members.schema[item].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in names)
    members = cut_lineage(members.select(group, item).dropna())
    by_item, by_group = members.repartition(item).persist(), members.repartition(group).persist()

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rank, rank))
        for batch in batches:
            values = batch[names].to_numpy()
            total += values.T @ values
        yield pd.DataFrame({"row": range(rank), "products": list(total)})

    def turned(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
        def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.concat([batch[[item]], pd.DataFrame(batch[names].to_numpy() @ turn, batch.index, names)], axis=1)

        return vectors.mapInPandas(apply, schema)

    def summed(rows: DataFrame, vectors: DataFrame, by: str, to: str) -> DataFrame:
        # A broadcast would send all vectors through the driver in every pass.
        return rows.join(vectors.hint("merge"), by).groupBy(to).agg(*[F.sum(n).alias(n) for n in names])

    vectors = by_item.select(item).distinct().select(item, *[normal(42, item, stream=k).alias(n) for k, n in enumerate(names)])
    done = 0
    while done < passes:
        step = min(2, passes - done)
        for _ in range(step):
            vectors = summed(by_group, summed(by_item, vectors, item, group), group, item)
        vectors, done = cut_lineage(vectors), done + step
        gram = np.zeros((rank, rank))
        for part in vectors.mapInPandas(products, "row int, products array<double>").collect():
            gram[part["row"]] += part["products"]
        size, axes = np.linalg.eigh(gram)
        kept = size > 1e-14 * size[-1]
        # The directions had length 1 before ``step`` products, so ``size`` is the eigenvalue to the power 2 * step.
        length = np.where(kept, size, 1.0) ** -0.5 * kept
        if done == passes:
            length *= np.where(kept, size, 0.0) ** (0.25 / step)
        vectors = turned(vectors, axes * length)
    vectors = cut_lineage(vectors)
    by_item.unpersist(), by_group.unpersist()
    return vectors.select(item, F.array(*names).alias("vector"))
