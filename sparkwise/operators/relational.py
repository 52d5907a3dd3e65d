"""Joins, set operations and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key when rows equal in the key are identical copies (redeliveries).

    Shuffles on the key only; the key of a redelivered event is spread evenly, so there is no hot
    partition even when a few entities dominate the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach attributes of ``right`` to ``left``; rows without a match are dropped.

    The join strategy is left to the optimizer: adaptive execution switches to a broadcast join at
    run time when the measured side is under the broadcast threshold, and splits skewed partitions.
    """
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "left")


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (EXISTS)."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (NOT EXISTS)."""
    return left.join(right, on, "left_anti")


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` value for each key (e.g. the first line holding a marker).

    Uses ``min_by`` over a struct, which aggregates partially on the map side: no sort and no
    window, and a hot key is reduced before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns absent from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def intersect_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.select(key).intersect(right.select(key))


def except_rows(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows of ``df`` not in ``sample``, counting duplicates (bag difference)."""
    return df.exceptAll(sample)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols).distinct()
