"""Window-shaped operators: top-k, top-k per group, group-relative scores and ordered running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k by ``order`` (which must end in a unique tie-breaker), numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows, then one merge), so
    only k rows per task move. The rank window then runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group by ``order``, numbered from 1.

    The optimizer inserts a window group limit below the shuffle, so a hot group is cut to k rows
    per task before it moves.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def relative_to_group(
    df: DataFrame, group: Sequence[str], value: str, out: str, how: str = "max"
) -> DataFrame:
    """``value`` divided by its group's maximum (``how='max'``) or total (``how='sum'``); 0 when that is 0.

    The group statistic is a partial aggregation joined back, so a hot group is reduced map-side
    instead of being held by one window task.
    """
    agg = F.max(value) if how == "max" else F.sum(value)
    if group:
        stat = df.groupBy(*group).agg(agg.alias("_denominator"))
        joined = df.join(stat, list(group), "left")
    else:
        # One number for the whole table: computed once and inlined as a literal.
        joined = df.withColumn("_denominator", F.lit(df.agg(agg).first()[0]))
    ratio = F.when(F.col("_denominator") == 0, F.lit(0.0)).otherwise(
        F.col(value).cast("double") / F.col("_denominator").cast("double")
    )
    return joined.withColumn(out, ratio).drop("_denominator")


def range_bounds(df: DataFrame, column: str, buckets: int) -> list:
    """Approximate quantile boundaries of ``column`` (at most ``buckets - 1`` values, collected).

    The result has a fixed size, independent of the data, so collecting it is safe.
    """
    if buckets <= 1:
        return []
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        probs = [i / buckets for i in range(1, buckets)]
        row = df.agg(F.percentile_approx(F.col(column), probs, 10000).alias("b")).first()
        bounds = row["b"] if row is not None else None
    else:
        # Other orderable types (strings): boundaries from a bounded random sample of the values.
        n = df.count()
        fraction = min(1.0, 20000.0 / max(n, 1))
        sample = sorted(r[0] for r in df.select(column).sample(fraction, seed=7).where(F.col(column).isNotNull())
                        .limit(40000).collect())
        bounds = [sample[int(len(sample) * i / buckets)] for i in range(1, buckets)] if sample else []
    return sorted(set(b for b in (bounds or []) if b is not None))


def running_sum(
    df: DataFrame,
    order: Sequence[str],
    values: Sequence[str],
    outs: Sequence[str],
    partition: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Cumulative sums of ``values`` in ``order`` (ties in ``order`` are not allowed), per ``partition``.

    An unpartitioned window would put every row in one task. Instead rows are cut into range
    buckets of the first order column; each bucket computes local running sums in parallel, and a
    small table of bucket totals (groups x buckets rows) supplies each bucket's offset.
    """
    first = order[0]
    bounds = range_bounds(df, first, buckets)
    if bounds:
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(first)))
    else:
        bucket = F.lit(0)
    part = list(partition)
    b = df.withColumn("_bucket", bucket)
    w_local = Window.partitionBy(*part, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = b
    for v, o in zip(values, outs):
        local = local.withColumn(o, F.sum(v).over(w_local))
    totals = b.groupBy(*part, "_bucket").agg(*[F.sum(v).alias(f"_t_{i}") for i, v in enumerate(values)])
    w_off = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{i}").over(w_off), F.lit(0)).alias(f"_o_{i}") for i in range(len(values))],
    )
    out = local.join(offsets, [*part, "_bucket"], "left")
    for i, o in enumerate(outs):
        out = out.withColumn(o, F.col(o) + F.col(f"_o_{i}"))
    return out.drop("_bucket", *[f"_o_{i}" for i in range(len(values))])


def global_rank(df: DataFrame, order: Sequence[str], out: str = "rank", buckets: int = 64) -> DataFrame:
    """Exact 1-based position of every row in ``order`` (which must be unique), computed in parallel.

    A running count over range buckets: no single task sees all rows.
    """
    ranked = running_sum(df.withColumn("_one", F.lit(1)), order, ["_one"], [out], buckets=buckets)
    return ranked.drop("_one")
