"""Profiling and data-quality operators: column profiles, numeric summaries, outliers, expectations,
value counts, grouped summaries, histograms, box statistics, densities and cross tabs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwise.operators.quantiles import numeric_long, quantile_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def is_missing(df: DataFrame, name: str, empty_string: bool = True):
    """Null, NaN for floating columns, and (optionally) the empty string for string columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    cond = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        cond = cond | F.isnan(c)
    if empty_string and isinstance(dtype, T.StringType):
        cond = cond | (c == "")
    return cond


def column_profile(df: DataFrame, empty_string_missing: bool = True) -> DataFrame:
    """One row per column: type, missing count and percent, distinct non-missing count.

    All counts come from one aggregation pass; distinct counts of several columns are planned by
    Spark as one expand-and-aggregate.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        miss = is_missing(df, c, empty_string_missing)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
        aggs.append(F.count_distinct(F.when(~miss, F.col(c))).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_m{i}").alias("missing_count"),
            F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, c in enumerate(cols)
    ]
    out = stats.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    return out.select(
        F.col("position").cast("int"),
        "column",
        "data_type",
        F.col("missing_count").cast("bigint"),
        F.when(F.col("_rows") == 0, F.lit(0.0))
        .otherwise(100.0 * F.col("missing_count") / F.col("_rows"))
        .alias("missing_percent"),
        F.col("distinct_count").cast("bigint"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
    )


def moments(long_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, max and bias-corrected skew and excess kurtosis per group."""
    v = F.col("value")
    agg = long_df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*group).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    )
    m = F.col("count").cast("double")
    constant = F.col("_m2") == 0
    skew = F.when(m < 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        F.col("_g1") * F.sqrt(m * (m - 1)) / (m - 2)
    )
    kurt = F.when(m < 4, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        ((m + 1) * F.col("_g2") + 6) * (m - 1) / ((m - 2) * (m - 3))
    )
    return agg.select(
        *group, "count", "mean",
        F.when(m < 2, F.lit(None)).otherwise(F.col("std")).alias("std"),
        "min", "max", skew.cast("double").alias("skew"), kurt.cast("double").alias("kurtosis"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, std, min, quartiles, max, skew and kurtosis for each numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = numeric_long(df, cols)
    mom = moments(long, ["column"])
    qs = quantile_columns(long, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    out = mom.join(qs, "column", "left").orderBy(order)
    return out.select(
        "column", F.col("count").cast("bigint"), "mean", "std", "min", "q1", "median", "q3", "max",
        "skew", "kurtosis",
    )


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: quartile fences and the count of values strictly outside them."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = numeric_long(df, cols)
    q = quantile_columns(long, ["column"], "value", {"q1": 0.25, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lower", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("upper", F.col("q3") + 1.5 * F.col("iqr"))
    # One row of fences per column: a small table broadcast to every task.
    flagged = long.where(F.col("value").isNotNull() & ~F.isnan("value")).join(F.broadcast(q), "column")
    counts = flagged.groupBy("column").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("_n"),
    )
    return q.join(counts, "column").select(
        "column", "q1", "q3", "iqr", "lower", "upper",
        F.col("outlier_count").cast("bigint"),
        (100.0 * F.col("outlier_count") / F.col("_n")).alias("outlier_percent"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, share and rank of each non-null value of each column."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    # The per-column windows run over the aggregated (column, value) rows, not over the data.
    w = Window.partitionBy("column")
    return counts.select(
        "column", "value", "count",
        (F.col("count") / F.sum("count").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.col("count").desc(), F.col("value").asc())).cast("int").alias("rank"),
    )


def expectation_checks(df: DataFrame) -> DataFrame:
    """Not-null and unique rules on every column with the share of rows passing each.

    One pass: columns are unpivoted to text and counted per (column, value); a value occurring more
    than once fails the unique rule with every copy.
    """
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_k"))
    per_col = per_value.groupBy("column").agg(
        F.sum("_k").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_k"))), F.lit(0)).alias("_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (F.col("_k") > 1), F.col("_k"))), F.lit(0)).alias("_dup"),
    )
    not_null = per_col.select(
        "column", F.lit("not_null").alias("rule"), F.col("_n").alias("checked"), F.col("_null").alias("failed"),
    )
    unique = per_col.select(
        "column", F.lit("unique").alias("rule"), (F.col("_n") - F.col("_null")).alias("checked"),
        F.col("_dup").alias("failed"),
    )
    out = not_null.unionByName(unique)
    return out.select(
        "column", "rule", F.col("checked").cast("bigint"), F.col("failed").cast("bigint"),
        F.when(F.col("checked") == 0, F.lit(100.0))
        .otherwise(100.0 * (F.col("checked") - F.col("failed")) / F.col("checked"))
        .alias("passed_percent"),
        (F.col("failed") == 0).alias("passed"),
    )


def grouped_summary(df: DataFrame, group: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """n, min, max, mean and median of each measure per group, plus an overall row with null keys."""
    long = numeric_long(df, measures, ids=group, name="measure")
    present = long.where(F.col("value").isNotNull())

    def summarise(keys: Sequence[str], src: DataFrame, groups: DataFrame) -> DataFrame:
        stats = src.groupBy(*keys, "measure").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
            F.avg("value").alias("mean"),
        )
        med = quantile_columns(src, [*keys, "measure"], "value", {"median": 0.5})
        full = groups.withColumn("measure", F.explode(F.array(*[F.lit(m) for m in measures])))
        return full.join(stats, [*keys, "measure"], "left").join(med, [*keys, "measure"], "left")

    groups = df.select(*group).distinct()
    per_group = summarise(group, present, groups)
    overall_src = present.select(*[F.lit(None).cast(df.schema[g].dataType).alias(g) for g in group], "measure", "value")
    overall = summarise([], overall_src.drop(*group), df.sparkSession.range(1).drop("id")).select(
        *[F.lit(None).cast(df.schema[g].dataType).alias(g) for g in group], "measure", "n", "min", "max",
        "mean", "median",
    )
    out = per_group.select(*group, "measure", "n", "min", "max", "mean", "median").unionByName(overall)
    return out.select(*group, "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "min", "max", "mean", "median")


def histogram(df: DataFrame, value: str, group: Sequence[str], origin: float, width: float) -> DataFrame:
    """Fixed-width bin counts and densities per group; only bins with values appear."""
    x = F.col(value).cast("double")
    binned = df.where(F.col(value).isNotNull()).select(
        *group, F.floor((x - origin) / width).cast("bigint").alias("bin")
    )
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*group)
    return counts.select(
        *group, "bin",
        (origin + F.col("bin") * width).cast("double").alias("bin_start"),
        (origin + (F.col("bin") + 1) * width).cast("double").alias("bin_end"),
        "count",
        (F.col("count") / (F.sum("count").over(w) * width)).alias("density"),
    )


def box_stats(df: DataFrame, value: str, group: Sequence[str]) -> DataFrame:
    """Quartiles, whisker ends and outlier count per group."""
    long = df.select(*group, F.col(value).cast("double").alias("value")).where(F.col("value").isNotNull())
    q = quantile_columns(long, group, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    j = long.join(F.broadcast(q.select(*group, "_lo", "_hi")), list(group))
    whisk = j.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
    )
    j2 = j.join(whisk.select(*group, "whisker_low", "whisker_high"), list(group))
    outl = j2.groupBy(*group).agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("outliers")
    )
    return q.join(whisk, list(group)).join(outl, list(group)).select(
        *group, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint"),
    )


def kernel_density(df: DataFrame, value: str, group: Sequence[str], points: int = 512) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid, rule-of-thumb bandwidth.

    Each group's data is reduced to (value, count) first; the grid has a fixed number of points, so
    the evaluation join grows with the number of distinct values times the grid size, not with rows.
    """
    long = df.select(*group, F.col(value).cast("double").alias("value")).where(F.col("value").isNotNull())
    stats = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_m"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    )
    q = quantile_columns(long, group, "value", {"_q1": 0.25, "_q3": 0.75})
    s = stats.join(q, list(group))
    iqr = (F.col("_q3") - F.col("_q1")) / 1.34
    lo = F.least(F.coalesce(F.col("_sd"), F.lit(0.0)), iqr)
    first_nonzero = F.when(F.coalesce(F.col("_sd"), F.lit(0.0)) != 0, F.col("_sd")).when(
        F.abs(F.col("_min")) != 0, F.abs(F.col("_min"))).otherwise(F.lit(1.0))
    scale = F.when(lo > 0, lo).otherwise(first_nonzero)
    s = s.withColumn("bandwidth", 0.9 * scale * F.pow(F.col("_m").cast("double"), -0.2))
    grid = s.select(
        *group, "bandwidth", "_m",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"),
        (F.col("_min") - 3 * F.col("bandwidth")).alias("_a"),
        (F.col("_max") + 3 * F.col("bandwidth")).alias("_b"),
    ).withColumn("x", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("grid_index") / (points - 1))
    counts = long.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_c"))
    j = grid.join(counts, list(group))
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = j.groupBy(*group, "grid_index", "x", "bandwidth", "_m").agg(F.sum(F.col("_c") * phi).alias("_s"))
    return dens.select(
        *group, F.col("grid_index").cast("int"), "x",
        (F.col("_s") / (F.col("_m") * F.col("bandwidth"))).alias("density"), "bandwidth",
    )


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of observed levels of ``a`` and ``b``, zero cells included (long form)."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = both.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
    la = both.select(a).distinct()
    lb = both.select(b).distinct()
    # Every pair of levels is part of the output, so the level lists are paired in full; both are
    # the distinct values of categorical columns.
    cells = la.crossJoin(F.broadcast(lb))
    return cells.join(counts, [a, b], "left").select(a, b, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
