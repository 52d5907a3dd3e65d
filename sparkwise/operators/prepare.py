"""Feature preparation: filling and dropping missing values, type coercion, scaling, encoding,
seeded and stratified splits, undersampling, synthetic rows and table cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwise.functions import text as tx
from sparkwise.functions.hashing import uniform
from sparkwise.operators.profile import INTEGER_TYPES, is_missing
from sparkwise.operators.quantiles import numeric_long, quantile_columns
from sparkwise.operators.windows import global_rank, running_sum

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls in the given columns with constants; everything else is untouched."""
    return df.na.fill(values)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column; NaN counts as missing."""
    cond = None
    for c in df.columns:
        m = is_missing(df, c, empty_string=False)
        cond = m if cond is None else (cond | m)
    return df.where(~cond) if cond is not None else df


def coerce_number(c: Column, to: str = "double", whole: bool = False) -> Column:
    """Trimmed text read as a number only when it is a plain decimal; anything else becomes null."""
    t = tx.strip_space(c)
    ok = t.rlike(PLAIN_NUMBER)
    d = F.when(ok, t.try_cast("double"))
    if to == "double":
        return d
    if whole:
        return F.when(ok & (d == F.floor(d)), F.floor(d).try_cast(to))
    return d.try_cast(to)


def cap_text(c: Column, length: int = 200) -> Column:
    """Empty string to null; other values keep their first ``length`` code points."""
    return F.when(c == "", F.lit(None)).otherwise(F.substring(c, 1, length))


def scalar_row(df: DataFrame, *aggs: Column):
    """One row of aggregates (fixed size, independent of the data), brought to the driver."""
    return df.agg(*aggs).first()


def standardize(df: DataFrame, key: str, columns: Sequence[str], ddof: int = 0, prefix: str = "z_") -> DataFrame:
    """Z-scores with the population (ddof=0) or sample (ddof=1) deviation; 0 for a constant column."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    stats = scalar_row(df, *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                       *[std(c).alias(f"s{i}") for i, c in enumerate(columns)])
    out = [F.col(key)]
    for i, c in enumerate(columns):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if sd is None or sd == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*out)


def minmax_scale(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column; 0 for a constant column, null stays null."""
    stats = scalar_row(df, *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                       *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)])
    out = [F.col(key)]
    for i, c in enumerate(columns):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        x = F.col(c).cast("double")
        if lo is None or hi == lo:
            s = F.when(x.isNotNull(), F.lit(0.0))
        else:
            s = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
        out.append(s.alias(c))
    return df.select(*out)


def percentile_flag(df: DataFrame, key: str, column: str, p: float = 0.75) -> DataFrame:
    """1 when the value is above the table's p-quantile, 0 at or below it, null when missing."""
    long = df.select(F.lit(1).alias("_g"), F.col(column).cast("double").alias("value"))
    q = quantile_columns(long, ["_g"], "value", {"_p": p}).first()
    thr = q["_p"] if q is not None else None
    x = F.col(column)
    return df.select(
        key, x.cast("double").alias(column), F.lit(thr).cast("double").alias("p75"),
        F.when(x.isNull(), F.lit(None)).when(x > F.lit(thr), 1).otherwise(0).cast("int").alias("high_amount"),
    )


def level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, level, level_index, levels): sorted distinct non-null levels per column, from 0."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "level"
    ).where(F.col("level").isNotNull()).distinct()
    # The window runs over the distinct levels of categorical columns, not over the rows.
    w = Window.partitionBy("column").orderBy("level")
    return long.select(
        "column", "level",
        (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(Window.partitionBy("column")).cast("int").alias("levels"),
    )


def one_hot(df: DataFrame, key: str, columns: Sequence[str], levels: DataFrame | None = None) -> DataFrame:
    """(key, column, level, level_index, one_hot) with all zeros for a null or unseen level.

    ``levels`` is a fitted :func:`level_table`; passing it applies the same encoding to new rows.
    """
    lv = levels if levels is not None else level_table(df, columns)
    sizes = lv.select("column", "levels").distinct()
    long = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [key], list(columns), "column", "level"
    )
    j = long.join(sizes, "column", "left").join(lv.select("column", "level", "level_index"), ["column", "level"], "left")
    vec = F.transform(
        F.sequence(F.lit(0), F.col("levels") - 1),
        lambda i: F.when(F.col("level_index").isNotNull() & (i == F.col("level_index")), 1).otherwise(0),
    )
    return j.select(key, "column", "level", "level_index", vec.cast("array<int>").alias("one_hot"))


def seeded_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """'train' or 'test' per row, a function of the seed and the key alone."""
    return df.select(key, F.when(uniform(seed, key) < test_share, "test").otherwise("train").alias("split"))


def _class_positions(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Each row's 1-based position within its class in seeded hash order (parallel running counts)."""
    u = df.select(key, label, uniform(seed, key).alias("_u"))
    return running_sum(u.withColumn("_one", F.lit(1)), ["_u", key], ["_one"], ["_pos"], partition=[label]).drop("_one")


def stratified_split(df: DataFrame, key: str, label: str, train_share: float, seed: int = 42) -> DataFrame:
    """Exactly ceil(p n_c) train rows per class, chosen by a seeded hash of the key."""
    pos = _class_positions(df, key, label, seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.ceil(F.lit(train_share) * F.col("_n"))
    # A null class is its own class: join on the label null-safely.
    j = pos.alias("a").join(sizes.alias("b"), F.col(f"a.{label}").eqNullSafe(F.col(f"b.{label}")))
    return j.select(
        F.lit(float(train_share)).alias("p"), F.col(f"a.{key}").alias(key),
        F.when(F.col("_pos") <= cut, "train").otherwise("test").alias("split"),
    )


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """m rows of every class, m being the smallest class size, chosen by a seeded hash."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = sizes.agg(F.min("_n")).first()[0]
    pos = _class_positions(df, key, label, seed)
    keep = pos.where(F.col("_pos") <= F.lit(m or 0)).select(key)
    return df.join(keep, key, "left_semi")


def ordered_split(df: DataFrame, key: str, train: float = 0.7, validation: float = 0.8) -> DataFrame:
    """Contiguous 'train', 'validation' and 'test' ranges in key order (positions from 0)."""
    n = df.count()
    pos = global_rank(df.select(key), [key], "_pos")
    p = F.col("_pos") - 1
    # Whole-number arithmetic: 0.7 * 90 is 62.99... in binary.
    first, second = (floor(Fraction(str(share)) * n) for share in (train, validation))
    return pos.select(
        key,
        F.when(p < first, "train").when(p < second, "validation").otherwise("test").alias("split"),
    )


def synthesize_rows(df: DataFrame, exclude: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """``n`` rows whose columns are independent uniform draws over each column's range or value set.

    Numeric ranges are one aggregate row; each string column's values are indexed once and joined
    to the generated rows by a hashed index, so no value list passes through the driver.
    """
    spark = df.sparkSession
    cols = [f for f in df.schema.fields if f.name not in exclude]
    num = [f for f in cols if isinstance(f.dataType, T.NumericType)]
    stats = scalar_row(df, *[F.min(f.name).alias(f"lo_{f.name}") for f in num],
                       *[F.max(f.name).alias(f"hi_{f.name}") for f in num]) if num else None
    out = spark.range(n).withColumnRenamed("id", "row_id")
    for i, f in enumerate(cols):
        u = uniform(seed, "row_id", stream=i)
        if isinstance(f.dataType, T.NumericType):
            lo, hi = stats[f"lo_{f.name}"], stats[f"hi_{f.name}"]
            if isinstance(f.dataType, INTEGER_TYPES):
                v = (F.lit(int(lo)) + F.floor(u * F.lit(int(hi) - int(lo) + 1))).cast(f.dataType)
            else:
                v = (F.lit(float(lo)) + u * F.lit(float(hi) - float(lo))).cast(f.dataType)
            out = out.withColumn(f.name, v)
        else:
            values = df.where(F.col(f.name).isNotNull()).select(F.col(f.name).alias("_val")).distinct()
            # Positions over the distinct values of one column (a value set, not the rows).
            indexed = global_rank(values, ["_val"], "_pos").select("_val", (F.col("_pos") - 1).alias("_idx"))
            k = values.count()
            out = out.withColumn("_idx", F.floor(u * F.lit(k)).cast("long")).join(
                indexed.select("_val", "_idx"), "_idx", "left"
            ).drop("_idx").withColumnRenamed("_val", f.name)
    return out.select("row_id", *[f.name for f in cols])


def clean_table(df: DataFrame, key: str, exclude: Sequence[str]) -> DataFrame:
    """Drop duplicates (equal but for ``key``; lowest key kept), fill numbers with the median, clip to
    the interquartile fences. Integer columns keep their type, rounding half to even."""
    others = [c for c in df.columns if c != key]
    dedup = df.groupBy(*others).agg(F.min(key).alias(key)).select(*df.columns)
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name not in (key, *exclude)]
    long = numeric_long(dedup, numeric)
    q = quantile_columns(long, ["column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()
    stats = {r["column"]: r for r in q}
    out = []
    for f in dedup.schema.fields:
        c = f.name
        if c not in numeric or c not in stats:
            out.append(F.col(c))
            continue
        s = stats[c]
        iqr = s["q3"] - s["q1"]
        lo, hi = s["q1"] - 1.5 * iqr, s["q3"] + 1.5 * iqr
        x = F.coalesce(F.col(c).cast("double"), F.lit(float(s["median"])))
        x = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
        if isinstance(f.dataType, INTEGER_TYPES):
            x = F.bround(x, 0).cast(f.dataType)
        out.append(x.alias(c))
    return dedup.select(*out)
