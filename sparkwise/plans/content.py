"""Catalogue content jobs: documents for embedding, the data dictionary, text chunks and lead
sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwise.operators import text as tops
from sparkwise.operators.profile import NUMERIC_TYPES
from sparkwise.operators.quantiles import quantile_columns
from sparkwise.sources.files import TIMESTAMP_FORMAT
from sparkwise.sources.tables import read_table


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "content_catalog")


def _json_string(c: Column) -> Column:
    """A JSON string literal for text ``c`` (escaped by the JSON writer, non-ASCII kept)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def _json_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = _json_string(F.date_format(c, TIMESTAMP_FORMAT))
    elif isinstance(dtype, T.DateType):
        v = _json_string(F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, (T.BooleanType, T.IntegralType, T.DecimalType)):
        v = c.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        v = F.when(F.isnan(c) | F.abs(c).isin(float("inf")), _json_string(c.cast("string"))).otherwise(c.cast("string"))
    else:
        v = _json_string(c.cast("string"))
    return F.when(c.isNull(), F.lit('"N/A"')).otherwise(v)


def rows_to_json(df: DataFrame) -> Column:
    """One JSON object per row, keys in schema order, null values written as "N/A"."""
    parts = []
    for i, f in enumerate(df.schema.fields):
        key = _json_string(F.lit(f.name))
        parts += [F.lit("," if i else "{"), key, F.lit(":"), _json_value(df, f.name)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def rows_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue row as a JSON record with 'N/A' for missing values, ready to embed."""
    c = catalog(spark, folder)
    return c.select("content_id", rows_to_json(c).alias("document"))


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_FORMAT)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("decimal(38,10)").cast("string")
    return c.cast("string")


def data_dictionary(spark: SparkSession, folder: str, samples: int = 5) -> DataFrame:
    """Per column: type, distinct and missing counts, range, mean, median, time span and samples."""
    c = catalog(spark, folder)
    fields = c.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        col = F.col(f.name)
        miss = col.isNull() | (F.isnan(col) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.lit(False))
        aggs += [F.count_distinct(col).alias(f"d{i}"), F.count_if(miss).alias(f"m{i}")]
        if not isinstance(f.dataType, T.BooleanType):
            aggs += [F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
        if isinstance(f.dataType, NUMERIC_TYPES):
            aggs.append(F.avg(col).alias(f"mean{i}"))
    stats = c.agg(*aggs)
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    long = c.select(*[F.col(n).cast("double").alias(n) for n in numeric]).unpivot([], numeric, "column", "value")
    medians = quantile_columns(long, ["column"], "value", {"median": 0.5})
    # Sample values: the distinct values with the lowest hashes per column, a bounded set.
    texts = c.select(*[_text(c, f.name).alias(f.name) for f in fields]).unpivot(
        [], [f.name for f in fields], "column", "value").where(F.col("value").isNotNull()).distinct()
    ranked = texts.withColumn("_h", F.xxhash64("value")).withColumn(
        "_r", F.dense_rank().over(Window.partitionBy("column").orderBy("_h")))
    picks = ranked.where(F.col("_r") <= samples).select("column", "value").distinct().groupBy("column").agg(
        F.slice(F.array_sort(F.collect_set("value")), 1, samples).alias("samples"))
    rows = []
    for i, f in enumerate(fields):
        is_bool = isinstance(f.dataType, T.BooleanType)
        is_ts = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        lo = F.lit(None).cast("string") if is_bool else _text(stats, f"lo{i}")
        hi = F.lit(None).cast("string") if is_bool else _text(stats, f"hi{i}")
        mean = F.col(f"mean{i}") if f.name in numeric else F.lit(None).cast("double")
        days = ((F.col(f"hi{i}").cast("double") - F.col(f"lo{i}").cast("double")) / 86400.0) if is_ts else F.lit(None)
        rows.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"d{i}").cast("bigint").alias("distinct_count"), F.col(f"m{i}").cast("bigint").alias("missing_count"),
            lo.alias("min_value"), hi.alias("max_value"), mean.cast("double").alias("mean"),
            days.cast("double").alias("range_days"),
        ))
    base = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    out = base.join(medians, "column", "left").join(picks, "column", "left")
    return out.select("column", "data_type", "distinct_count", "missing_count", "min_value", "max_value", "mean",
                      "median", "range_days", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def chunk_text(spark: SparkSession, folder: str, size: int = 500) -> DataFrame:
    """Descriptions cut into consecutive 500-character pieces for embedding."""
    return tops.chunk_text(catalog(spark, folder), "content_id", "description", size)


def lead_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The first three sentences of each non-empty description."""
    return tops.lead_sentences(catalog(spark, folder), "content_id", "description", 3)
