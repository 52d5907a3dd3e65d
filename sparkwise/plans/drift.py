"""Drift jobs: schema drift between two tables, and distribution drift of the event table between
the first and second half of the month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import stats
from sparkwise.operators.profile import numeric_columns, string_columns
from sparkwise.sources.tables import read_table

SPLIT_AT = _dt.datetime(2024, 1, 16, 0, 0, 0)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Column names only in the reference (removed) or only in the new table (added)."""
    ref = read_table(spark, folder, "content_catalog").columns
    new = read_table(spark, folder, "content_updates").columns
    rows = [(c, "removed") for c in ref if c not in new] + [(c, "added") for c in new if c not in ref]
    return spark.createDataFrame(rows, "column string, change string")


def _sided(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table(spark, folder, "events")
    cut = F.lit(SPLIT_AT.strftime("%Y-%m-%d %H:%M:%S")).cast(events.schema["ts"].dataType)
    return events.withColumn("_reference", F.coalesce(F.col("ts") < cut, F.lit(False)))


def numeric_drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample KS test per numeric event column (event_id excluded) between month halves."""
    e = _sided(spark, folder)
    cols = numeric_columns(e, exclude=["event_id"])
    long = e.select("_reference", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_reference"], cols, "column", "value")
    return stats.ks_drift(long, "_reference")


def categorical_drift_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test per string event column between month halves, aligned by value."""
    e = _sided(spark, folder)
    cols = string_columns(e)
    long = e.select("_reference", *cols).unpivot(["_reference"], cols, "column", "value")
    return stats.categorical_drift(long, "_reference")


def table_drift_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """One Bonferroni-corrected drift verdict over all column tests."""
    tests = numeric_drift_ks(spark, folder).select("column", "p_value").unionByName(
        categorical_drift_chi2(spark, folder).select("column", "p_value"))
    return stats.drift_verdict(tests)
