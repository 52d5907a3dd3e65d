"""Prepares a document corpus for training: filter, de-duplicate, decontaminate, mask, encode.

Each stage takes the documents that the one before it kept and returns them with the same columns; the
last returns piece ids. Rejected documents are removed by their ids, the smaller side of the join, so
rows without an id stay. Every stage's result is written below the shared checkpoint folder and read
again, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import written
from sparkwise.llm.decontaminate import find_benchmark_passages
from sparkwise.llm.near_duplicates import near_duplicates
from sparkwise.llm.personal_data import mask_personal_data
from sparkwise.llm.pieces import default_model, encode_texts, load_vocabulary
from sparkwise.llm.quality_rules import judge_quality
from sparkwise.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` whose id is not in ``rejected``; Spark broadcasts the ids only if they are few."""
    return docs.join(written(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base rule or a learnt quality rule rejects."""
    return _without(docs, judge_quality(docs, read_table(spark, folder, "labels")).where("not kept"), "poor-texts")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, once."""
    left = _without(docs, near_duplicates(docs, threshold=0.8).where("not kept"), "near-copies")
    repeated = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every text."""
    return encode_texts(docs, load_vocabulary(default_model()))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", hide_personal_data),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
