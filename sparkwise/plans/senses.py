"""Jobs over the dictionary and its labelled examples: sense rankings, their accuracy, and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import senses, text, vectors
from sparkwise.sources.tables import read_table, read_tables


def sense_overlap_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The three senses of each example's target word that share the longest runs of words with its context."""
    examples, dictionary = read_tables(spark, folder, "sense_examples", "dictionary")
    return senses.rank_by_overlap(examples, senses.senses_of(dictionary), dictionary)


def sense_vector_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The three senses of each example's target word whose definitions are nearest to its context."""
    examples, dictionary = read_tables(spark, folder, "sense_examples", "dictionary")
    return senses.rank_by_vector(examples, senses.senses_of(dictionary), dictionary)


def sense_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often each way of ranking puts the true sense first."""
    examples = read_table(spark, folder, "sense_examples")
    ranked = {"overlap": sense_overlap_rank(spark, folder), "vectors": sense_vector_rank(spark, folder)}
    first, second = (senses.accuracy(rows, examples).select(F.lit(name).alias("method"), "*") for name, rows in ranked.items())
    return first.unionByName(second)


def embedding_lookup(spark: SparkSession, folder: str, dim: int = 50) -> DataFrame:
    """The mean word vector of every example's context; words that the dictionary lacks get a random vector."""
    examples, dictionary = read_tables(spark, folder, "sense_examples", "dictionary")
    words = F.regexp_extract_all(F.lower(F.coalesce("context", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokens = examples.select("example_id", words.alias("tokens"))
    known = dictionary.where("vector is not null").select(F.lower("word").alias("word"), "vector").dropDuplicates(["word"])
    table = vectors.embedding_lookup(tokens.select(F.explode("tokens").alias("word")), known, dim)
    return tokens.select("example_id").join(vectors.mean_pool(tokens, "example_id", table, dim), "example_id", "left")


def year_code_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey variable's code for the years 2013 to 2021, or N/A, from the stored codebook pages."""
    pages = read_table(spark, folder, "stored_records").where("source = 'codebook'")
    variables = pages.select(F.col("record_key").alias("variable"), F.coalesce("record", F.lit("")).alias("page"))
    return text.year_codes(variables, "variable", "page", range(2013, 2022))
