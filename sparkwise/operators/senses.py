"""Word senses in context: ranking by shared runs of words, ranking by mean word vectors, and accuracy.

A sense table has one row per sense: ``word``, ``sense_id``, ``definition`` and ``examples``. A dictionary of
forms gives the ``lemma`` of inflected words and the ``vector`` of some. Words are runs of letters and digits in
lower case, taken back to their lemma.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.windows import relative_to_group, top_k_per_group


def senses_of(dictionary: DataFrame) -> DataFrame:
    """One row per sense of a dictionary whose entries hold a list of senses."""
    return dictionary.select(F.lower("word").alias("word"), F.explode("senses").alias("sense")).select("word", "sense.*")


def lemmas_in(df: DataFrame, keys: list[str], text: Column, dictionary: DataFrame) -> DataFrame:
    """The words of ``text`` as ``lemma``, with their place ``at``; one row per word, next to ``keys``."""
    words = df.select(*keys, F.posexplode(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("at", "form"))
    forms = dictionary.where("lemma is not null").groupBy(F.lower("word").alias("form")).agg(F.min(F.lower("lemma")).alias("lemma"))
    return words.join(forms, "form", "left").select(*keys, "at", F.coalesce("lemma", "form").alias("lemma"))


def _candidates(examples: DataFrame, senses: DataFrame) -> DataFrame:
    """Every example with each sense of its target word."""
    asked = examples.select("example_id", F.lower("target_word").alias("word"))
    return asked.join(senses.select("word", "sense_id"), "word").select("example_id", "sense_id").distinct()


def rank_by_overlap(
    examples: DataFrame, senses: DataFrame, dictionary: DataFrame, with_examples: bool = True, squares: bool = True, top: int = 3
) -> DataFrame:
    """The ``top`` senses of each example's target word, by runs of words that context and sense share.

    Every pair of places from which the two agree for n words adds 1 + 4 + ... + n * n to the score, or 1 + 2 + ...
    + n without ``squares``. Shared words are joined by place; on one diagonal, neighbours form a run, and a run's
    length gives the sum over all places in it. ``share`` is the score's part of all senses' scores.
    """
    text = F.concat_ws(" ", "definition", "examples") if with_examples else F.col("definition")
    context = lemmas_in(examples.withColumn("word", F.lower("target_word")), ["example_id", "word"], F.col("context"), dictionary)
    described = lemmas_in(senses, ["word", "sense_id"], text, dictionary)
    shared = context.join(described.withColumnRenamed("at", "sense_at"), ["word", "lemma"])
    group = ["example_id", "sense_id", "diagonal"]
    place = F.row_number().over(Window.partitionBy(*group).orderBy("at"))
    runs = (
        shared.distinct()
        .withColumn("diagonal", F.col("at") - F.col("sense_at"))
        .withColumn("run", F.col("at") - place)
        .groupBy(*group, "run")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    score = n * (n + 1) * (n + 1) * (n + 2) / 12 if squares else n * (n + 1) * (n + 2) / 6
    scores = runs.groupBy("example_id", "sense_id").agg(F.sum(score).alias("score"))
    scored = _candidates(examples, senses).join(scores, ["example_id", "sense_id"], "left").fillna(0.0, ["score"])
    shares = relative_to_group(scored, ["example_id"], "score", "share", how="sum")
    return top_k_per_group(shares, ["example_id"], [F.desc("score"), F.col("sense_id")], top)


def mean_vectors(words: DataFrame, keys: list[str], dictionary: DataFrame) -> DataFrame:
    """The mean vector of each key's words (column ``lemma``); words without a vector count for nothing."""
    known = dictionary.where("vector is not null").select(F.lower("word").alias("lemma"), array_to_vector("vector").alias("known"))
    return words.join(known.dropDuplicates(["lemma"]), "lemma").groupBy(*keys).agg(vector_to_array(Summarizer.mean(F.col("known"))).alias("vector"))


def rank_by_vector(examples: DataFrame, senses: DataFrame, dictionary: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` senses of each example's target word, by cosine between mean vectors of context and definition.

    A sense without any known word, or beside a context without one, comes last, with a null ``cosine``.
    """
    context = mean_vectors(lemmas_in(examples, ["example_id"], F.col("context"), dictionary), ["example_id"], dictionary)
    described = mean_vectors(lemmas_in(senses, ["sense_id"], F.col("definition"), dictionary), ["sense_id"], dictionary)

    def product(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    pairs = _candidates(examples, senses).join(context, "example_id", "left")
    pairs = pairs.join(described.withColumnRenamed("vector", "meaning"), "sense_id", "left")
    cosine = F.try_divide(product("vector", "meaning"), F.sqrt(product("vector", "vector") * product("meaning", "meaning")))
    ranked = pairs.select("example_id", "sense_id", cosine.alias("cosine"))
    return top_k_per_group(ranked, ["example_id"], [F.desc_nulls_last("cosine"), F.col("sense_id")], top)


def accuracy(ranked: DataFrame, labelled: DataFrame) -> DataFrame:
    """The share of labelled examples whose first sense is the true one; 0 without any.

    An example without a prediction counts as wrong, one without a ``true_sense`` not at all.
    """
    first = ranked.where("rank = 1").select("example_id", "sense_id")
    judged = labelled.where("true_sense is not null").join(first, "example_id", "left")
    right = F.coalesce(F.col("sense_id") == F.col("true_sense"), F.lit(False)).cast("double")
    return judged.agg(F.count("*").alias("examples"), F.coalesce(F.avg(right), F.lit(0.0)).alias("accuracy"))
