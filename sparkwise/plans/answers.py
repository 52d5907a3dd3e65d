"""Jobs that run models over texts: one result per sentence, and answers to questions from stored notes."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkwise.operators import inference, retrieval
from sparkwise.sources.tables import read_table


def headline_model() -> inference.Model:
    """Shortens a sentence to its first clause of up to eight words; refuses one without any word."""

    def headline(sentence: str) -> str:
        words = re.split(r"[,;:.!?](?:\s|$)", sentence.strip())[0].split()[:8]
        if not words:
            raise ValueError("no words to shorten")
        return " ".join(words)

    return lambda sentences: [s and headline(s) for s in sentences]


def quoting_model() -> inference.Model:
    """Answers a prompt with the sentence of its passages that shares most words with the question."""

    def answer(prompt: str) -> str:
        context, _, question = prompt.rpartition("\n\nQuestion: ")
        asked = set(re.findall(r"\w+", question.lower()))
        sentences = [s for part in context.split("\n\n")[1:] for s in re.split(r"(?<=[.!?])\s+", part)]
        return max(sentences, key=lambda s: len(asked.intersection(re.findall(r"\w+", s.lower()))), default="")

    return lambda asked: [p and answer(p) for p in asked]


def apply_model_rows(spark: SparkSession, folder: str, load: Callable[[], inference.Model] = headline_model) -> DataFrame:
    """A model's result for every sentence; sentences it fails on have null and the error's message."""
    sentences = read_table(spark, folder, "sentences").select("sentence_id", "sentence")
    return inference.apply_model(sentences, "sentence", load)


def retrieval_context(spark: SparkSession, folder: str, k: int = 4, load: Callable[[], inference.Model] = quoting_model) -> DataFrame:
    """For every stored question its ``k`` nearest passages, the prompt made from them, and a model's answer."""
    texts = read_table(spark, folder, "stored_texts")
    questions, passages = texts.where("kind = 'question'"), texts.where("kind = 'passage'")
    hits = retrieval.nearest_by_angle(questions, passages, "text_id", "vector", k)
    asked = retrieval.prompts(hits, questions, passages, "text_id", "text", "source")
    return inference.apply_model(asked, "prompt", load).withColumnRenamed("result", "answer")
