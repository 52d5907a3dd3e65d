"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that separate the two labels:
whole words and beginnings of words, picked from labelled rows. Document frequencies come from all
documents. The examples sit in an inverted index cut into blocks; each block keeps the largest weight
of every term, which bounds the similarity of all its examples. Blocks whose bound cannot reach a
text's current nearest examples are skipped, so the search is exact. The neighbours vote with weights
that grow as their distance shrinks, and an isotonic fit on the examples, each judged by the others,
turns votes into probabilities. The nearest examples are returned as evidence.

Terms and index use at most ``max_examples`` labelled rows, a fixed sample by key hash. Null and empty
texts, and texts without any of the terms, have no neighbours and get the calibrated share of such
examples. Repeated ids are scored by row. Without labels every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import bounded_sample, fold, labelled, per_batch, written
from sparkwise.sources.tables import read_table

_WORDS = re.compile(r"[^\W\d_]+").findall
PREFIXES = (4, 5)


def terms_of(word: str) -> list[str]:
    """A word and its beginnings; the latter are marked with a star."""
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) > n]]


class ExampleIndex:
    """Labelled vectors in blocks of postings with the largest weight per block and term."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, block: int = 128):
        # Examples with the same strongest term go together, which keeps the bounds of a block tight.
        order = np.lexsort((vectors.max(1, initial=0), vectors.argmax(1) if vectors.size else np.zeros(len(vectors))))
        vectors, self.labels, self.ids = vectors[order], labels[order], ids[order]
        self.starts = list(range(0, len(vectors), block))
        parts = [vectors[a : a + block] for a in self.starts]
        self.terms = [np.flatnonzero(p.any(0)) for p in parts]
        self.postings = [np.ascontiguousarray(p[:, t].T) for p, t in zip(parts, self.terms)]
        self.largest = np.stack([p.max(0) for p in parts], 1) if parts else np.zeros((vectors.shape[1], 0), np.float32)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and positions of the ``k`` nearest examples, nearest first; no match is -1."""
        n = len(queries)
        best, where = np.zeros((n, k), np.float32), np.full((n, k), -1)
        bound = queries @ self.largest
        if not bound.size:
            return best, where
        first = bound.argmax(1)

        def visit(b: int, rows: np.ndarray) -> None:
            if len(rows):
                found = queries[np.ix_(rows, self.terms[b])] @ self.postings[b]
                every = np.concatenate([best[rows], found], 1)
                at = np.concatenate(
                    [where[rows], np.broadcast_to(np.arange(self.starts[b], self.starts[b] + found.shape[1]), found.shape)], 1
                )
                top = np.argpartition(-every, k - 1, 1)[:, :k]
                best[rows], where[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(at, top, 1)

        for b in range(len(self.starts)):
            visit(b, np.flatnonzero((first == b) & (bound[:, b] > 0)))
        for b in np.argsort(-bound.sum(0)):
            visit(b, np.flatnonzero((first != b) & (bound[:, b] > best.min(1))))
        order = np.argsort(-best, 1, kind="stable")
        best, where = np.take_along_axis(best, order, 1), np.take_along_axis(where, order, 1)
        where[best <= 0] = -1
        return best, where

    def votes(self, best: np.ndarray, where: np.ndarray) -> np.ndarray:
        """Share of label 1 among the neighbours, weighted by similarity over distance; -1 without any."""
        if not len(self.labels):
            return np.full(len(best), -1.0)
        weight = np.where(where >= 0, best / (1.05 - np.minimum(best, 1)), 0)
        total = weight.sum(1)
        share = (weight * self.labels[where]).sum(1) / np.maximum(total, 1e-9)
        return np.where(total > 0, share, -1.0)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the best non-decreasing fit of ``y`` on ``x``."""
    knots, at = np.unique(x, return_inverse=True)
    size, total = np.bincount(at).astype(float), np.bincount(at, y)
    blocks: list[list[float]] = []
    for k in range(len(knots)):
        blocks.append([total[k], size[k], 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            t, s, c = blocks.pop()
            blocks[-1] = [blocks[-1][0] + t, blocks[-1][1] + s, blocks[-1][2] + c]
    return knots, np.concatenate([np.full(int(c), t / s) for t, s, c in blocks]) if blocks else np.zeros(0)


def separating_terms(examples: DataFrame, most: int, least_docs: int = 3) -> list[str]:
    """The terms of ``text`` whose share of documents differs most between the labels, by z-score."""

    def count(batch: pa.RecordBatch) -> dict:
        seen = (Counter(), Counter())
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORDS((text or "").lower()))
            seen[label > 0].update(set().union(*map(terms_of, words)))
        terms = list(seen[0].keys() | seen[1].keys())
        return {"term": terms, "clean": [seen[0][t] for t in terms], "marked": [seen[1][t] for t in terms]}

    sizes = examples.agg(F.sum(F.when(F.col("label") > 0, 1).otherwise(0)), F.count("*")).first()
    ones, total = float(sizes[0] or 0), float(sizes[1])
    if not ones or ones == total:
        return []
    both, rate = F.col("clean") + F.col("marked"), ones / total
    z = (F.col("marked") - both * rate) / F.sqrt(both * rate * (1 - rate) + 0.5)
    counted = per_batch(examples.select("text", "label"), "term string, clean bigint, marked bigint", count)
    rows = (
        counted.groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("marked").alias("marked"))
        .where(both >= least_docs)
        .select("term", F.abs(z).alias("z"))
        .where("z > 3")
        .orderBy(F.desc("z"), "term")
        .limit(most)
        .collect()
    )
    return [r["term"] for r in rows]


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document the places of its ``terms`` and how often each occurs."""
    place = {t: k for k, t in enumerate(terms)}

    def count(batch: pa.RecordBatch) -> dict:
        at, n = [], []
        for text in batch.column(1).to_pylist():
            seen: Counter[int] = Counter()
            for word, times in Counter(_WORDS((text or "").lower())).items():
                for term in terms_of(word):
                    if term in place:
                        seen[place[term]] += times
            at.append(list(seen))
            n.append(list(seen.values()))
        return {"doc_id": batch.column(0), "at": at, "n": n}

    return per_batch(docs, "doc_id bigint, at array<int>, n array<int>", count)


def document_frequencies(counts: DataFrame) -> DataFrame:
    """In how many documents each term place ``at`` occurs; summed up per batch before the shuffle."""

    def count(batch: pa.RecordBatch) -> dict:
        places, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        return {"at": places, "n": n}

    return per_batch(counts.select("at"), "at int, n bigint", count).groupBy("at").agg(F.sum("n").alias("n"))


def _vectors(at: pa.Array, n: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors from lists of places and counts."""
    out = np.zeros((len(at), len(idf)), np.float32)
    rows = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy(zero_copy_only=False))
    places = at.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    out[rows, places] = (1 + np.log(n.flatten().to_numpy(zero_copy_only=False).astype(np.float32))) * idf[places]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    folds: int = 5,
    held_out: int = 0,
    max_examples: int = 12_000,
    max_terms: int = 400,
    neighbours: int = 15,
) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``score``, ``predicted`` and the ids of the nearest examples.

    Labels of documents whose key falls in fold ``held_out`` are never read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    learnable = labelled(docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct(), labels, label, folds, held_out)
    chosen = written(bounded_sample(learnable, F.col("doc_id"), max_examples), "examples")
    terms = separating_terms(texts.join(F.broadcast(chosen), "doc_id"), max_terms)
    counts = written(term_counts(texts, terms), "term-counts")
    idf = np.ones(len(terms), np.float32)
    total = counts.count()
    for r in document_frequencies(counts).collect():
        idf[r["at"]] = np.log((1 + total) / (1 + r["n"])) + 1
    rows = counts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    lists = lambda c: pa.array([r[c] for r in rows], pa.list_(pa.int32()))
    vectors, y = _vectors(lists("at"), lists("n"), idf), np.array([r["label"] for r in rows], float)
    ids = np.array([r["doc_id"] for r in rows], np.int64)
    index = ExampleIndex(vectors, y, ids)
    knots, levels = np.array([-1.0, 1.0]), np.zeros(2)
    if len(rows):
        best, where = index.nearest(vectors, neighbours + 1)
        # Each example is judged by the others.
        own = (where >= 0) & (index.ids[where] == ids[:, None])
        knots, levels = isotonic(index.votes(np.where(own, 0, best), np.where(own, -1, where)), y)

    def score(batch: pa.RecordBatch) -> dict:
        best, where = index.nearest(_vectors(batch.column(1), batch.column(2), idf), neighbours)
        evidence = [[int(index.ids[k]) for k in row[:3] if k >= 0] for row in where]
        return {"doc_id": batch.column(0), "score": np.interp(index.votes(best, where), knots, levels), "evidence": evidence}

    return per_batch(counts, "doc_id bigint, score double, evidence array<bigint>", score).select(
        "doc_id",
        (F.coalesce(fold(F.col("doc_id"), folds), F.lit(-1)) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every whole text of ``documents`` for toxicity as ``labels`` marks it."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
