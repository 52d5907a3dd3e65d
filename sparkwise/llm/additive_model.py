"""Quality scores from an additive model with pairwise interactions.

The model is a sum of look-up tables: one per text feature, and one per pair of features that
interact. Boosting fits them: in every round each feature in turn gets a shallow tree over its bins,
fitted to what the sum still gets wrong, and the tree's leaf values are added to the feature's table.
Pairs are then chosen by how much a coarse two-way table would still explain, and boosted the same
way. Scoring bins the features and adds table entries, one NumPy gather per table.

Fitting uses at most ``max_rows`` labelled rows, a fixed sample by key hash; features are measured on
every whole text. Null and empty texts have all-zero features and still get a score. Repeated ids are
scored by row. Without both labels among the learnable rows every score is the share of label 1
(0.5 without any label).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import bounded_sample, fold, labelled, per_batch, utf8, written
from sparkwise.sources.tables import read_table

FEATURES = [
    "words", "mean_word", "longest_word", "distinct_words", "distinct_pairs", "capitals", "digits", "marks", "symbols",
    "stops", "non_ascii", "lines", "distinct_lines", "blank",
]
_CAPITALS, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_MARKS, _SYMBOLS, _STOPS, _BLANK = b"!?\"'();:-", b"#*$%&|<>=_~^@{}[]\\/+", b".,", b" \t\r\n\x0b\x0c"
_NON_ASCII = bytes(range(128, 256))


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text: sizes, shares of characters and shares of repetition."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    share = lambda chars: (size - len(text.translate(None, chars))) / n
    lines = text.split(b"\n")
    return [
        float(np.log1p(n)),
        size / n,
        float(max(map(len, words))),
        len(set(words)) / n,
        (len(set(zip(words, words[1:]))) + 1) / n,
        share(_CAPITALS),
        share(_DIGITS),
        share(_MARKS),
        share(_SYMBOLS),
        share(_STOPS),
        share(_NON_ASCII),
        len(lines) / n,
        len(set(lines)) / len(lines),
        share(_BLANK),
    ]


@dataclass
class AdditiveModel:
    """Cut points and tables of an additive model; ``predict`` gives probabilities."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], x[:, j])]
        for (i, j), table in self.pairs.items():
            a, b = (np.searchsorted(self.pair_cuts[k], x[:, k]) for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """Leaf value per bin of a small regression tree over ordered bins, grown leaf by leaf."""
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    parts = [(0, len(gradient))]
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for k, (a, b) in enumerate(parts):
            at = np.arange(a + 1, b)
            at = at[(h[at] - h[a] >= least) & (h[b] - h[at] >= least)]
            if len(at):
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                if gain.max() > best[0]:
                    best = (gain.max(), k, int(at[gain.argmax()]))
        if best[1] is None:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


def fit_additive(
    x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 120, pairs: int = 6, pair_bins: int = 8, rate: float = 0.1
) -> AdditiveModel:
    """Fit by cyclic boosting: 3-leaf trees per feature, then small two-way tables for the best pairs."""
    rate_of_one = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
    base = float(np.log(rate_of_one / (1 - rate_of_one)))
    columns = range(x.shape[1])
    edges = lambda j, n: np.unique(np.quantile(x[:, j], np.arange(1, n) / n)) if len(x) else np.zeros(0)
    cuts, coarse = [edges(j, bins) for j in columns], [edges(j, pair_bins) for j in columns]
    model = AdditiveModel(base, cuts, [np.zeros(len(c) + 1) for c in cuts], coarse)
    if len(np.unique(y)) < 2:
        return model
    codes = [np.searchsorted(cuts[j], x[:, j]) for j in columns]
    total, least = np.full(len(y), base), 1.0
    for _ in range(rounds):
        for j in columns:
            p = 1 / (1 + np.exp(-total))
            size = len(cuts[j]) + 1
            step = rate * _tree(
                np.bincount(codes[j], y - p, size), np.bincount(codes[j], p * (1 - p), size), 3, least
            )
            model.tables[j] += step
            total += step[codes[j]]
    small = [np.searchsorted(coarse[j], x[:, j]) for j in columns]
    cell = lambda i, j: small[i] * (len(coarse[j]) + 1) + small[j]
    p = 1 / (1 + np.exp(-total))
    gains = []
    for i in columns:
        for j in range(i + 1, x.shape[1]):
            g, h = np.bincount(cell(i, j), y - p), np.bincount(cell(i, j), p * (1 - p))
            gains.append((-float((g**2 / (h + 1)).sum()), i, j))
    chosen = [(i, j) for _, i, j in sorted(gains)[:pairs]]
    for i, j in chosen:
        model.pairs[i, j] = np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))
    for _ in range(rounds // 4):
        for i, j in chosen:
            p = 1 / (1 + np.exp(-total))
            at, size = cell(i, j), model.pairs[i, j].size
            step = rate * np.bincount(at, y - p, size) / (np.bincount(at, p * (1 - p), size) + 1.0)
            model.pairs[i, j] += step.reshape(model.pairs[i, j].shape)
            total += step[at]
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 3, held_out: int = 1, max_rows: int = 20_000
) -> DataFrame:
    """Per document ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Labels of documents whose key falls in fold ``held_out`` are never read.
    """
    measured = written(
        per_batch(
            docs.select("doc_id", F.col("text").cast("string").alias("text")),
            "doc_id bigint, x array<double>",
            lambda b: {
                "doc_id": b.column(0),
                "x": [text_features(t) for t in utf8(b.column(1))],
            },
        ),
        "text-features",
    )
    learnable = labelled(measured, labels, label, folds, held_out)
    rows = bounded_sample(learnable, F.col("doc_id"), max_rows, learnable.count()).collect()
    x = np.array([r["x"] for r in rows], float).reshape(len(rows), len(FEATURES))
    model = fit_additive(x, np.array([r["label"] for r in rows], float))

    def score(batch: pa.RecordBatch) -> dict:
        flat = batch.column(1).flatten().to_numpy()
        p = model.predict(flat.reshape(-1, len(FEATURES)))
        return {"doc_id": batch.column(0), "score": p}

    scored = per_batch(measured, "doc_id bigint, score double", score)
    return scored.select(
        "doc_id",
        (F.coalesce(fold(F.col("doc_id"), folds), F.lit(-1)) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every whole text of ``documents`` for quality as ``labels`` marks it."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
