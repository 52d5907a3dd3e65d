"""Benchmark passages inside documents, by a set join on each passage's rarest word.

A benchmark text is cut into windows of consecutive words. A document can hold a window only if it
holds the window's rarest word, so that word alone is joined: words are ranked by their frequency in
the whole corpus, each window enters the join under its rarest word, and documents under their
occurrences of such words, each with the words around it. The window's place of the word and its length
then say where the window would begin and whether it fits into the document, and the words are compared.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased. Null
and empty texts have no words, no hits and are clean; benchmark texts without words match nothing. Rows
that share a document id share the hits found in any of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import LOWER_ASCII, per_batch, utf8, written
from sparkwise.sources.tables import read_table

#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def benchmark_windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of ``size`` words of every item; a shorter item is one window."""

    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for item, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            words = [w.decode() for w in words_of(raw)]
            rows += [(item, words[i : i + size]) for i in range(max(len(words) - size, 0) + 1) if words]
        return {"item_id": [r[0] for r in rows], "words": [r[1] for r in rows]}

    columns = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
    return per_batch(columns, "item_id string, words array<string>", cut)


def word_frequencies(docs: DataFrame, wanted: set[bytes]) -> DataFrame:
    """How often each wanted word occurs in all documents; counted per batch before the shuffle."""

    def count(batch: pa.RecordBatch) -> dict:
        seen: Counter = Counter()
        for text in utf8(batch.column(0)):
            seen.update(filter(wanted.__contains__, words_of(text)))
        return {"word": [w.decode() for w in seen], "n": list(seen.values())}

    return per_batch(docs.select("text"), "word string, n bigint", count).groupBy("word").agg(F.sum("n").alias("n"))


def occurrences(docs: DataFrame, wanted: set[bytes], size: int) -> DataFrame:
    """Places of wanted words, each with up to ``size - 1`` words on either side."""

    def find(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": [], "word": [], "at": [], "first": [], "around": []}
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            words = words_of(text)
            for at, word in enumerate(words):
                if word in wanted:
                    first = max(at - size + 1, 0)
                    out["doc_id"].append(doc)
                    out["word"].append(word.decode())
                    out["at"].append(at)
                    out["first"].append(first)
                    out["around"].append(b" ".join(words[first : at + size]).decode())
        return out

    return per_batch(docs, "doc_id bigint, word string, at int, first int, around string", find)


def _in_blocks(words: DataFrame, block_words: int) -> Iterator[set[bytes]]:
    """The distinct words as sets of about ``block_words`` at most, so that each set is safe to ship."""
    blocks = -(-words.count() // block_words)
    for k in range(blocks):
        yield {r["word"].encode() for r in words.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == k).collect()}


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, size: int = 13, min_share: float = 0.05, block_words: int = 500_000
) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found and ``contaminated``.

    A document is contaminated if at least ``min_share`` of its words lie in windows. Benchmarks with
    more than ``block_words`` distinct words are looked up in blocks, one pass over the documents each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    windows = written(
        benchmark_windows(items, size).groupBy("words").agg(F.collect_set("item_id").alias("items")), "benchmark-windows"
    )
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    frequency = written(
        _union(spark, [word_frequencies(texts, w) for w in _in_blocks(vocabulary, block_words)], "word string, n bigint"),
        "word-frequencies",
    )
    # The rarest word of each window and the place it has there.
    ranked = (
        windows.select(F.xxhash64("words").alias("window"), "words", F.posexplode("words").alias("place", "word"))
        .join(frequency, "word")
        .groupBy("window", "words")
        .agg(F.min(F.struct("n", "word", "place")).alias("rarest"), F.count("*").alias("found"))
        .where(F.col("found") == F.size("words"))
        .select("window", "words", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))
    )
    prefixes = written(ranked, "window-prefixes")
    places = _union(
        spark,
        [occurrences(texts, w, size) for w in _in_blocks(prefixes.select("word").distinct(), block_words)],
        "doc_id bigint, word string, at int, first int, around string",
    )
    around, length, start = F.split("around", " "), F.size("words"), F.col("at") - F.col("place")
    hits = (
        places.join(prefixes, "word")
        .where((start >= F.col("first")) & (start - F.col("first") + length <= F.size(around)))
        .where(F.slice(around, start - F.col("first") + 1, length) == F.col("words"))
        .select("doc_id", "window", start.alias("start"), (start + length).alias("end"))
    )
    hits = written(hits, "benchmark-hits")
    covered = (
        hits.select("doc_id", "start", "end")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .select("doc_id", _covered("spans").alias("n_hit"))
    )
    found = (
        hits.select("doc_id", "window")
        .distinct()
        .join(windows.select(F.xxhash64("words").alias("window"), F.explode("items").alias("item")), "window")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    counts = per_batch(
        texts,
        "doc_id bigint, n_words bigint",
        lambda b: {"doc_id": b.column(0), "n_words": [len(words_of(t)) for t in utf8(b.column(1))]},
    )
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return (
        counts.join(covered, "doc_id", "left")
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((hit > 0) & (hit >= F.lit(str(min_share)).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
        )
    )


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _covered(spans: str):
    """Number of words inside sorted spans that may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], acc["end"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find every passage of ``benchmark`` in ``documents``."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
