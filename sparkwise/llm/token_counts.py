"""Token counts of whole texts, with huge texts cut into overlapping chunks that are joined exactly.

The tokenizer splits a text into words by a pattern read from left to right and encodes each word by itself.
So once two readings of one text, begun at different places, start a word at the same place, they agree
from there on. Huge texts are cut into chunks that overlap; each is encoded with offsets wherever Spark puts
it, and two neighbours are joined at the first word start they share in the overlap. A start counts only if it
can't depend on where a chunk was cut: it keeps a distance from the chunk's end, and its first character
stays one character of its own when the text is normalised. Where an overlap holds no such place, the text is cut again, with chunks and overlaps four
times as long, until at last one chunk holds it all.

Other texts are encoded between their spaces, where words always end; each task remembers the counts of the
pieces it has met.

Null and empty texts have no tokens. Strings of special tokens in a text count as the tokenizer's file says.
Every row is counted by itself, also when ids or whole rows repeat; other columns are left out.
"""

from __future__ import annotations

import os
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwise.llm.common import per_batch, written
from sparkwise.sources.tables import read_table

#: Pieces whose counts a task remembers.
MOST_REMEMBERED = 400_000

#: Characters of chunk text that one task encodes.
TASK_CHARS = 2_000_000


def _loader(path: str):
    """A function that gives the tokenizer of a file, which each task reads once."""
    loaded: list[Tokenizer] = []
    content = open(path, encoding="utf-8").read()

    def get() -> Tokenizer:
        if not loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
            tokenizer = Tokenizer.from_str(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            loaded.append(tokenizer)
        return loaded[0]

    return get


def _count_by_pieces(texts: DataFrame, tokenizer) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of texts, from the counts of what stands between spaces."""
    known: dict[str, int] = {}

    def count(batch: pa.RecordBatch) -> dict:
        split = [(t or "").replace("\n", " ").split(" ") for t in batch.column(1).to_pylist()]
        if len(known) > MOST_REMEMBERED:
            known.clear()
        new = list(set().union(*split).difference(known))
        known.update(zip(new, map(len, tokenizer().encode_batch_fast(new, add_special_tokens=False))))
        return {
            "doc_id": batch.column(0),
            "n_bytes": pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64()),
            "n_tokens": [sum(map(known.__getitem__, pieces)) for pieces in split],
        }

    return per_batch(texts, "doc_id bigint, n_bytes bigint, n_tokens bigint", count)


def stands_alone(character: str) -> bool:
    """Whether normalisation keeps ``character`` one character and never merges it with the one before.

    Only marks, the inner letters of Hangul syllables and a few letters of the higher planes are merged. One
    that becomes two, such as a dotted capital I, could start a word with its second half.
    """
    merges = unicodedata.category(character)[0] == "M" or "\u1160" <= character <= "\u11ff" or character > "\uffff"
    return not merges and len(unicodedata.normalize("NFC", character).lower()) == 1


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[list[tuple[int, int]], int]:
    """Where words start in ``text``, each with the number of tokens before it, and the number of tokens."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    words, offsets = encoded.word_ids, encoded.offsets
    return [(offsets[k][0], k) for k in range(len(words)) if not k or words[k] != words[k - 1]], len(words)


def _chunks(texts: DataFrame, size: int, overlap: int, tasks: int) -> DataFrame:
    """Chunks of ``size`` characters that run on for ``overlap`` more, dealt evenly to tasks."""

    def cut(batch: pa.RecordBatch) -> dict:
        rows = [
            (row, start // size, start + size + overlap >= len(text), text[start : start + size + overlap])
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for start in range(0, len(text), size)
        ]
        return dict(zip(("row", "chunk", "complete", "text"), map(list, zip(*rows))))

    schema = "row string, chunk bigint, complete boolean, text string"
    return per_batch(texts.select("row", "text"), schema, cut).repartition(tasks, "row", "chunk")


def _encoded_chunks(chunks: DataFrame, size: int, overlap: int, tokenizer) -> DataFrame:
    """Tokens of each chunk (``seam`` null), and for every word start in an overlap the tokens to take off.

    The seam ``k`` lies between chunks ``k - 1`` and ``k``. If they are joined at ``place``, the tokens that the
    first has from there on, and those that the second has before, are too many.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        rows: list[tuple] = []
        # What is cut off at a chunk's end can change a word before it only within this distance.
        margin = max([4, *(len(t.content) for t in tokenizer().get_added_tokens_decoder().values())])
        for row, chunk, complete, text in zip(*(c.to_pylist() for c in batch.columns)):
            starts, total = word_starts(tokenizer(), text)
            rows.append((row, None, None, total))
            for at, before in starts:
                if not stands_alone(text[at]):
                    continue
                if chunk and at < overlap:
                    rows.append((row, chunk, at, before))
                if size <= at < len(text) - (0 if complete else margin):
                    rows.append((row, chunk + 1, at - size, total - before))
        return dict(zip(("row", "seam", "place", "tokens"), map(list, zip(*rows))))

    return per_batch(chunks, "row string, seam bigint, place int, tokens bigint", encode)


def _count_by_chunks(texts: DataFrame, tokenizer, size: int, overlap: int) -> DataFrame:
    """``row`` and ``n_tokens`` of huge texts (columns ``row``, ``text`` and ``n_chars``)."""
    done = None
    while n_chars := texts.agg(F.sum("n_chars")).first()[0]:
        chunks = _chunks(texts, size, overlap, -(-n_chars // TASK_CHARS))
        encoded = written(_encoded_chunks(chunks, size, overlap, tokenizer), "chunk-tokens")
        seams = (
            encoded.where("seam is not null")
            .groupBy("row", "seam", "place")
            .agg(F.count("*").alias("sides"), F.sum("tokens").alias("tokens"))
            .where("sides = 2")
            .groupBy("row", "seam")
            .agg(F.min_by("tokens", "place").alias("tokens"))
        )
        total = encoded.where("seam is null").select("row", "tokens", F.lit(1).alias("chunks"), F.lit(0).alias("joined"))
        off = seams.select("row", (-F.col("tokens")).alias("tokens"), F.lit(0).alias("chunks"), F.lit(1).alias("joined"))
        sums = total.unionByName(off).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("tokens", "chunks", "joined")])
        sums = written(sums, "text-tokens")
        whole = sums.where("joined = chunks - 1").select("row", F.col("tokens").alias("n_tokens"))
        done = whole if done is None else done.unionByName(whole)
        texts = texts.join(sums.where("joined < chunks - 1"), "row", "left_semi")
        size, overlap = 4 * size, 4 * overlap
    return done


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk_chars: int = 50_000, overlap_chars: int = 500) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, as the tokenizer gives them for whole texts.

    Texts of more than ``chunk_chars`` characters are encoded in overlapping chunks.
    """
    tokenizer = _loader(tokenizer_file)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_huge = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    counted = _count_by_pieces(rows.where(~is_huge), tokenizer)
    # Written once, so that each huge text keeps its row key.
    huge = written(rows.where(is_huge).select(F.expr("uuid()").alias("row"), "*", F.length("text").alias("n_chars")), "huge-texts")
    tokens = _count_by_chunks(huge, tokenizer, chunk_chars, overlap_chars)
    if tokens is None:
        return counted
    sizes = huge.select("row", "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return counted.unionByName(sizes.join(tokens, "row").drop("row"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of ``documents``, and which texts exceed a context of ``limit`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
