"""Alignment of two tokenizers: which of their tokens cover the same bytes, and which ids belong together.

Both tokenizers cut the same bytes, so each gives a rising list of end places. The shorter list is looked up
in the longer one by galloping: from the place of its left neighbour an entry leaps ahead in doubling steps
until it has passed its value, and a binary search settles the rest. Ends found in both lists cut the tokens
into groups, and the distances between the places found are the groups' sizes.

The first tokenizer (a ``tokenizers`` file with byte-level pieces) reads the text after a space, the second (a
``sentencepiece`` file) adds that space itself. Null and empty texts, and texts that the second does not keep
byte for byte, have no groups. Each row is aligned by itself, also when ids or whole rows repeat; other
columns are left out.
"""

from __future__ import annotations

import os
import re
from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwise.llm.common import per_batch, written
from sparkwise.sources.tables import read_table

#: Pieces of text whose ids a task remembers.
MOST_REMEMBERED = 300_000

#: The place before a single space between other characters. Both tokenizers always cut there.
BETWEEN_WORDS = re.compile("(?<=[^ ▁])(?= \\S)")


def gallop(long: np.ndarray, value: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each value, how many entries of ``long`` are smaller, given that the first ``low`` are.

    The last entry of ``long`` has to be larger than every value.
    """
    low, high, step = low.copy(), low.copy(), 1
    going = np.arange(len(value))
    while len(going := going[long[high[going]] < value[going]]):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(long) - 1)
        step *= 2
    while len(going := np.flatnonzero(low < high)):
        middle = (low[going] + high[going]) // 2
        smaller = long[middle] < value[going]
        low[going[smaller]] = middle[smaller] + 1
        high[going[~smaller]] = middle[~smaller]
    return low


def common_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries that two rising lists of positive numbers share stand in either list.

    Entries of one stride gallop together, each from its neighbour of the stride twice as long, so they
    leap no further than if they came one after the other.
    """
    if len(a) > len(b):
        return common_places(b, a)[::-1]
    short, long = np.concatenate([[0], a]), np.concatenate([b, [np.iinfo(np.int64).max]])
    places = np.zeros(len(short), np.int64)
    stride = 1 << len(a).bit_length()
    while stride := stride // 2:
        at = np.arange(stride, len(short), 2 * stride)
        places[at] = gallop(long, short[at], places[at - stride])
    shared = np.flatnonzero(long[places[1:]] == a)
    return shared, places[1:][shared]


class TokenizerPair:
    """Two tokenizers that encode texts piece by piece, so that repeated pieces are encoded once."""

    def __init__(self, a: bytes, b: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_buffer(a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        # A byte-level piece has one character per byte.
        sizes = {i: len(piece) for piece, i in self.a.get_vocab().items()}
        self.a_size = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.b_size = np.array([len(p) for p in self.b_bytes])
        largest = max(len(self.a_size), len(self.b_size))
        self.spelled = np.array([[b"%d%s" % (i, mark) for i in range(largest)] for mark in (b",", b"|", b";")], object)
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known_a) > MOST_REMEMBERED:
            for memory in (self.known_a, self.known_b, self.changed):
                memory.clear()
        new = list(pieces.difference(self.known_a))
        a = self.a.encode_batch_fast(new, add_special_tokens=False)
        b = self.b.encode([piece[1:] for piece in new], num_threads=1)
        for piece, one, two in zip(new, a, b):
            self.known_a[piece] = array("i", one.ids).tobytes()
            self.known_b[piece] = array("i", two).tobytes()
            if b"".join([self.b_bytes[i] for i in two]) != piece.encode():
                self.changed.add(piece)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """The ids of all texts by either tokenizer, and where each text ends in the two lists."""
        split = [BETWEEN_WORDS.split(" " + text) if text else [] for text in texts]
        self._learn(set().union(*split))
        a, b = [], []
        for text, pieces in zip(texts, split):
            one, two = b"".join(map(self.known_a.__getitem__, pieces)), b"".join(map(self.known_b.__getitem__, pieces))
            if self.changed and not self.changed.isdisjoint(pieces):
                if b"".join([self.b_bytes[i] for i in np.frombuffer(two, np.int32)]) != (" " + text).encode():
                    one = two = b""
            a.append(one)
            b.append(two)
        ids = [np.frombuffer(b"".join(side), np.int32) for side in (a, b)]
        return *ids, *(np.cumsum([len(text) // 4 for text in side]) for side in (a, b))

    def align(self, texts: list[str | None]) -> tuple:
        """Ids, group sizes and text ends of either side, and the number of groups up to each text's end.

        All texts are aligned at once: each of them ends at a common place.
        """
        a, b, a_ends, b_ends = self.encode(texts)
        in_a, in_b = common_places(np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b]))
        sizes = [np.diff(places, prepend=-1) for places in (in_a, in_b)]
        return (a, sizes[0], a_ends), (b, sizes[1], b_ends), np.searchsorted(in_a, a_ends)


def _with_tokenizers(docs: DataFrame, schema: str, tokenizer_file: str, piece_file: str, work) -> DataFrame:
    """Apply ``work(pair, texts)`` to the documents; each task loads its tokenizers once."""
    contents = [open(path, "rb").read() for path in (tokenizer_file, piece_file)]
    loaded: list[TokenizerPair] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not loaded:
            loaded.append(TokenizerPair(*contents))
        return {"doc_id": batch.column(0)} | work(loaded[0], batch.column(1).to_pylist())

    return per_batch(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), schema, run)


def _lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, kind))


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """``doc_id``, the ids ``a`` and ``b`` of every text, and how many of either each group takes in turn.

    The tokens of a group cover the same bytes and end together only at its end, so none can be cut further.
    """

    def align(pair: TokenizerPair, texts: list[str | None]) -> dict:
        *sides, groups = pair.align(texts)
        return {
            column: _lists(ends, values, pa.int32())
            for name, (ids, sizes, text_ends) in zip("ab", sides)
            for column, ends, values in ((name, text_ends, ids), (f"{name}_sizes", groups, sizes))
        }

    schema = "doc_id bigint, a array<int>, a_sizes array<int>, b array<int>, b_sizes array<int>"
    return _with_tokenizers(docs, schema, tokenizer_file, piece_file, align)


def summarise_alignment(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """Per text: numbers of tokens, groups and links, a digest of the groups, and how usual its links are.

    A link is a pair of tokens that end together. ``n_best`` counts those whose ids are linked at least as
    often as any others with the same ``b``; ``count_sum`` adds up how often each link's ids are linked.
    """

    def summarise(pair: TokenizerPair, texts: list[str | None]) -> dict:
        (a, a_sizes, a_ends), (b, b_sizes, b_ends), groups = pair.align(texts)
        # In decimal, each group's tokens a and then its tokens b, with the mark that follows each.
        a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
        a_mark, b_mark = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
        a_mark[a_last], b_mark[b_last] = 1, 2
        spelled = np.empty(len(a) + len(b), object)
        spelled[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = pair.spelled[a_mark, a]
        spelled[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = pair.spelled[b_mark, b]
        cuts = np.concatenate([[0], a_ends + b_ends])
        digested = [b"".join(spelled[i:j].tolist())[:-1] for i, j in zip(cuts, cuts[1:])]
        links = a[a_last].astype(np.int64) << 32 | b[b_last]
        own = [np.unique(part, return_counts=True) for part in np.split(links, groups[:-1])]
        ends = np.cumsum([len(ids) for ids, _ in own])
        return {
            "n_a": np.diff(a_ends, prepend=0),
            "n_b": np.diff(b_ends, prepend=0),
            "n_groups": np.diff(groups, prepend=0),
            "groups_sha256": [sha256(text).hexdigest() if text else "" for text in digested],
            "links": _lists(ends, np.concatenate([ids for ids, _ in own]), pa.int64()),
            "times": _lists(ends, np.concatenate([n for _, n in own]), pa.int32()),
        }

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>, times array<int>"
    texts = written(_with_tokenizers(docs, schema, tokenizer_file, piece_file, summarise), "token-links")

    # The shorter token of a link is the other's ending, so however many texts there are, there are never more
    # different links than the two vocabularies have bytes. Their counts can go to every task.
    link = F.explode(F.arrays_zip("links", "times")).alias("link")
    counts = texts.select(link).groupBy("link.links").agg(F.sum("link.times").alias("n")).orderBy("links").toArrow()
    known, n = (counts.column(c).to_numpy() for c in ("links", "n"))
    most = np.zeros((known & 0xFFFFFFFF).max(initial=0) + 1, np.int64)
    np.maximum.at(most, known & 0xFFFFFFFF, n)

    def weigh(batch: pa.RecordBatch) -> dict:
        links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
        ends = np.cumsum(np.concatenate([[0], batch.column("links").value_lengths().to_numpy()]))
        count = n[np.searchsorted(known, links)]
        best, total = (np.concatenate([[0], np.cumsum(x * times)]) for x in (count == most[links & 0xFFFFFFFF], count))
        kept = {c: batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
        return kept | {"n_links": kept["n_groups"], "n_best": np.diff(best[ends]), "count_sum": np.diff(total[ends])}

    numbers = ", ".join(f"{c} bigint" for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return per_batch(texts, f"{numbers}, groups_sha256 string", weigh)


def aligned_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over ``documents`` and summarise each text's groups."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(files, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return summarise_alignment(read_table(spark, folder, "documents"), *paths)
