"""Encoding texts as vocabulary pieces and decoding them without loss.

The best segmentation under a unigram model is found by a Viterbi pass that keeps only a window of
states, as long as the longest piece. Whenever the back pointers of all states that can still grow
meet in one boundary, the pieces before it are final and leave the window, so memory depends on the
longest piece and not on the text. In vocabularies whose pieces hold a space mark only in front, every
space is such a boundary; the text is then cut there, and the segments of frequent words are reused.

Spaces are written as the vocabulary's space mark with one more in front of the text. Characters
without a piece, and space marks that stand in the text itself, become byte pieces. Decoding therefore
returns every text exactly. Null gives null; an empty text gives no ids.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import per_batch
from sparkwise.sources.tables import read_table

MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by text with (id, log probability), and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file.

    Unigram models store log probabilities. Models of merged pairs store ranks instead; their pieces
    get the probabilities of a rank-frequency law, log p = -log(rank + 2), up to a constant per piece.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if scores and min(scores.values()) < -1000:
        total = log(sum(1 / (rank + 2) for rank in range(len(plain))))
        scores = {i: -log(2 - score) - total for i, score in scores.items()}
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary needs 256 byte pieces to encode every text")
    return Vocabulary({model.id_to_piece(i): (i, scores[i]) for i in plain}, byte_ids)


class Encoder:
    """Best segmentation of texts.

    ``encode`` handles one text. ``encode_batch`` handles many: it segments each distinct word once, by
    the same search, and remembers up to ``max_cached`` words between batches. The ids of a word therefore
    never depend on the texts around it.
    """

    def __init__(self, vocabulary: Vocabulary, max_cached: int = 100_000):
        self.pieces, self.byte_ids, self.longest = vocabulary.pieces, vocabulary.byte_ids, vocabulary.longest
        self.floor = min((s for _, s in self.pieces.values()), default=0.0) - 10.0
        self.splits = not any(MARK in p.lstrip(MARK) for p in self.pieces)
        # The pieces as a tree. By character: what can follow, and of the piece that ends there its length and
        # ids with its log probability, or no chance if none does.
        self.tree: dict[str, tuple] = {}
        for piece, (i, chance) in self.pieces.items():
            node = self.tree
            for c in piece[:-1]:
                node = node.setdefault(c, ({}, None, -inf))[0]
            node[piece[-1]] = node.get(piece[-1], ({},))[0], (len(piece), (i,)), chance
        self.parts = re.compile(f"{MARK}+[^{MARK}]*").findall
        self.max_cached = max_cached
        self._forget()
        texts = {i: p.replace(MARK, " ").encode() for p, (i, _) in self.pieces.items()}
        texts.update({i: bytes([b]) for b, i in enumerate(self.byte_ids)})
        sizes = np.zeros(max(texts) + 1, np.int64)
        sizes[list(texts)] = [len(t) for t in texts.values()]
        self.piece_size = sizes
        self.piece_at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.piece_bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begin, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _stream(self, text: str) -> list[int]:
        """Ids of ``text``; those that no later character can change leave the window on the way.

        ``score[k]`` and ``back[k]`` belong to boundary ``first + k``: the best log probability up to it,
        and the length and ids of the piece that ends there.
        """
        tree, longest, n = self.tree, self.longest, len(text)
        out: list[int] = []
        first, score, back = 0, [0.0] + [-inf] * longest, [None] * (longest + 1)
        for at in range(n):
            k = at - first
            if k >= 2 * longest:
                done = self._meet(back, k, longest)
                if done:
                    out += self._path(back, done)
                    first, k = first + done, k - done
                    score, back = score[done:], back[done:]
            base, to, node = score[k], k, tree
            for c in text[at : at + longest]:
                if c not in node:
                    break
                node, piece, chance = node[c]
                to += 1
                if base + chance > score[to]:
                    score[to], back[to] = base + chance, piece
            if back[k + 1] is None:
                # No piece ends after this character: spell it in bytes.
                raw = text[at].encode()
                score[k + 1] = base + self.floor * len(raw)
                back[k + 1] = 1, tuple(self.byte_ids[b] for b in raw)
            score.append(-inf)
            back.append(None)
        return out + self._path(back, n - first)

    @staticmethod
    def _meet(back: list, k: int, longest: int) -> int:
        """The boundary in which the paths of all boundaries that can still grow come together.

        Pieces under way end behind ``k``; each starts at one of the ``longest`` boundaries up to ``k``.
        """
        alive = set(range(k - longest + 1, k + 1))
        while len(alive) > 1:
            last = max(alive)
            alive.discard(last)
            alive.add(last - back[last][0])
        return alive.pop()

    @staticmethod
    def _path(back: list, k: int) -> list[int]:
        parts = []
        while k > 0:
            size, ids = back[k]
            parts.append(ids)
            k -= size
        return [i for ids in reversed(parts) for i in ids]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if MARK in text:
            # A mark of the text's own is spelled in bytes; the parts around it are encoded as usual.
            own = [self.byte_ids[b] for b in MARK.encode()]
            first, *rest = text.split(MARK)
            out = self._segments(MARK + first.replace(" ", MARK))
            for part in rest:
                out += own + self._segments(part.replace(" ", MARK))
            return out
        return self._segments(MARK + text.replace(" ", MARK))

    def _segments(self, text: str) -> list[int]:
        parts = re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", text) if self.splits else [text]
        return [i for part in parts for i in self._stream(part)]

    def encode_batch(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text (0 for null)."""
        if len(self.known) > self.max_cached:
            self._forget()
        known, new, words, owners, odd = self.known, [], [], [], {}
        for k, text in enumerate(texts):
            if not text:
                owners.append(0)
                continue
            if MARK in text or not self.splits:
                odd[k] = self.encode(text)
                owners.append(0)
                continue
            # Words without their first mark: the same key whichever way the text was cut.
            if "  " in text or text[-1] == " ":
                found = [p[1:] for p in self.parts(MARK + text.replace(" ", MARK))]
            else:
                found = text.split(" ") if text[0] != " " else [MARK + text[1:].split(" ", 1)[0], *text[1:].split(" ")[1:]]
            for word in found:
                at = known.get(word)
                if at is None:
                    at = known[word] = len(known)
                    new.append(word)
                words.append(at)
            owners.append(len(found))
        if new:
            ids, begin, size = self._best([MARK + w for w in new])
            self.begin = np.concatenate([self.begin, begin + len(self.ids)])
            self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        at = np.array(words, np.int64)
        flat = _gather(self.ids, self.begin[at], self.size[at])
        ends = np.concatenate([[0], np.cumsum(self.size[at])])
        cut = ends[np.concatenate([[0], np.cumsum(owners)]).astype(np.int64)]
        counts = np.diff(cut)
        if odd:
            rows = [flat[cut[k] : cut[k + 1]] if k not in odd else np.array(odd[k], np.int32) for k in range(len(texts))]
            counts = np.array([len(r) for r in rows])
            flat = np.concatenate(rows)
        return flat.astype(np.int32), counts

    def _best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of ``words``, with each word's first place and number of ids among them."""
        flat: list[int] = []
        size = np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            ids = self._stream(word)
            size[k] = len(ids)
            flat += ids
        return np.array(flat, np.int32), np.cumsum(size) - size, size

    def decode_batch(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts one after the other, and the number of bytes of each."""
        sizes = self.piece_size[ids]
        flat = _gather(self.piece_bytes, self.piece_at[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        # The space in front of each text is not part of it.
        keep = np.ones(len(flat), bool)
        keep[ends[:-1][counts > 0]] = False
        return flat[keep], np.diff(ends) - (counts > 0)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: bytes are joined before they are read as UTF-8."""
        return self.decode_batch(np.array(ids, np.int64), np.array([len(ids)]))[0].tobytes().decode("utf-8", "replace")


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices ``values[begin : begin + size]``, one after the other."""
    total = int(size.sum())
    offset = begin - (np.cumsum(size) - size)
    return values[np.repeat(offset, size) + np.arange(total)]


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))


def _texts(flat: np.ndarray, counts: np.ndarray, missing: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes and sizes; ``missing`` rows are null."""
    valid = pa.py_buffer(np.packbits(~missing, bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.string(), len(counts), [valid, _offsets(counts).buffers()[1], pa.py_buffer(flat.tobytes())])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, the piece ids of every whole text, their number, and whether decoding restores the text."""

    def encode(batch: pa.RecordBatch, encoder: Encoder) -> dict:
        texts = batch.column(1)
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        ids, counts = encoder.encode_batch(texts.to_pylist())
        back = _texts(*encoder.decode_batch(ids, counts), missing)
        return {
            "doc_id": batch.column(0),
            "ids": pa.ListArray.from_arrays(_offsets(counts), pa.array(ids), mask=pa.array(missing)),
            "n_ids": pa.array(counts.astype(np.int32), mask=missing),
            "exact": pc.equal(back, texts),
        }

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return _with_encoder(rows, "doc_id bigint, ids array<int>, n_ids int, exact boolean", vocabulary, encode)


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and the text of its piece ids."""

    def decode(batch: pa.RecordBatch, encoder: Encoder) -> dict:
        lists = batch.column(1)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        flat, sizes = encoder.decode_batch(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
        return {"doc_id": batch.column(0), "text": _texts(flat, sizes, lists.is_null().to_numpy(zero_copy_only=False))}

    columns = rows.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(ids).cast("array<int>").alias("ids"))
    return _with_encoder(columns, "doc_id bigint, text string", vocabulary, decode)


def _with_encoder(df: DataFrame, schema: str, vocabulary: Vocabulary, work) -> DataFrame:
    """Apply ``work(batch, encoder)`` to the batches of ``df``; each task builds its encoder once."""
    encoders: list[Encoder] = []

    def run(batch: pa.RecordBatch) -> dict:
        if not encoders:
            encoders.append(Encoder(vocabulary))
        with np.errstate(over="ignore"):
            return work(batch, encoders[0])

    return per_batch(df, schema, run)


def default_model() -> str:
    """Path of the piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every text of ``documents`` and check that it decodes to itself."""
    return encode_texts(read_table(spark, folder, "documents"), load_vocabulary(model or default_model()))
