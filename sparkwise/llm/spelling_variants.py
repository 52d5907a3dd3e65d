"""Groups of spelling variants: words one edit apart, found by k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all, so words
near each other are near as points. The points of each length are dealt to cells by splitting on single
letter counts, the first levels of a k-d tree; each cell builds the rest of its tree, and searches skip
every box that lies more than two away. What is left is compared letter by letter. Words of one length
are searched for replacements, and the words one letter longer for insertions.

Counts are packed into 64 bits: one bit for "at least one", one for "at least two" of each letter a to z,
and twelve bits that the other letters share. Distances between points are then numbers of different bits,
never more than the true ones.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null and empty texts
have no words, an empty table gives an empty result, and repeated rows count each time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import per_batch, written
from sparkwise.sources.tables import read_table

#: In Latin-1: lower-cases A-Z and turns everything that is no letter into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))

#: Words that a cell should hold at most, without visitors.
CELL_WORDS = 20_000

#: Points below which a tree compares instead of splitting.
LEAF_POINTS = 48


def word_counts(docs: DataFrame, min_letters: int, slip_every: int = 0) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in all texts.

    With ``slip_every``, a word loses one letter in the documents that a hash of document and word picks,
    one in ``slip_every``: typing errors with a known original, to measure the grouping by.
    """

    def count(batch: pa.RecordBatch) -> dict:
        seen: Counter = Counter()
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            runs = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
            own = Counter([r for r in runs if len(r) >= min_letters])
            if slip_every:
                start = crc32(f"{'' if doc is None else doc}:".encode())
                for run in list(own):
                    key = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if key % slip_every == 0:
                        at = key % len(run)
                        seen[run[:at] + run[at + 1 :]] += own.pop(run)
            seen.update(own)
        kept = [w for w in seen if len(w) >= min_letters]
        return {"word": [w.decode("latin-1") for w in kept], "n": [seen[w] for w in kept]}

    columns = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return per_batch(columns, "word string, n bigint", count).groupBy("word").agg(F.sum("n").alias("n"))


def letter_bits(words: list[str]) -> np.ndarray:
    """The letter counts of each word, packed into one 64-bit number."""
    raw = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    letter = np.where(raw < 128, raw - 97, 26 + raw % 12)
    pairs, counts = np.unique(owner * 38 + letter, return_counts=True)
    owner, letter = pairs // 38, pairs % 38
    bits = np.zeros(len(words), np.uint64)
    np.bitwise_or.at(bits, owner, np.left_shift(np.uint64(1), letter.astype(np.uint64)))
    twice = (counts > 1) & (letter < 26)
    np.bitwise_or.at(bits, owner[twice], np.left_shift(np.uint64(1), (38 + letter[twice]).astype(np.uint64)))
    return bits


def _with_bits(words: DataFrame) -> DataFrame:
    """Adds ``length`` and ``bits`` to ``word`` and ``n``."""

    def pack(batch: pa.RecordBatch) -> dict:
        texts = batch.column(0).to_pylist()
        return {"word": batch.column(0), "n": batch.column(1), "length": [len(w) for w in texts], "bits": letter_bits(texts).view(np.int64)}

    return per_batch(words.select("word", "n"), "word string, n bigint, length int, bits bigint", pack)


def _splits(words: DataFrame, cell_words: int) -> dict[int, int]:
    """For each length with more than ``cell_words`` words, the bits that split its words into cells.

    The most even bits come first, and as many are taken as bring the largest cell down to the wanted size.
    Only two numbers per bit of such a length reach the driver.
    """
    share = [F.avg(F.shiftright("bits", b).bitwiseAND(F.lit(1))).alias(f"b{b}") for b in range(64)]
    splits = {}
    for row in words.groupBy("length").agg(F.count("*").alias("n"), *share).where(F.col("n") > cell_words).collect():
        left, mask = float(row["n"]), 0
        for larger, bit in sorted((max(row[f"b{b}"], 1 - row[f"b{b}"]), b) for b in range(64)):
            if left <= cell_words or larger > 0.95:
                break
            left, mask = left * larger, mask | 1 << bit
        splits[row["length"]] = mask - (mask >> 63 << 64)  # as a signed number, like the column
    return splits


def _dealt(words: DataFrame, splits: dict[int, int]) -> DataFrame:
    """Every word in the cells where it can meet its near words: columns ``tree``, ``cell`` and ``own``.

    Two near words share all their letters but one each. So each word goes to its own cell and to those
    that it would be in with one split letter fewer, and both meet in the cell of what they share.
    """
    mask = F.lit(0).cast("bigint")
    for length, bits in splits.items():
        mask = F.when(F.col("tree") == length, F.lit(bits).cast("bigint")).otherwise(mask)
    set_bits = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.call_function("shiftleft", F.lit(1).cast("bigint"), b)),
        lambda bit: F.col("own").bitwiseAND(bit) != 0,
    )
    cells = F.concat(F.array("own"), F.transform(set_bits, lambda bit: F.col("own").bitwiseXOR(bit)))
    return (
        words.withColumn("tree", F.explode(F.array("length", F.col("length") - 1)))
        .withColumn("own", F.col("bits").bitwiseAND(mask))
        .withColumn("cell", F.explode(F.when(F.col("own") == 0, F.array("own")).otherwise(cells)))
    )


def _boxes(points: np.ndarray, bits: np.ndarray, seekers: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The leaves of a k-d tree over ``points``, each with the seekers whose range touches its box."""
    stack = [(points, seekers)]
    while stack:
        points, seekers = stack.pop()
        inside = bits[points]
        least, most = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
        sought = bits[seekers]
        away = np.bitwise_count(least & ~sought) + np.bitwise_count(sought & ~most)
        seekers = seekers[away <= reach[seekers]]
        if not len(seekers):
            continue
        if len(points) > LEAF_POINTS and least != most:
            ones = np.unpackbits(inside.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            bit = np.argmin(np.abs(2 * ones - len(points)))
            high = (inside >> np.uint64(bit)) & np.uint64(1) == 1
            stack += [(points[high], seekers), (points[~high], seekers)]
        else:
            yield points, seekers


def _one_edit(letters: np.ndarray, longer: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a`` (of the tree's length, or one more where ``longer``) is one edit from word ``b``."""
    size = letters.shape[1] - 1
    one, two = letters[a], letters[b][:, :size]
    front = one[:, :size] == two
    found = front.sum(axis=1) == size - 1
    # A longer word equals the other up to some place, and from there on it is one letter ahead.
    k = np.flatnonzero(longer[a])
    start = np.logical_and.accumulate(front[k], axis=1).sum(axis=1)
    rest = np.logical_and.accumulate((one[k, 1:] == two[k])[:, ::-1], axis=1).sum(axis=1)
    found[k] = start + rest >= size
    return found


def near_in_cell(size: int, cell: int, words: list[str], n: np.ndarray, bits: np.ndarray, own: np.ndarray) -> dict:
    """Near words that meet in one cell: for each word with any, their number and the most frequent one.

    Words have ``size`` letters or one more. A pair counts in the cell of the letters both share and nowhere
    else, though it can meet in others.
    """
    # The first near word in this order is the most frequent.
    order = sorted(range(len(words)), key=lambda k: (-n[k], words[k]))
    words, n, bits, own = [words[k] for k in order], n[order], bits[order].view(np.uint64), own[order]
    longer = np.array([len(w) > size for w in words])
    letters = np.frombuffer("".join(w.ljust(size + 1, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, size + 1)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def note(word: np.ndarray, other: np.ndarray) -> None:
        np.add.at(near, word, 1)
        np.minimum.at(best, word, other)

    points = np.flatnonzero(~longer)
    for leaf, seekers in _boxes(points, bits, np.arange(len(words)), np.where(longer, 1, 2)) if len(points) else ():
        for part in np.array_split(seekers, -(-len(seekers) * len(leaf) // 2_000_000)):
            apart = np.bitwise_count(bits[part][:, None] ^ bits[leaf])
            i, j = np.nonzero(apart <= np.where(longer[part], 1, 2)[:, None])
            a, b = part[i], leaf[j]
            keep = (own[a] & own[b]) == cell
            a, b = a[keep], b[keep]
            keep = _one_edit(letters, longer, a, b)
            a, b = a[keep], b[keep]
            note(a, b)
            note(b[longer[a]], a[longer[a]])
    with_near = np.flatnonzero(near)
    return {
        "word": [words[k] for k in with_near],
        "n_near": near[with_near],
        "near": [words[k] for k in best[with_near]],
        "near_n": n[best[with_near]],
    }


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """For each ``word`` (with its count ``n``) that has near words: ``n_near``, and the most frequent one.

    Of equally frequent near words, the first in code-point order is taken.
    """
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        column = lambda name: rows.column(name).to_numpy()
        found = near_in_cell(key[0].as_py(), key[1].as_py(), rows.column("word").to_pylist(), column("n"), column("bits"), column("own"))
        return pa.table(found, schema=schema)

    dealt = _dealt(words, _splits(words, cell_words))
    return (
        dealt.groupBy("tree", "cell")
        .applyInArrow(search, "word string, n_near bigint, near string, near_n bigint")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))
    )


def group_variants(words: DataFrame, min_ratio: int = 5, cell_words: int = CELL_WORDS) -> DataFrame:
    """Each word with the word it is probably a variant of (``form``) and the end of that chain (``root``).

    A word's form is its most frequent near word, if that is at least ``min_ratio`` times as frequent;
    without one the word is its own root.
    """
    words = written(_with_bits(words), "words")
    near = near_words(words, cell_words)
    is_form = F.col("near_n") >= min_ratio * F.col("n")
    forms = written(
        words.select("word", "n")
        .join(near, "word", "left")
        .select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Counts grow by min_ratio with each step along a chain, and every round doubles the steps taken.
    rarest, commonest = forms.agg(F.min("n"), F.max("n")).first()
    steps = math.log(commonest / rarest, min_ratio) if commonest else 0
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Group the words of ``documents``, in which one word in 199 has lost a letter, with their usual spelling."""
    words = word_counts(read_table(spark, folder, "documents"), min_letters=6, slip_every=199)
    return group_variants(words.where("n >= 5"))
