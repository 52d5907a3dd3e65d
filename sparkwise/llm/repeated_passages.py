"""Removal of passages of 100 bytes or more that also stand earlier in the corpus.

A suffix array over a whole corpus cannot be held by one machine, so only suffixes that can matter
are sorted, in groups that meet in one task:

1. Of the grams inside any 100-byte string, the one with the smallest hash is its anchor. Equal strings
   have equal anchors at equal places, so it is enough to compare around equal anchors, one in about
   35 places of the text.
2. Occurrences of an anchor whose whole surroundings are equal are resolved by a hash: all but the
   first are repeats.
3. Of the others, the texts to the right and, reversed, to the left of the anchor are sorted. Deep-shallow
   sorting orders them: multikey quicksort on eight bytes at a time down to a shallow depth, then a
   blind trie for each group that is still equal. The longest common prefixes of neighbours tell which
   strings around two anchors are equal, and the first of equal strings stays.

Each removed byte lies in a string that starts earlier, in a document with a smaller id or earlier in
the same one; strings are judged on the input. Null and empty texts have no bytes, and texts under 100
bytes lose none. Equal rows with one id are one document and do not repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import per_batch, utf8, written
from sparkwise.sources.tables import read_table

SIZE, GRAM = 100, 32
REACH = SIZE - GRAM  # an anchor begins 0 to REACH bytes behind the start of its strings
HALF = REACH // 2
_ODD = np.random.default_rng(5).integers(1, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 28) - 1)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self):
        self.base, self.up, self.down = int(_ODD[7]), np.ones(1, np.uint64), np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            grow = lambda b: np.concatenate([self.up[:1], np.multiply.accumulate(np.full(2 * n, b, np.uint64))])
            self.up, self.down = grow(self.base), grow(pow(self.base, -1, 1 << 64))


def anchors(text: bytes, powers: Powers) -> tuple[np.ndarray, ...]:
    """Place of each anchor, the first and last start of its strings, its hash and that of its surroundings."""
    n = len(text)
    eights = np.ndarray((n - 7,), "<u8", text, strides=(1,)).copy()
    m = n - GRAM + 1
    h = eights[:m] * _ODD[0]
    for k in range(1, GRAM // 8):
        h = (h ^ (h >> np.uint64(32))) * _ODD[k] + eights[8 * k : 8 * k + m]
    h = (h ^ (h >> np.uint64(29))) * _ODD[4]
    # The place in the low bits settles ties: the first of equal grams is the anchor.
    low = (h & ~_PLACE) | (np.arange(m, dtype=np.uint64) & _PLACE)
    width = 1
    while 2 * width <= REACH + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: n - SIZE + 1], low[REACH + 1 - width : REACH + 1 - width + n - SIZE + 1])
    at = (low & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    at = at[first]
    powers.reach(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.frombuffer(text, np.uint8) * powers.up[:n], dtype=np.uint64)])
    around = (sums[last + SIZE] - sums[first]) * powers.down[first]
    shape = ((at - first) * SIZE + last - first).astype(np.uint64)
    return at, first, last, h[at], (around ^ (around >> np.uint64(31))) * _ODD[5] + shape


def _anchor_rows(texts: DataFrame) -> DataFrame:
    powers = Powers()

    def find(batch: pa.RecordBatch) -> dict:
        parts, docs = [], []
        with np.errstate(over="ignore"):
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                if len(text) >= SIZE:
                    parts.append(anchors(text, powers))
                    docs.append((doc, len(parts[-1][0])))
        at, first, last, gram, around = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
        return {
            "gram": gram.astype(np.uint64).view(np.int64),
            "around": around.astype(np.uint64).view(np.int64),
            "doc_id": np.repeat(np.array([d for d, _ in docs], np.int64), [n for _, n in docs]),
            # Place and range of starts in one number that sorts by place.
            "place": at * 2**14 + (at - first) * 2**7 + (at - last),
        }

    return per_batch(texts.where("doc_id is not null"), "gram bigint, around bigint, doc_id bigint, place bigint", find)


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor place, and the least and largest distance from a string's start to it."""
    return place >> 14, place & 127, (place >> 7) & 127


def _resolve(rows: DataFrame) -> DataFrame:
    """Repeats with equal surroundings as spans; the first rows of grams with several surroundings as open.

    Rows come sorted, so a few values of the last row are all that is kept between batches.
    """
    names = ["doc_id", "start", "end", "gram", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.full(4, -1)  # the first row of the current surroundings
        waiting, known = None, None  # the last such row if its gram has shown no other yet; the last gram
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(k).to_numpy() for k in range(4)])
            padded = np.concatenate([before[:, None], rows], 1)
            new = (padded[:2, 1:] != padded[:2, :-1]).any(0)
            if known is None:
                new[0] = True
            origin = np.maximum.accumulate(np.where(new, np.arange(1, len(new) + 1), 0))
            repeats = rows[:, ~new & (padded[2:, 1:] != padded[2:, origin]).any(0)]
            before = padded[:, origin[-1]]
            firsts = rows[:, new]
            place, near, far = _unpack(repeats[3])
            spans = [repeats[2], place - far, place - near + SIZE]
            if firsts.shape[1]:
                gram = firsts[0]
                as_last = np.concatenate([[known is not None and gram[0] == known], gram[1:] == gram[:-1]])
                as_next = np.concatenate([gram[1:] == gram[:-1], [False]])
                opened = firsts[:, as_last | as_next]
                if waiting is not None and as_last[0]:
                    opened = np.concatenate([waiting[:, None], opened], 1)
                waiting = None if as_last[-1] else firsts[:, -1]
                known = gram[-1]
            else:
                opened = firsts
            size, more = len(spans[0]), opened.shape[1]
            pad = lambda values, n, ahead: np.concatenate([np.zeros(n, np.int64), values] if ahead else [values, np.zeros(n, np.int64)])
            columns = [
                np.concatenate([spans[0], opened[2]]),
                pad(spans[1], more, False),
                pad(spans[2], more, False),
                pad(opened[0], size, True),
                pad(opened[3], size, True),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    return (
        rows.repartition("gram").sortWithinPartitions("gram", "around", "doc_id", "place").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))
    )


def blind_trie_order(texts: list[bytes]) -> list[int]:
    """Order of different texts of one length, by a trie that keeps only the places where texts part.

    A text walks down by its bytes at those places alone, is compared once with the text it arrives at,
    and enters where the two part.
    """
    # A node is [depth, children by byte]; a leaf is the number of a text.
    root: list | int = 0
    for k in range(1, len(texts)):
        text, node = texts[k], root
        while type(node) is list:
            # Without a branch for its byte any branch will do: all agree up to this depth.
            node = node[1][text[node[0]]] if text[node[0]] in node[1] else next(iter(node[1].values()))
        other = texts[node]
        part = next(i for i, (x, y) in enumerate(zip(text, other)) if x != y)
        above, node = None, root
        while type(node) is list and node[0] < part:
            above, node = node, node[1][text[node[0]]]
        if type(node) is list and node[0] == part:
            node[1][text[part]] = k
        else:
            new = [part, {other[part]: node, text[part]: k}]
            if above is None:
                root = new
            else:
                above[1][text[above[0]]] = new
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def deep_shallow_sort(groups: np.ndarray, texts: np.ndarray, shallow: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``texts`` within ``groups``, and the common prefix of each with the row before it.

    Multikey quicksort takes eight bytes as one symbol and splits all groups of a level at once, for
    ``shallow`` symbols; blind tries order the groups that are still equal. A prefix of -1 starts a group.
    """
    m, width = texts.shape
    symbols = np.zeros((m, -(-width // 8) * 8), np.uint8)
    symbols[:, :width] = texts
    symbols = symbols.view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    label = np.cumsum(np.concatenate([[0], groups[order][1:] != groups[order][:-1]]))
    for depth in range(min(shallow, symbols.shape[1])):
        size = np.bincount(label)
        open_ = np.flatnonzero(size[label] > 1)
        if not len(open_):
            break
        rows = order[open_]
        inner = np.lexsort((symbols[rows, depth], label[open_]))
        order[open_] = rows[inner]
        symbol = np.zeros(m, np.uint64)
        symbol[open_] = symbols[order[open_], depth]
        label = np.cumsum(np.concatenate([[0], (label[1:] != label[:-1]) | (symbol[1:] != symbol[:-1])]))
    edges = np.flatnonzero(np.concatenate([[True], label[1:] != label[:-1], [True]]))
    for a in np.flatnonzero(np.diff(edges) > 1):
        rows = order[edges[a] : edges[a + 1]]
        if (texts[rows[1:], 8 * shallow :] == texts[rows[:-1], 8 * shallow :]).all():
            continue
        same: dict[bytes, list[int]] = {}
        for row in rows.tolist():
            same.setdefault(texts[row].tobytes(), []).append(row)
        different = list(same)
        order[edges[a] : edges[a + 1]] = [row for k in blind_trie_order(different) for row in same[different[k]]]
    parts = texts[order[1:]] != texts[order[:-1]]
    common = np.where(parts.any(1), parts.argmax(1), width)
    common[groups[order[1:]] != groups[order[:-1]]] = -1
    return order, np.concatenate([[-1], common])


def repeated_strings(key: np.ndarray, doc: np.ndarray, at: np.ndarray, near: np.ndarray, far: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans (doc, start, end) of strings around anchors that are equal to an earlier string of the same group."""
    rank = np.lexsort((at, doc))
    key, doc, at, near, far, left, right = (x[rank] for x in (key, doc, at, near, far, left, right))
    sides = []
    for texts in (left, right):
        order, common = deep_shallow_sort(key, texts)
        sides.append((order, common))
    repeated = np.zeros((len(key), REACH + 3), bool)

    def classes(side: int, depth: int) -> np.ndarray:
        order, common = sides[side]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(common < depth)
        return out

    for o in range(int(near.min()), int(far.max()) + 1):
        rows = np.flatnonzero((near <= o) & (o <= far))
        if len(rows) > 1:
            both = classes(0, o)[rows] * (len(key) + 1) + classes(1, SIZE - o)[rows]
            _, first, group = np.unique(both, return_index=True, return_inverse=True)
            source = rows[first[group]]
            repeated[rows, o + 1] = (doc[source] != doc[rows]) | (at[source] != at[rows])
    row, begin = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
    end = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])[1]
    # A run of distances from ``begin`` to ``end - 1`` covers one stretch of text.
    return doc[row], at[row] - (end - 1), at[row] - begin + SIZE


def _compare(opened: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans of repeated strings around the anchors whose surroundings differ."""
    schema = "key bigint, doc_id bigint, at int, near int, far int, left binary, right binary"
    around = HALF - 1

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("key", "doc_id", "at", "near", "far", "left", "right")}
        for doc, text, grams, places in zip(
            batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()
        ):
            for gram, place in zip(grams, places):
                at, near, far = place >> 14, place & 127, (place >> 7) & 127
                left, right = text[max(at - REACH, 0) : at][::-1], text[at : at + SIZE]
                # Strings that reach far to the right share those bytes, the others those on the left:
                # longer keys keep anchors apart that only share a short common phrase.
                for low, high, core in ((near, min(far, around), right[: SIZE - around]), (max(near, HALF), far, left[:HALF] + b"|" + right[:GRAM])):
                    if low <= high:
                        out["key"].append(int.from_bytes(hashlib.blake2b(core, digest_size=8).digest(), "little", signed=True))
                        out["doc_id"].append(doc)
                        out["at"].append(at)
                        out["near"].append(low)
                        out["far"].append(high)
                        out["left"].append(left)
                        out["right"].append(right)
        return out

    def spans(rows: pa.Table) -> pa.RecordBatch:
        # Only anchors that meet another one can repeat anything.
        key = rows["key"].to_numpy()
        same = key[1:] == key[:-1]
        rows = rows.filter(pa.array(np.concatenate([same, [False]]) | np.concatenate([[False], same])))
        columns = [np.zeros(0, np.int64)] * 3
        if rows.num_rows:
            fixed = lambda name, n: np.frombuffer(b"".join(t.ljust(n, b"\0") for t in rows[name].to_pylist()), np.uint8).reshape(-1, n)
            columns = repeated_strings(
                *(rows[c].to_numpy().astype(np.int64) for c in ("key", "doc_id", "at", "near", "far")), fixed("left", REACH), fixed("right", SIZE)
            )
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                key = batch.column(0).to_numpy()
                ends = np.flatnonzero(key[1:] != key[:-1])
                new = bool(held) and held[-1].column(0)[-1].as_py() != key[0]
                cut_at = int(ends[-1]) + 1 if len(ends) else 0
                if cut_at or new:
                    yield spans(pa.Table.from_batches([*held, batch.slice(0, cut_at)]))
                    held = []
                held.append(batch.slice(cut_at))
        if held:
            yield spans(pa.Table.from_batches(held))

    places = opened.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place")).alias("rows"))
    joined = texts.join(places, "doc_id").select("doc_id", "text", "rows.gram", "rows.place")
    return (
        per_batch(joined, schema, cut).repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id bigint, start bigint, end bigint")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets) and the remaining bytes ``kept``."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = written(_resolve(_anchor_rows(texts)), "anchor-spans")
    opened = rows.where("end = 0")
    more = written(_compare(opened, texts), "compared-spans")
    spans = (
        rows.where("end > 0").select("doc_id", "start", "end").union(more)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("found"))
        .select("doc_id", "found.start", "found.end")
    )

    def remove(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": batch.column(0), "n_bytes": [], "spans": [], "kept": []}
        for text, starts, ends in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted(zip(starts or [], ends or [])):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            out["n_bytes"].append(len(text))
            out["spans"].append(merged)
            out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return out

    return per_batch(
        texts.join(spans, "doc_id", "left"), "doc_id bigint, n_bytes bigint, spans array<array<int>>, kept binary", remove
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from every text of ``documents`` and describe what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
