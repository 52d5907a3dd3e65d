"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct shingles of five words. Documents with equal sets form a class at
once and go on as one. Every class has a signature of MinHash values; a tree of the forest is the list
of all signatures, sorted from one of several starting places. Documents that agree on the first values
from that place meet in one region, in which the longest common prefixes stand side by side:

* each document is compared with its neighbours in the order, which covers small regions completely;
* in larger regions, and again in every deeper one inside, all documents are also compared with the
  region's centre, the document closest to its most frequent values. Copies of one original with a few
  edits each are linked through the original or through the copy they share edits with.

Signatures only propose links. Each link is confirmed on the full sets, and confirmed links are joined
to components by Spark.

In a large region, two near copies can stand far from each other and from the centre, as when many
documents fill in one long template. Documents of large regions that are not connected yet are therefore
also joined exactly: sets as similar as the threshold asks must share one of their rarest shingles, so
documents that share none are never compared. Two similar documents meet in no tree at all with a
probability below 0.0001.

Texts with fewer than five words have one shingle, all their words. Null texts and texts without words
have an empty set and are linked with nothing. Rows that share an id are one document; their sets are
compared one by one, and the id keeps the smallest component found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.llm.common import LOWER_ASCII, per_batch, rows_with, utf8, written
from sparkwise.sources.tables import read_table

SHINGLE = 5
VALUES, TREES, BAND = 128, 16, 4
#: Neighbours on either side; regions up to this size are compared completely.
REACH = 12
#: Links among which a task looks for those that connect nothing new.
LINKS_PER_TASK = 500_000
#: Rows of one region that a task holds at a time.
MOST_HELD = 200_000
_MIX = np.random.default_rng(20).integers(1, 2**63, (SHINGLE + 2, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = np.random.default_rng(21).integers(1, 2**63, (2, VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(w) - SHINGLE + 1
    total = w[:n] * _MIX[0]
    for k in range(1, SHINGLE):
        total = (total ^ (total >> np.uint64(29))) * _MIX[k] + w[k : k + n]
    return np.unique(total ^ (total >> np.uint64(32)))


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per MinHash value, and a key per tree made of the full values it begins with."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[a : a + 2048, None] * _TURN[0] + _TURN[1]).min(0))
    mixed = (low ^ (low >> np.uint64(31))) * _MIX[0]
    step = VALUES // TREES
    keys = np.zeros(TREES, np.uint64)
    for k in range(BAND):
        keys = (keys ^ (keys >> np.uint64(30))) * _MIX[1] + mixed[k::step]
    return (mixed >> np.uint64(56)).astype(np.uint8), keys


def document_sets(docs: DataFrame) -> DataFrame:
    """Size, digest, signature and tree keys of every document's shingle set."""
    hashes = WordHashes()

    def measure(batch: pa.RecordBatch) -> dict:
        n, digest, bytes_, keys = [], [], [], []
        with np.errstate(over="ignore"):
            for text in utf8(batch.column(1)):
                s = shingle_set(text, hashes)
                n.append(len(s))
                digest.append(xxhash.xxh3_128_digest(s.tobytes()))
                values, own = signature(s) if len(s) else (np.zeros(0, np.uint8), np.zeros(0, np.uint64))
                bytes_.append(values.tobytes())
                keys.append(own.view(np.int64))
        return {"doc_id": batch.column(0), "n_shingles": n, "digest": digest, "sketch": bytes_, "keys": keys}

    return per_batch(docs, "doc_id bigint, n_shingles bigint, digest binary, sketch binary, keys array<bigint>", measure)


def _centre(sketches: np.ndarray) -> int:
    """The row closest to the most frequent value of every column."""
    ordered = np.sort(sketches, 0)
    # The middle of the longest run of equal values in each column.
    m = len(ordered)
    change = np.concatenate([np.ones((1, ordered.shape[1]), bool), ordered[1:] != ordered[:-1]])
    start = np.maximum.accumulate(np.where(change, np.arange(m)[:, None], 0), 0)
    run = np.arange(m)[:, None] - start
    usual = ordered[run.argmax(0), np.arange(ordered.shape[1])]
    return int((sketches == usual).sum(1).argmax())


def region_pairs(sketches: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of documents to compare; rows are sorted by region and then by sketch."""
    left, right = [], []
    for step in range(1, REACH + 1):
        i = np.flatnonzero(regions[step:] == regions[:-step])
        left.append(i)
        right.append(i + step)
    depth = BAND
    starts = np.flatnonzero(np.concatenate([[True], regions[1:] != regions[:-1]]))
    todo = [(a, b, depth) for a, b in zip(starts, np.append(starts[1:], len(regions))) if b - a > REACH + 1]
    while todo:
        a, b, depth = todo.pop()
        centre = a + _centre(sketches[a:b])
        left.append(np.full(b - a, centre))
        right.append(np.arange(a, b))
        # Deeper regions: documents that agree on more values, each with a centre of its own.
        while depth < VALUES:
            depth += 2
            same = (sketches[a + 1 : b, :depth] == sketches[a : b - 1, :depth]).all(1)
            cuts = np.concatenate([[a], a + 1 + np.flatnonzero(~same), [b]])
            if len(cuts) > 2:
                todo += [(x, y, depth) for x, y in zip(cuts[:-1], cuts[1:]) if y - x > REACH + 1]
                break
    return np.concatenate(left), np.concatenate(right)


def likely_pairs(classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, that meet in a tree and whose signatures allow a similarity of ``threshold``.

    A pair (a, a) marks a document of a region too large to be compared completely.
    """
    spread = (threshold * (1 - threshold) / VALUES) ** 0.5
    least = threshold - 3.5 * spread
    schema = "a bigint, b bigint"

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        tree = rows["tree"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, VALUES)
        regions = np.unique(np.stack([tree, rows["key"].to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        i, j = region_pairs(sketches, regions)
        keep = []
        for k in range(0, len(i), 100_000):
            a, b = i[k : k + 100_000], j[k : k + 100_000]
            keep.append((a != b) & ((sketches[a] == sketches[b]).mean(1) >= least))
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        ids = rows["doc_id"].to_numpy()
        crowded = ids[np.bincount(regions)[regions] > REACH + 1]
        pairs = np.stack([np.append(ids[i[keep]], crowded), np.append(ids[j[keep]], crowded)])
        pairs = np.unique(np.sort(pairs, 0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A region can go on in the next batch: hold its rows back until it ends.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, key = batch.column("tree").to_numpy(), batch.column("key").to_numpy()
            last = np.flatnonzero((tree != tree[-1]) | (key != key[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if held and (cut or held[-1].column("key")[-1].as_py() != key[0]):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield compare(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
            if sum(b.num_rows for b in held) > MOST_HELD:
                # A region without end goes on in parts, tied together by its centre so far.
                rows = pa.Table.from_batches(held).combine_chunks()
                yield compare(rows)
                sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, VALUES)
                held = rows.take([_centre(sketches), *range(rows.num_rows - REACH, rows.num_rows)]).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    step = VALUES // TREES
    turned = F.concat(
        F.expr(f"substring(sketch, tree * {step} + 1, {VALUES})"), F.expr(f"substring(sketch, 1, tree * {step})")
    )
    regions = classes.select("doc_id", "sketch", F.posexplode("keys").alias("tree", "key")).select(
        "doc_id", "tree", "key", turned.alias("sketch")
    )
    # The id settles ties, so that the neighbours do not depend on the order in which rows arrive.
    return (
        regions.repartition("tree", "key")
        .sortWithinPartitions("tree", "key", "sketch", "doc_id")
        .mapInArrow(run, schema)
        .distinct()
    )


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets have at least ``threshold`` of their union in common."""
    percent = round(threshold * 100)
    hashes = WordHashes()

    def sets(batch: pa.RecordBatch) -> dict:
        with np.errstate(over="ignore"):
            return {"doc_id": batch.column(0), "shingles": [shingle_set(t, hashes).tobytes() for t in utf8(batch.column(1))]}

    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    own = written(per_batch(rows_with(docs, ids, "doc_id"), "doc_id bigint, shingles binary", sets), "shingle-sets")

    def check(batch: pa.RecordBatch) -> dict:
        a, b, left, right = (batch.column(k).to_pylist() for k in range(4))
        keep = []
        for k in range(len(a)):
            x, y = np.frombuffer(left[k], np.uint64), np.frombuffer(right[k], np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                keep.append(k)
        return {"a": [a[k] for k in keep], "b": [b[k] for k in keep]}

    joined = (
        pairs.join(own.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(own.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
    )
    return per_batch(joined, "a bigint, b bigint", check)


def rare_pairs(crowded: DataFrame, docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ``crowded`` documents in different components of ``found`` that can reach ``threshold``.

    Shingles are ordered from rare to common. The first one that two sets share leaves room for at most
    as many common shingles as follow it in either set, so only the rarest of each set have to be joined.
    """
    percent = round(threshold * 100)
    hashes = WordHashes()

    def sets(batch: pa.RecordBatch) -> dict:
        with np.errstate(over="ignore"):
            found = [shingle_set(t, hashes) for t in utf8(batch.column(1))]
        return {
            "doc_id": batch.column(0),
            "digest": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in found],
            "size": [len(s) for s in found],
            "shingles": [s.view(np.int64) for s in found],
        }

    schema = "doc_id bigint, digest bigint, size int, shingles array<bigint>"
    own = written(per_batch(rows_with(docs, crowded, "doc_id"), schema, sets), "crowded-sets")
    each = own.select("doc_id", "digest", "size", F.explode("shingles").alias("shingle"))
    # A shingle of one document alone links nothing and comes first in the order.
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    common_first = Window.partitionBy("doc_id", "digest").orderBy(F.desc("n"), F.desc("shingle"))
    rare = written(
        each.join(shared, "shingle")
        .withColumn("room", F.row_number().over(common_first))
        .where(F.col("room") * 100 >= F.col("size") * percent)
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("shingle", "doc_id", "size", "room", F.coalesce("component", "doc_id").alias("component")),
        "rare-shingles",
    )
    # Of two components at least one is not the largest that has the shingle: only those look for partners.
    largest = (
        rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("shingle", F.col("most.component").alias("largest"))
    )
    several = written(rare.join(largest, "shingle"), "unconnected-shingles")
    x, y = several.where("component != largest").alias("x"), several.alias("y")
    return (
        x.join(y, F.expr(
            "x.shingle = y.shingle and x.component != y.component"
            f" and least(x.room, y.room) * {100 + percent} >= (x.size + y.size) * {percent}"
        ))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task without those between nodes that its earlier links already connect."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        keep = []
        for k, (u, v) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            if (a := root(u)) != (b := root(v)):
                parent[max(a, b)] = min(a, b)
                keep.append(k)
        yield batch.take(pa.array(keep, pa.int64()))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, for every node of ``links`` (a, b).

    Large groups have many more links than nodes. Tasks first drop those that connect nothing new, which
    changes no component.
    Each round ties all neighbours of a node to the smallest of them, first the larger ones and then
    the smaller ones, which at least halves the distances, until the links no longer change.
    """
    links = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "all-links")
    tasks = links.count() // LINKS_PER_TASK + 1
    links = written(links.coalesce(tasks).mapInArrow(_forest, "u bigint, v bigint"), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = written(small.where("u > v").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = written(document_sets(texts), "signatures")
    first = F.min("doc_id").alias("first")
    members = sets.where("n_shingles > 0").groupBy("digest").agg(first)
    classes = (
        sets.where("n_shingles > 0")
        .join(members, "digest")
        .where(F.col("doc_id") == F.col("first"))
        .dropDuplicates(["doc_id", "digest"])
    )
    pairs = written(likely_pairs(classes.select("doc_id", "sketch", "keys"), threshold), "likely-pairs")
    links = written(confirmed(pairs.where("a < b"), texts, threshold), "confirmed-links")
    found = components(links)
    crowded = pairs.where("a = b").select(F.col("a").alias("doc_id"))
    more = written(rare_pairs(crowded, texts, found, threshold), "rare-pairs")
    if not more.isEmpty():
        found = components(links.union(confirmed(more, texts, threshold)))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(members, "digest", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(found, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``documents`` whose shingle sets have at least 85 % in common."""
    return near_duplicates(read_table(spark, folder, "documents"), threshold=0.85)
