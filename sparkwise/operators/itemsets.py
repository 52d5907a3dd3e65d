"""Closed itemsets of baskets and the association rules from which all others follow.

A closed itemset is the largest set of items that its baskets share. Closed sets are found level by level:
each is extended by one item after the last one it was extended by, the extension is closed, and it is kept
only if closing it added nothing before that item. So every closed set is reached exactly once, and neither a
candidate table nor a search for duplicates is needed. Supports and closures both follow from one number per
pair of items, the baskets of a set that hold both; tasks count it on bitmaps of their own baskets, and Spark
adds the counts up. Baskets stay where they are, and no task needs more than a batch of them.

Items in at least ``min_support`` of the baskets number at most the mean basket size divided by
``min_support``, so their list can go to every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.session import cut_lineage

#: Sets that the driver ships at a time, and how many of them one task counts.
SETS_PER_PASS, SETS_PER_TASK = 64_000, 4_000


def _bitmaps(lists: pa.ListArray, items: np.ndarray) -> np.ndarray:
    """For each of the sorted ``items``, one bit per basket that says whether it holds the item."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    held = np.zeros((len(items), -(-len(lists) // 64) * 64), bool)
    held[np.searchsorted(items, lists.flatten().to_numpy()), owner] = True
    return np.packbits(held, axis=1).view(np.uint64)


class Baskets:
    """Distinct (basket, item) pairs, cut down to the items that enough baskets hold."""

    def __init__(self, rows: DataFrame, basket: str, item: str, min_support: float) -> None:
        pairs = rows.select(F.col(basket).alias("basket"), F.col(item).cast("bigint").alias("item"))
        pairs = pairs.where("basket is not null and item is not null").distinct()
        self.n = pairs.select("basket").distinct().count()
        # 1e-9 keeps a share such as 0.07 of 100 baskets from asking for 8.
        self.min_count = max(1, math.ceil(min_support * self.n - 1e-9))
        frequent = pairs.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= self.min_count)
        counts = sorted((r["item"], r["n"]) for r in frequent.collect())
        self.items = np.array([i for i, _ in counts], np.int64)
        self.in_all = [i for i, n in counts if n == self.n]
        kept = pairs.join(F.broadcast(frequent.select("item")), "item", "left_semi")
        self.rows = cut_lineage(kept.groupBy("basket").agg(F.collect_list("item").alias("items")).select("items"))

    def count(self, sets: DataFrame, schema: str, work: Callable[[np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
        """Rows of ``work(bitmaps, set)``, tuples of arrays, for each of ``sets`` over each batch of baskets."""
        items, names = self.items, [f.split()[0] for f in schema.split(", ")]

        def counter(part: list[dict]):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    bits = _bitmaps(batch.column(0), items)
                    for start in range(0, len(part), 500):
                        found = list(chain.from_iterable(work(bits, row) for row in part[start : start + 500]))
                        if found:
                            columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                            yield pa.RecordBatch.from_arrays(columns, names)

            return run

        passes = max(1, -(-sets.count() // SETS_PER_PASS))
        counted = []
        for k in range(passes):
            shipped = sets.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).toArrow().to_pylist()
            for row in shipped:
                for column in ("items", "alive"):
                    row[column] = np.searchsorted(items, np.array(row.get(column) or [], np.int64))
            parts = [shipped[i : i + SETS_PER_TASK] for i in range(0, max(len(shipped), 1), SETS_PER_TASK)]
            rows = reduce(DataFrame.unionByName, [self.rows.mapInArrow(counter(part), schema) for part in parts])
            keys = [name for name in names if name != "n"]
            counted.append(cut_lineage(rows.groupBy(*keys).agg(F.sum("n").alias("n"))))
        return reduce(DataFrame.unionByName, counted)


def _shared_baskets(bits: np.ndarray, row: dict) -> Iterator[tuple]:
    """For each item that may extend a set: how many of the batch's baskets hold the set, it, and another item."""
    held = np.bitwise_and.reduce(bits[row["items"]], axis=0) if len(row["items"]) else ~np.uint64(0)
    alive = row["alive"]
    inside = bits[alive] & held
    for k in range(row["first"], len(alive)):
        n = np.bitwise_count(inside & inside[k]).sum(axis=1, dtype=np.int64)
        others = np.flatnonzero(n)
        yield np.full(len(others), row["id"]), np.full(len(others), alive[k]), alive[others], n[others]


def _extensions(baskets: Baskets, sets: DataFrame) -> DataFrame:
    """Every set of ``sets`` extended by each of its ``alive`` items from place ``first`` on, and closed.

    ``joined`` are the items that this adds, the extending one (``added``) included; ``alive`` those that may
    extend the result in turn.
    """
    counted = baskets.count(sets, "id bigint, added bigint, place bigint, n bigint", _shared_baskets)
    named = counted.groupBy("id", "added").agg(
        F.max("n").alias("count"), F.array_sort(F.collect_list(F.struct("place", "n"))).alias("others")
    )
    names = F.lit(baskets.items.tolist()).cast("array<bigint>")

    def others(condition: Callable[[Column], Column]) -> Column:
        chosen = F.filter("others", lambda o: condition(o["n"]))
        return F.transform(chosen, lambda o: F.element_at(names, (o["place"] + 1).cast("int")))

    return named.join(sets.select("id", F.col("items").alias("base"), F.col("count").alias("base_count")), "id").select(
        "id",
        "base",
        "base_count",
        F.element_at(names, (F.col("added") + 1).cast("int")).alias("added"),
        "count",
        others(lambda n: n == F.col("count")).alias("joined"),
        others(lambda n: (n >= baskets.min_count) & (n < F.col("count"))).alias("alive"),
    )


def _closed_sets(baskets: Baskets) -> DataFrame:
    """All closed sets that enough baskets share, and the set of what all baskets hold (often empty).

    Columns ``id``, ``items``, ``count``, ``alive`` (items that enough of the set's baskets hold besides) and ``first``.
    """
    spark = baskets.rows.sparkSession
    alive = [i for i in baskets.items.tolist() if i not in set(baskets.in_all)]
    schema = "id bigint, items array<bigint>, count bigint, alive array<bigint>, first int"
    level = spark.createDataFrame([(-1, baskets.in_all, baskets.n, alive, 0)], schema)
    levels = [level]
    while not (growing := level.where(F.col("first") < F.size("alive"))).isEmpty():
        found = _extensions(baskets, growing).where(F.array_min("joined") == F.col("added"))
        level = cut_lineage(
            found.select(
                F.monotonically_increasing_id().alias("id"),
                F.array_sort(F.concat("base", "joined")).alias("items"),
                "count",
                "alive",
                F.size(F.filter("alive", lambda i: i < F.col("added"))).alias("first"),
            )
        )
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def closed_itemsets(rows: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """Every closed itemset in at least ``min_support`` of the baskets: ``items``, ``size``, ``count``, ``support``.

    ``rows`` hold one item of a basket each; repeated rows count once, and rows without a basket or item not
    at all. Any frequent itemset is part of a closed one, and has the largest count of those it is part of.
    """
    baskets = Baskets(rows, basket, item, min_support)
    support = F.col("count") / F.lit(float(baskets.n or 1))
    return _closed_sets(baskets).where(F.size("items") > 0).select("items", F.size("items").alias("size"), "count", support.alias("support"))


def smallest_hitting_sets(groups: list[list[int]]) -> list[list[int]]:
    """All sets that share an item with each group, and would not without any one of their items."""
    found: list[frozenset] = [frozenset()]
    for group in map(frozenset, sorted(groups, key=len)):
        hit = [s for s in found if s & group]
        grown = {s | {i} for s in found if not s & group for i in group}
        found = hit + [s for s in grown if not any(h < s for h in hit)]
    return [sorted(s) for s in found]


def association_rules(rows: DataFrame, basket: str, item: str, min_support: float, min_confidence: float) -> DataFrame:
    """The rules from which all other association rules of the frequent itemsets follow, with their measures.

    An antecedent is a smallest set with its baskets: without any one of its items it would be in more. With the
    consequent it makes up the closed set around it, or one directly above that.
    """
    baskets = Baskets(rows, basket, item, min_support)
    sets = _closed_sets(baskets).drop("id", "first")
    sets = cut_lineage(sets.select(F.monotonically_increasing_id().alias("id"), "*", F.lit(0).alias("first")))
    # A closed set lies directly above another if each item it has more leads to it.
    above = cut_lineage(
        _extensions(baskets, sets)
        .groupBy("id", "base", "base_count", "joined", "count")
        .agg(F.count("*").alias("ways"))
        .where(F.col("ways") == F.size("joined"))
        .select("base", "base_count", "joined", "count", F.array_sort(F.concat("base", "joined")).alias("items"))
    )

    antecedents = F.udf(lambda groups: smallest_hitting_sets(groups), "array<array<bigint>>")
    # A set's baskets are its own only with an item that each closed set directly below lacks.
    closed = above.groupBy("items", "count").agg(antecedents(F.collect_list("joined")).alias("antecedents"))
    in_all = baskets.rows.sparkSession.createDataFrame(
        [(baskets.in_all, baskets.n, [[i] for i in baskets.in_all])], "items array<bigint>, count bigint, antecedents array<array<bigint>>"
    )
    closed = closed.unionByName(in_all).select("items", "count", F.explode("antecedents").alias("antecedent"))
    whole = closed.select("antecedent", F.col("count").alias("before"), "items", "count")
    onward = closed.select(F.col("items").alias("base"), "antecedent").join(above, "base")
    rules = whole.unionByName(onward.select("antecedent", F.col("base_count").alias("before"), "items", "count"))
    rules = cut_lineage(
        rules.withColumn("consequent", F.array_except("items", "antecedent"))
        .where((F.size("consequent") > 0) & (F.col("count") >= min_confidence * F.col("before")))
        .select("antecedent", "consequent", "before", "count")
    )
    wanted = cut_lineage(rules.select(F.col("consequent").alias("items")).distinct().select(F.monotonically_increasing_id().alias("id"), "items"))
    after = wanted.join(baskets.count(wanted, "id bigint, n bigint", _held), "id").select(F.col("items").alias("consequent"), F.col("n").alias("after"))
    n = F.lit(float(baskets.n or 1))
    confidence, share = F.col("count") / F.col("before"), F.col("after") / n
    return rules.join(after, "consequent").select(
        "antecedent",
        "consequent",
        (F.col("count") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / share).alias("lift"),
        (F.col("count") / n - F.col("before") / n * share).alias("leverage"),
        F.when(F.col("count") < F.col("before"), (1 - share) / (1 - confidence)).alias("conviction"),
    )


def _held(bits: np.ndarray, row: dict) -> Iterator[tuple]:
    """How many of the batch's baskets hold a whole set."""
    n = np.bitwise_count(np.bitwise_and.reduce(bits[row["items"]], axis=0)).sum(dtype=np.int64)
    yield np.array([row["id"]]), np.array([n])
