"""Closed itemsets and association rules against brute force over all subsets of small made-up baskets."""

import random
from itertools import combinations

import pytest

from sparkwise.operators import itemsets


def brute_force(rows, min_support, min_confidence):
    baskets = {}
    for user, item in rows:
        if user is not None and item is not None:
            baskets.setdefault(user, set()).add(item)
    items, n = sorted(set().union(*baskets.values())), len(baskets)
    subsets = [frozenset(c) for k in range(1, len(items) + 1) for c in combinations(items, k)]
    count = {s: sum(s <= b for b in baskets.values()) for s in subsets}
    frequent = {s: k for s, k in count.items() if k and k >= min_support * n}
    closed = {s: k for s, k in frequent.items() if all(count[s | {i}] < k for i in items if i not in s)}
    rules = {}
    for first, k in frequent.items():
        if len(first) > 1 and any(count[first - {i}] == k for i in first):
            continue
        around = next(s for s in closed if first <= s and closed[s] == k)
        for whole in closed:
            if whole != around and not (around < whole and not any(around < s < whole for s in closed)):
                continue
            then = whole - first
            if then and closed[whole] >= min_confidence * k:
                share, confidence = count[then] / n, closed[whole] / k
                conviction = None if confidence == 1 else (1 - share) / (1 - confidence)
                measures = (closed[whole] / n, confidence, confidence / share, closed[whole] / n - k / n * share, conviction)
                rules[tuple(sorted(first)), tuple(sorted(then))] = measures
    return {tuple(sorted(s)): k for s, k in closed.items()}, rules


@pytest.mark.parametrize("seed", [1, 2])
def test_itemsets_and_rules_equal_brute_force(spark, seed):
    """With repeated rows, rows without a user or item, and for seed 2 an item that everybody has."""
    rng = random.Random(seed)
    rows = [(u, i) for u in range(30) for i in range(8) if rng.random() < 0.3 + 0.08 * i or (seed == 2 and i == 3)]
    rows += [*rows[:5], (None, 1), (1, None)]
    df = spark.createDataFrame(rows, "user bigint, item bigint")
    closed, rules = brute_force(rows, 0.1, 0.5)
    got = itemsets.closed_itemsets(df, "user", "item", 0.1).collect()
    assert {tuple(r["items"]): r["count"] for r in got} == closed and len(got) == len(closed)
    assert all(r["size"] == len(r["items"]) and r["support"] == r["count"] / 30 for r in got)
    got = itemsets.association_rules(df, "user", "item", 0.1, 0.5).collect()
    assert len(got) == len(rules)
    for row in got:
        assert tuple(row)[2:] == pytest.approx(rules[tuple(row["antecedent"]), tuple(row["consequent"])])


def test_sets_with_many_items_in_few_baskets_are_one_row(spark):
    rows = [(u, i) for u in range(3) for i in range(60)] + [(u, 100 + u) for u in range(3, 50)]
    got = itemsets.closed_itemsets(spark.createDataFrame(rows, "user bigint, item bigint"), "user", "item", 0.05).collect()
    assert [(r["items"], r["count"]) for r in got] == [(list(range(60)), 3)]


def test_no_baskets_have_no_itemsets(spark):
    nothing = spark.createDataFrame([], "user bigint, item bigint")
    assert itemsets.closed_itemsets(nothing, "user", "item", 0.1).count() == 0
    assert itemsets.association_rules(nothing, "user", "item", 0.1, 0.5).count() == 0
