"""Sense rankings, dictionary files and variant annotations, on hand-worked cases."""

import os

import pytest

from sparkwise.operators import senses

DICTIONARY = "word string, lemma string, vector array<float>, senses array<struct<sense_id: bigint, definition: string, examples: array<string>>>"


@pytest.fixture(scope="module")
def dictionary(spark):
    rows = [
        ("a", None, [1.0, 0.0], None),
        ("b", None, [0.0, 1.0], None),
        ("bs", "b", None, None),
        ("bank", None, None, [(1, "a b c", []), (2, "b x", ["a"]), (3, None, None)]),
    ]
    return spark.createDataFrame(rows, DICTIONARY)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(1, "BANK", "A bs , c", 1), (2, "bank", "q b", 2), (3, "unknown", "a", 1), (4, "bank", None, None)]
    return spark.createDataFrame(rows, "example_id bigint, target_word string, context string, true_sense bigint")


@pytest.mark.parametrize("squares,whole,single", [(True, 20, 1), (False, 10, 1)])
def test_longer_shared_runs_score_more(dictionary, examples, squares, whole, single):
    got = senses.rank_by_overlap(examples, senses.senses_of(dictionary), dictionary, squares=squares).collect()
    scores = {(r["example_id"], r["sense_id"]): (r["rank"], r["score"]) for r in got}
    assert scores[1, 1] == (1, whole)
    assert scores[1, 2] == (2, 2 * single)  # b and a, apart from each other
    assert scores[2, 1] == (1, single) and scores[2, 2] == (2, single) and scores[4, 3] == (3, 0)
    assert (3, 1) not in scores
    assert sum(r["share"] for r in got if r["example_id"] == 1) == pytest.approx(1)


def test_nearest_meaning_and_accuracy(dictionary, examples):
    ranked = senses.rank_by_vector(examples, senses.senses_of(dictionary), dictionary)
    got = {(r["example_id"], r["rank"]): (r["sense_id"], r["cosine"]) for r in ranked.collect()}
    assert got[1, 1] == (1, pytest.approx(1)) and got[2, 1] == (2, pytest.approx(1))
    assert got[2, 2] == (1, pytest.approx(0.5**0.5)) and got[2, 3] == (3, None)
    assert tuple(senses.accuracy(ranked, examples).first()) == (3, pytest.approx(2 / 3))
    assert tuple(senses.accuracy(ranked, examples.where("example_id > 9")).first()) == (0, 0.0)
