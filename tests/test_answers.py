"""Model inference with faulty rows, and exact retrieval against brute force."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwise.operators import inference, retrieval
from sparkwise.plans import answers


def test_one_faulty_row_costs_no_other_its_result(spark):
    df = spark.createDataFrame([(i, None if i == 7 else f"{i}") for i in range(100)], "id bigint, text string").coalesce(1)

    def load():
        return lambda values: [str(100 // (int(v) - 40)) if v is not None else None for v in values]

    got = {r["id"]: r for r in inference.apply_model(df, "text", load, batch_size=32).collect()}
    assert got[40]["result"] is None and got[40]["error"].startswith("ZeroDivisionError")
    assert (got[7]["result"], got[7]["error"]) == (None, None)
    assert all(r["result"] == str(100 // (i - 40)) and r["error"] is None for i, r in got.items() if i not in (7, 40))


def test_models_that_lose_rows_are_reported():
    got = inference.results_and_errors(lambda values: values[1:], ["a", "b"])
    assert [r["result"] for r in got] == [None, None] and "0 results for 1 rows" in got[0]["error"]


@pytest.mark.parametrize("per_task", [20_000, 7])
def test_nearest_equal_brute_force(spark, monkeypatch, per_task):
    monkeypatch.setattr(retrieval, "QUERIES_PER_TASK", per_task)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (12, 6))
    stored = np.round(centres[rng.integers(0, 12, 600)] + rng.normal(0, 0.2, (600, 6)), 3)
    stored[50:60] = stored[40]  # ties
    asked = np.round(centres[rng.integers(0, 12, 40)] + rng.normal(0, 0.5, (40, 6)), 3)
    frame = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + [(9000, None), (9001, [0.0] * 6)], "id bigint, v array<float>")
    got = retrieval.nearest_by_angle(frame(asked), frame(stored), "id", "v", 5).orderBy("query_id", "rank").collect()
    unit = lambda x: x.astype(np.float32).astype(float) / np.linalg.norm(x.astype(np.float32).astype(float), axis=1, keepdims=True)
    cosine = np.round(unit(asked) @ unit(stored).T, 9)
    want = [[(i, r + 1, h) for r, h in enumerate(np.lexsort((np.arange(600), -row))[:5])] for i, row in enumerate(cosine)]
    assert [(r["query_id"], r["rank"], r["hit_id"]) for r in got] == [x for rows in want for x in rows]


def test_queries_are_placed_a_few_at_a_time():
    batches = [pd.DataFrame({"id": range(n)}) for n in (250, 0, 7)]
    parts = list(retrieval._few(iter(batches)))
    assert [len(p) for p in parts] == [100, 100, 50, 7]
    assert pd.concat(parts)["id"].tolist() == [*range(250), *range(7)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_questions_get_a_prompt_and_an_answer(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    texts = spark.read.parquet(f"{folder}/stored_texts.parquet")
    got = answers.retrieval_context(spark, folder).cache()
    assert got.count() == texts.where("kind = 'question'").count()
    assert got.where("error is not null").count() == 0
    embedded = got.where(F.size("passage_ids") > 0).first()
    assert embedded["prompt"].endswith(f"Question: {embedded['question']}") and embedded["answer"] in embedded["prompt"]
