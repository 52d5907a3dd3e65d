"""Jobs against single clauses that their results must keep, on small made-up rows and on the tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.operators import recommend, steps, text
from sparkwise.plans import  models
from sparkwise.streaming import jobs


def keep_known(df, column, known):
    """A user's own step."""
    return df.where(F.col(column).isin(known))


def test_configured_steps_survive_saving(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "a"), (2, 5.0, "b"), (3, 7.0, "c")], "id bigint, n double, kind string")
    config = [{"step": "fill_missing", "values": {"n": 1.0}}, {"step": f"{__name__}:keep_known", "column": "kind", "known": ["a", "c"]}]
    pipeline = steps.configured_pipeline(config)
    pipeline.write().save(str(tmp_path / "steps"))
    loaded = steps.PipelineModel.load(str(tmp_path / "steps"))
    want = [(1, 1.0, "a"), (3, 7.0, "c")]
    assert [sorted(map(tuple, p.transform(df).collect())) for p in (pipeline, loaded)] == [want, want]
    with pytest.raises(AttributeError):
        steps.configured_pipeline([{"step": "no_such_step"}])


def test_the_drawn_user_does_not_depend_on_order_or_activity(spark):
    rows = [(u, i) for u in range(200) for i in range(3 if u % 2 else 5 + u)]
    df = spark.createDataFrame(rows, "user_id bigint, interaction_id bigint")
    draws = [recommend.draw_active_user(d, 5, 42).collect() for d in (df, df.orderBy(F.desc("user_id")).repartition(7))]
    assert draws[0] == draws[1] and draws[0][0]["user_id"] % 2 == 0
    assert draws[0][0]["interaction_count"] == 5 + draws[0][0]["user_id"]
    seeds = {recommend.draw_active_user(df, 5, seed).first()["user_id"] for seed in range(12)}
    assert len(seeds) > 6
    assert [tuple(r) for r in recommend.draw_active_user(df, 10_000, 42).collect()] == [(1, 0)]


def test_comments_and_scripts_leave_no_gap(spark):
    html = "<body><P class=x>He<!-- a\nb -->llo<script>x</script>! </p><p>&amp; more</body>"
    df = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    assert text.extract_paragraphs(df, "page_id", "html").first()["text"] == "Hello! & more"


def test_small_event_files_share_a_micro_batch(spark, tmp_path):
    rows = [(i % 50, "t", " A" if i % 2 else "a", i % 5 == 0) for i in range(60)]
    spark.createDataFrame(rows, "event_id bigint, test_name string, variant string, success boolean").repartition(6).write.parquet(f"{tmp_path}/ab_events.parquet")
    counted = jobs.ab_test_stream(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [(r["variant"], r["impressions"], r["successes"]) for r in counted] == [("a", 50, 10)]
    assert [f for f in os.listdir(f"{tmp_path}/out/checkpoint/offsets") if f.isdigit()] == ["0"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_forests_use_complete_rows_only(spark, folder):
    credit = spark.read.parquet(f"{folder}/credit_applications.parquet").dropna()
    rows = {r["model"]: r["test_rows"] for r in models.random_forest_models(spark, folder).collect()}
    assert rows["regression"] == rows["classification"] < credit.count()
