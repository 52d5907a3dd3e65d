"""Operators on small inputs built in the test, checked against worked examples and brute force."""

import math

import pytest
from pyspark.sql import functions as F
from sparkwise.operators import evaluate, factors, graph, prepare, profile, text, windows
from sparkwise.operators import ngram as ng
from sparkwise.plans import models


def approx(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol * max(1.0, abs(b))


def test_numeric_summary_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    r = profile.numeric_summary(df, ["x"]).first()
    assert approx(r["std"], 43.617657) and approx(r["skew"], 2.232396) and approx(r["kurtosis"], 4.986866)
    assert r["q1"] == 2 and r["median"] == 3 and r["q3"] == 4


def test_iqr_example(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    r = profile.iqr_outliers(df, ["x"]).first()
    assert r["q1"] == 2 and r["q3"] == 4 and r["outlier_count"] == 1


def test_running_sum_matches_window(spark):
    df = spark.range(2000).select((F.col("id") * 7 % 2003).alias("k"), (F.col("id") % 5).alias("v")).repartition(7)
    out = {r["k"]: r["c"] for r in windows.running_sum(df, ["k"], ["v"], ["c"], buckets=16).collect()}
    total, expect = 0, {}
    for k, v in sorted((r["k"], r["v"]) for r in df.collect()):
        total += v
        expect[k] = total
    assert out == expect


def test_graph_examples(spark):
    edges = graph.undirected_edges(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (5, 6)], "src long, dst long"))
    s = graph.graph_summary(edges).first()
    assert (s["nodes"], s["edges"]) == (6, 5) and approx(s["mean_degree"], 5 / 3)
    c = graph.clustering_coefficients(edges).first()
    assert approx(c["average"], 7 / 18)
    comp = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5}


def test_triangles_in_many_cells_match_brute_force(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(graph, "BIT_PLACES", 64)
    dense = np.triu(np.random.default_rng(4).random((150, 150)) < 0.3, 1)
    edges = spark.createDataFrame([(int(a) * 10**10, int(b) * 10**10) for a, b in np.argwhere(dense)], "a long, b long")
    full = (dense | dense.T).astype(int)
    want = {i * 10**10: t // 2 for i, t in enumerate(np.diag(full @ full @ full).tolist())}
    for cell_edges in (2_000_000, 400):
        counted = graph.triangles_per_node(edges, cell_edges)
        assert {r["node"]: r["triangles"] for r in counted.collect()} == want
        # No join or explosion makes a row for every path of two edges.
        assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInPandas")[1]


def test_item_vectors_multiply_to_the_co_occurrence_counts(spark):
    import numpy as np

    inside = np.random.default_rng(2).random((30, 7)) < 0.4
    inside[0] = True
    members = spark.createDataFrame([(int(g), int(i)) for g, i in np.argwhere(inside)] + [(None, 3), (4, None)], "g long, i long")
    got = {r["i"]: r["vector"] for r in factors.co_occurrence_vectors(members, "g", "i", 10, 6).collect()}
    vectors = np.array([got[i] for i in range(7)])
    assert vectors.shape == (7, 10) and np.allclose(vectors @ vectors.T, inside.T.astype(int) @ inside, atol=1e-6)


def test_association_rules_brute_force(spark):
    # Made-up baskets; supports and rules are checked by enumeration.
    baskets = [[1, 2, 3], [1, 2], [2, 3], [1, 2, 3], [3]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "user long, items array<long>")
    sets = graph.frequent_itemsets(df, "items", 0.4)
    got = {tuple(r["items"]): r["count"] for r in sets.collect()}
    from itertools import combinations

    want = {}
    for k in (1, 2, 3):
        for c in combinations([1, 2, 3], k):
            n = sum(set(c) <= set(b) for b in baskets)
            if n / len(baskets) >= 0.4:
                want[c] = n
    assert got == want
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
             for r in graph.association_rules(sets, 0.5).collect()}
    assert approx(rules[((1,), (2,))], 1.0)


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "id long, terms array<string>")
    w, _ = text.tfidf(docs, "id", "terms", 1000)
    got = {(r["id"], r["term"]): r["weight"] for r in w.collect()}
    assert approx(got[(1, "aa")], 0.579739) and approx(got[(1, "bb")], 0.814802)


def test_unigram_perplexity_example(spark):
    train = spark.createDataFrame([(["a", "a", "b", "b"],)], "tokens array<string>")
    test = spark.createDataFrame([(["a", "b"],)], "tokens array<string>")
    counts = ng.count_ngrams(train, "tokens", 1)
    r = ng.mle_perplexity(ng.scored_grams(test, "tokens", counts, 1)).first()
    assert approx(r["perplexity"], 2.0)


def test_spell_correct_example(spark):
    words = spark.createDataFrame([("exampel",), ("example",)], "word string")
    dictionary = spark.createDataFrame([("example",)], "token string")
    scores = spark.createDataFrame([("example", 0.5, math.log(0.5))], "word string, score double, log_score double")
    got = {r["word"]: (r["correction"], r["changed"]) for r in ng.spell_correct(words, dictionary, scores).collect()}
    assert got == {"exampel": ("example", True), "example": ("example", False)}


def test_binary_diagnostics_example(spark):
    rows = [(0, 0)] * 44 + [(1, 0)] * 27 + [(0, 1)] * 52 + [(1, 1)] * 177
    df = spark.createDataFrame(rows, "actual int, predicted int")
    r = evaluate.binary_diagnostics(df, "actual", "predicted", [0]).first()
    assert approx(r["accuracy"], 0.736667, 1e-5) and approx(r["sensitivity"], 0.458333, 1e-5)
    assert approx(r["specificity"], 0.867647, 1e-5) and approx(r["kappa"], 0.350115, 1e-5)


def test_chunk_text_laws(spark):
    text_ = "é" * 1200
    df = spark.createDataFrame([(1, text_), (2, ""), (3, None)], "id long, d string")
    rows = sorted(text.chunk_text(df, "id", "d").collect(), key=lambda r: r["chunk_index"])
    assert [len(r["chunk"]) for r in rows] == [500, 500, 200]
    assert "".join(r["chunk"] for r in rows) == text_


def test_stratified_split_counts(spark):
    df = spark.range(1001).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    s = prepare.stratified_split(df, "k", "y", 0.7).join(df, "k")
    for y, n in ((0, 667), (1, 334)):
        assert s.where((F.col("y") == y) & (F.col("split") == "train")).count() == math.ceil(0.7 * n)


def test_seeded_split_is_partition_independent(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in prepare.seeded_split(df.repartition(7), "k").collect()}
    b = {r["k"]: r["split"] for r in prepare.seeded_split(df.repartition(2), "k").collect()}
    assert a == b


def test_paragraph_extraction(spark):
    html = ("<html><body><script>var p='<p>no</p>';</script><!-- <p>hidden</p> -->"
            "<P class='x'>Hello &amp; <b>world</b>&#33;</P><p>second<p>third</p></body></html>")
    df = spark.createDataFrame([(1, "u", html), (2, "v", "<p> </p>")], "page_id long, url string, html string")
    rows = text.extract_paragraphs(df, "page_id", "html").collect()
    assert len(rows) == 1 and rows[0]["text"] == "Hello & world! second third" and rows[0]["paragraphs"] == 3


def test_entities_are_decoded_once(spark):
    df = spark.createDataFrame([("&iacute;&amp;lt; &#x41;&#66; &nosuch; a&b",)], "s string")
    assert df.select(text.decode_entities(F.col("s"))).first()[0] == "í&lt; AB &nosuch; a&b"


def test_ordered_split_uses_whole_numbers(spark):
    df = spark.range(90).withColumnRenamed("id", "k")
    assert prepare.ordered_split(df, "k").where("split = 'train'").count() == 63


def test_tree_features_hold_no_label(spark):
    for exclude in ((), ("amount",)):
        names = models._tree_features(exclude)[1]
        assert not {"label", "response", "obs_id", "w", *exclude} & set(names)


def test_fits_have_no_more_partitions_than_their_rows_need(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = [(i, i % 2, i) for i in range(400)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parts = models._stratified(spark.createDataFrame(rows, "obs_id long, response int, amount int"), 0.7)
        assert max(p.rdd.getNumPartitions() for p in parts) <= spark.sparkContext.defaultParallelism
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_all_folds_share_the_features_of_a_tree(spark, monkeypatch):
    fits, fit = [], models.StringIndexer._fit
    monkeypatch.setattr(models.StringIndexer, "_fit", lambda self, df: fits.append(self) or fit(self, df))
    columns = {"obs_id": "id", "label": "double(id % 2)", **{c: "int(id % 5)" for c in models.TREE_NUMBERS},
               **{c: "string(id % 2)" for c in models.CATEGORICAL}}
    train = spark.range(80).selectExpr(*[f"{value} AS {name}" for name, value in columns.items()])
    model, _ = models._fit_tree(train, "gini", folds=2, depths=(1, 2))
    assert len(fits) == len(models.CATEGORICAL)
    assert model.transform(train).where("prediction != label").count() == 0


def test_split_applications_are_not_joined_again_by_each_reader(spark):
    rows = [(str(i), i % 3 % 2, i) for i in range(60)]
    parts = models._stratified(spark.createDataFrame(rows, "obs_id string, response int, amount int"), 0.7)
    assert [p.count() for p in parts] == [42, 18]
    assert sorted(r["obs_id"] for p in parts for r in p.collect()) == sorted(r[0] for r in rows)
    for part in parts:
        assert "Join" not in part._jdf.queryExecution().optimizedPlan().toString()
