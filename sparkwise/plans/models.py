"""Learned credit models: components, clusters, outliers, logistic regression, trees and forests,
tuning, comparison and persistence.

Fitting uses ``pyspark.ml`` where it has the model; otherwise the data is reduced to fixed-size
statistics (Gram matrices, moments) by aggregation, and only those reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.functions.distributions import normal_two_sided
from sparkwise.functions.hashing import uniform
from sparkwise.operators import evaluate, prepare
from sparkwise.operators.outliers import local_outlier_factors
from sparkwise.operators.profile import numeric_columns
from sparkwise.operators.quantiles import exact_quantiles
from sparkwise.plans.credit import KEY, LABEL, credit
from sparkwise.session import cut_lineage, scratch_path

CATEGORICAL = ["chk_acct", "purpose"]
TREE_NUMBERS = ["history", "amount", "sav_acct", "employment", "install_rate", "duration", "age", "own_res"]
#: Applications in a partition that models are fitted on.
FIT_ROWS = 500_000


def _z_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows without nulls in ``cols`` with population z-scores (0 for constant columns)."""
    kept = df.dropna(subset=cols)
    return prepare.standardize(kept, KEY, cols, ddof=0, prefix="z_")


def pca_projection(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """First two principal components of the standardised numeric columns, with variance ratios."""
    df = credit(spark, folder)
    cols = numeric_columns(df, exclude=[KEY])
    z = _z_frame(df, cols)
    zc = [F.col(f"z_{c}") for c in cols]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(zc[i] * zc[j]).alias(f"s{i}_{j}")
                                              for i in range(len(cols)) for j in range(i, len(cols))]
    aggs += [F.sum(zc[i]).alias(f"m{i}") for i in range(len(cols))]
    r = z.agg(*aggs).first()
    n, d = r["n"], len(cols)
    mean = np.array([r[f"m{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (r[f"s{i}_{j}"] - n * mean[i] * mean[j]) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(d):
        j = int(np.argmax(np.abs(vecs[:, c]) >= np.abs(vecs[:, c]).max() - 1e-12))
        if vecs[j, c] < 0:
            vecs[:, c] = -vecs[:, c]
    total = vals.sum()
    pcs = [sum(F.lit(float(vecs[i, c])) * zc[i] for i in range(d)).alias(f"pc{c + 1}") for c in range(k)]
    ratios = [F.lit(float(vals[c] / total)).alias(f"ratio{c + 1}") for c in range(k)]
    return z.select(KEY, *pcs, *ratios)


def kmeans_clusters(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means (k = 3) on the standardised numeric columns: cluster and centre per application."""
    from pyspark.ml.clustering import KMeans

    df = credit(spark, folder)
    cols = numeric_columns(df, exclude=[KEY])
    z = _z_frame(df, cols)
    zcols = [f"z_{c}" for c in cols]
    feats = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, initMode="k-means||").fit(feats)
    pred = model.transform(feats).select(KEY, F.col("prediction").cast("int").alias("cluster"), *zcols)
    # Centres as the means of their rows, one small aggregate row per cluster.
    centres = pred.groupBy("cluster").agg(F.array(*[F.avg(c) for c in zcols]).alias("centre"))
    return pred.join(F.broadcast(centres), "cluster").select(KEY, "cluster", "centre")


def _glm_frame(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Logistic predictors: numbers plus chk_acct indicators of levels 1, 2, 3 against 0."""
    numeric = ["duration", "amount", "age", "install_rate", "own_res", "sav_acct"]
    kept = df.dropna(subset=[*numeric, "chk_acct", LABEL])
    ind = [F.when(F.col("chk_acct") == lv, 1.0).otherwise(0.0).alias(f"chk_acct_{lv}") for lv in ("1", "2", "3")]
    out = kept.select(KEY, F.col(LABEL).cast("double").alias("label"),
                      *[F.col(c).cast("double").alias(c) for c in numeric], *ind)
    names = numeric + ["chk_acct_1", "chk_acct_2", "chk_acct_3"]
    return VectorAssembler(inputCols=names, outputCol="features").transform(out), names


def logistic_glm(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unpenalised logistic regression of response: coefficients with Wald z and p-values."""
    data, names = _glm_frame(credit(spark, folder))
    glm = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=100, tol=1e-10)
    model = glm.fit(data)
    s = model.summary
    ses = list(s.coefficientStandardErrors)
    est = [model.intercept] + list(model.coefficients)
    se = [ses[-1]] + ses[:-1]
    terms = ["intercept"] + names
    rows = []
    for t, b, e in zip(terms, est, se):
        z = float(b / e) if e else None
        rows.append((t, float(b), float(e), z, float(normal_two_sided(z)) if z is not None else None))
    out = out or scratch_path(spark, "logistic-glm")
    model.transform(data).select(KEY, F.col("prediction").alias("probability")).write.mode("overwrite").parquet(out)
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def _tree_features(exclude: tuple = ()) -> tuple[Pipeline, list[str]]:
    """Feature steps of the tree models, from the application's own columns only.

    A missing number becomes -1, below every real value, and a missing category a level of its own, so
    trees can split on them and no application is left out.
    """
    cat = [c for c in CATEGORICAL if c not in exclude]
    nums = [c for c in TREE_NUMBERS if c not in exclude]
    known = ", ".join(f"coalesce(cast({c} AS double), -1) AS {c}_known" for c in nums)
    fill = SQLTransformer(statement=f"SELECT *, {known} FROM __THIS__")
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
           for c in cat]
    asm = VectorAssembler(inputCols=[*[f"{c}_known" for c in nums], *[f"{c}_idx" for c in cat]], outputCol="features")
    return Pipeline(stages=[fill, *idx, asm]), [*nums, *cat]


def _clean(df: DataFrame) -> DataFrame:
    """All applications with a known response, which becomes ``label``."""
    return df.where(F.col(LABEL).isNotNull()).withColumn("label", F.col(LABEL).cast("double"))


def _stratified(df: DataFrame, p: float) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, written once: fitting reads them many times, and would repeat the split's joins.

    The split has a row for every application, so it is merged with them instead of being broadcast.
    """
    s = prepare.stratified_split(df, KEY, LABEL, p, seed=42).select(KEY, "split")
    j = cut_lineage(df.join(s.hint("merge"), KEY))
    # Every pass of a fit has a task for each partition, which reports to the driver, so there are no more than needed.
    j = j.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-j.count() // FIT_ROWS)))
    return j.where(F.col("split") == "train").drop("split"), j.where(F.col("split") == "test").drop("split")


def _fit_tree(train: DataFrame, criterion: str, weight: str | None = None, folds: int = 10,
              depths: tuple = (3, 5, 7)):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    prep, names = _tree_features()
    tree = DecisionTreeClassifier(impurity=criterion, seed=42, maxBins=64, leafCol="leaf")
    if weight:
        tree.setWeightCol(weight)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    # The features need no response, so they are made once for all folds, and trees read nothing else.
    features = prep.fit(train)
    fold = features.transform(train).select(
        "features", "label", *([weight] if weight else []), F.floor(uniform(7, KEY) * folds).cast("int").alias("fold")).cache()
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid, foldCol="fold", numFolds=folds,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), parallelism=8)
    best = cv.fit(fold).bestModel
    fold.unpersist()
    return PipelineModel(stages=[features, best]), names


def _fit_fixed_tree(train: DataFrame, criterion: str, depth: int):
    prep, names = _tree_features()
    tree = DecisionTreeClassifier(impurity=criterion, seed=42, maxBins=64, leafCol="leaf", maxDepth=depth)
    return Pipeline(stages=[prep, tree]).fit(train), names


def credit_decision_tree(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classification trees at 50/50, 70/30 and 80/20 splits, depth chosen by 10-fold CV; test accuracy."""
    out = out or scratch_path(spark, "credit-decision-tree")
    df = _clean(credit(spark, folder))
    rows = []
    for p in (0.5, 0.7, 0.8):
        train, test = _stratified(df, p)
        # The tree size is chosen by cross-validation of the gini tree; the entropy tree uses it too.
        gini, _ = _fit_tree(train, "gini")
        depth = gini.stages[-1].getMaxDepth()
        for criterion in ("gini", "entropy"):
            model = gini if criterion == "gini" else _fit_fixed_tree(train, criterion, depth)[0]
            tree = model.stages[-1]
            acc = model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")),
                                            F.count(F.lit(1))).first()
            model.write().overwrite().save(f"{out}/tree_p{int(p * 100)}_{criterion}")
            rows.append((p, criterion, float(acc[0]), int(tree.numNodes), int(tree.depth), int(acc[1])))
    return spark.createDataFrame(rows, "p double, criterion string, accuracy double, nodes int, depth int, test_rows bigint")


def cost_sensitive_tree(spark: SparkSession, folder: str, cost_fp: float = 500.0, cost_fn: float = 100.0) -> DataFrame:
    """Trees with and without misclassification costs (500 for approving a bad applicant, 100 for
    rejecting a good one): test confusion cells and total cost per variant."""
    df = _clean(credit(spark, folder)).withColumn(
        "w", F.when(F.col("label") == 0, cost_fp).otherwise(cost_fn))
    train, test = _stratified(df, 0.7)
    out = None
    for variant, weight in (("plain", None), ("cost", "w")):
        prep, _ = _tree_features()
        tree = DecisionTreeClassifier(impurity="gini", seed=42, maxDepth=5, maxBins=64)
        if weight:
            tree.setWeightCol(weight)
        model = Pipeline(stages=[prep, tree]).fit(train)
        pred = model.transform(test).withColumn("predicted", F.col("prediction").cast("int"))
        cells = evaluate.confusion_cells(pred, LABEL, "predicted", [0, 1])
        cost = (F.when((F.col("actual") == 0) & (F.col("predicted") == 1), cost_fp)
                .when((F.col("actual") == 1) & (F.col("predicted") == 0), cost_fn).otherwise(0.0))
        total = cells.agg(F.sum(F.col("count") * cost)).first()[0]
        c = cells.select(F.lit(variant).alias("variant"), "actual", "predicted", "count",
                         F.lit(float(total)).alias("total_cost"))
        out = c if out is None else out.unionByName(c)
    return out


def _debug_rules(debug: str, names: list[str], levels: dict[int, list[str]]) -> list[tuple[list[str], int]]:
    """Leaves of a tree debug string in pre-order, each with its path conditions and prediction."""
    import re

    leaves, path = [], []
    for line in debug.splitlines()[1:]:
        text = line.strip()
        depth = (len(line) - len(line.lstrip())) // 1
        m_if = re.match(r"(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$", text)
        if m_if:
            kind, f, op, val = m_if.groups()
            f = int(f)
            level = depth
            while path and path[-1][0] >= level:
                path.pop()
            name = names[f]
            if op in ("<=", ">"):
                cond = f"{name} {'<' if op == '<=' else '>='} {float(val)}"
            else:
                idx = [int(float(x)) for x in val.strip("{}").split(",") if x.strip()]
                labels = levels.get(f, [])
                chosen = [labels[i] if i < len(labels) else str(i) for i in idx]
                if op == "not in":
                    chosen = [lv for j, lv in enumerate(labels) if j not in idx]
                cond = f"{name} in {{{', '.join(chosen)}}}"
            path.append((level, cond))
        elif text.startswith("Predict:"):
            leaves.append(([c for _, c in path], int(float(text.split(":")[1]))))
    return leaves


def tree_rules(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 70/30 gini tree as one rule per leaf with its support and share of good credit."""
    df = _clean(credit(spark, folder))
    train, _ = _stratified(df, 0.7)
    model, names = _fit_tree(train, "gini")
    indexers = [s for s in model.stages[0].stages if hasattr(s, "labels")]
    n_num = len(names) - len(indexers)
    levels = {n_num + i: list(ix.labels) for i, ix in enumerate(indexers)}
    tree = model.stages[-1]
    leaves = _debug_rules(tree.toDebugString, names, levels)
    counts = model.transform(train).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("support"), F.avg("label").alias("share_good"))
    rules = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(leaves)],
                                  "leaf int, conditions array<string>, prediction int")
    out = out or scratch_path(spark, "tree-rules")
    imp = [(names[i], float(v)) for i, v in enumerate(tree.featureImportances.toArray())]
    spark.createDataFrame(imp, "feature string, importance double").write.mode("overwrite").parquet(out)
    return rules.join(counts, "leaf", "left").select(
        "leaf", "conditions", "prediction", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        "share_good")


def _indicator_frame(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric features plus one 0/1 column per chk_acct and purpose level (rows with a null dropped)."""
    nums = numeric_columns(df, exclude=[KEY, LABEL])
    kept = df.dropna(subset=[*nums, *CATEGORICAL, LABEL])
    levels = {c: sorted(r[0] for r in kept.select(c).distinct().collect()) for c in CATEGORICAL}
    cols = [F.col(c).cast("double").alias(c) for c in nums]
    names = list(nums)
    for c in CATEGORICAL:
        for lv in levels[c]:
            cols.append(F.when(F.col(c) == lv, 1.0).otherwise(0.0).alias(f"{c}={lv}"))
            names.append(f"{c}={lv}")
    out = kept.select(KEY, F.col(LABEL).cast("double").alias("label"), *cols)
    return VectorAssembler(inputCols=names, outputCol="features").transform(out), names


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in a 100-tree classification forest of response."""
    data, names = _indicator_frame(credit(spark, folder))
    model = RandomForestClassifier(numTrees=100, impurity="gini", seed=42, maxDepth=5).fit(data)
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = [(n, float(v) / total) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return df.select("feature", "importance", rank.cast("int").alias("rank"))


def random_forest_models(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree regression forest for amount and classification forest for response, held-out metrics."""
    df = _clean(credit(spark, folder)).dropna()
    split = df.withColumn("_test", uniform(42, KEY) < 0.2)
    train, test = split.where(~F.col("_test")), split.where(F.col("_test"))
    rows = []
    prep, _ = _tree_features(exclude=("amount",))
    reg = Pipeline(stages=[prep, RandomForestRegressor(labelCol="amount", numTrees=100, seed=42)]).fit(train.where("amount is not null"))
    pr = reg.transform(test.where("amount is not null"))
    mse = pr.agg(F.avg((F.col("prediction") - F.col("amount")) ** 2), F.count(F.lit(1))).first()
    mean_train = train.agg(F.avg("amount")).first()[0]
    base = pr.agg(F.avg((F.col("amount") - F.lit(mean_train)) ** 2)).first()[0]
    rows.append(("regression", "mse", float(mse[0]), float(base), int(mse[1])))
    prep2, _ = _tree_features()
    cls = Pipeline(stages=[prep2, RandomForestClassifier(numTrees=100, seed=42)]).fit(train)
    pc = cls.transform(test)
    acc = pc.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")), F.count(F.lit(1))).first()
    major = test.groupBy("label").count().agg(F.max("count")).first()[0]
    rows.append(("classification", "accuracy", float(acc[0]), float(major) / acc[1], int(acc[1])))
    return spark.createDataFrame(rows, "model string, metric string, value double, baseline double, test_rows bigint")


def cross_validated_tuning(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold CV accuracy of the logistic classifier for C in {0.01, 0.1, 1, 10, 100}."""
    data, _ = _glm_frame(credit(spark, folder).dropna())
    data = data.withColumn("fold", F.floor(uniform(seed, KEY) * folds).cast("int")).cache()
    rows = []
    for c in (0.01, 0.1, 1.0, 10.0, 100.0):
        accs = []
        for f in range(folds):
            train, test = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
            n = train.count()
            model = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                                       maxIter=200).fit(train)
            accs.append(model.transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])
        rows.append((c, float(np.mean(accs)), float(np.std(accs, ddof=1))))
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    data.unpersist()
    return spark.createDataFrame([(c, m, s, c == best) for c, m, s in rows],
                                 "c double, mean_accuracy double, std_accuracy double, is_best boolean")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic, tree and forest on one 70/30 stratified split: metrics and the best by accuracy."""
    df = _clean(credit(spark, folder))
    # All models are judged on the same rows: those that the logistic one can score.
    train, test = (part.dropna() for part in _stratified(df, 0.7))
    glm_train, _ = _glm_frame(train)
    glm_test, _ = _glm_frame(test)
    preds = {
        "logistic": LogisticRegression(maxIter=200).fit(glm_train).transform(glm_test),
    }
    preds["tree"] = _fit_tree(train, "gini")[0].transform(test)
    prep2, _ = _tree_features()
    preds["forest"] = Pipeline(stages=[prep2, RandomForestClassifier(numTrees=100, seed=42)]).fit(train).transform(test)
    out = None
    for i, (name, p) in enumerate(preds.items()):
        m = p.groupBy().agg(
            F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
            F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
            F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
            F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        ).withColumn("model", F.lit(name)).withColumn("_order", F.lit(i))
        d = evaluate.diagnostics_from_counts(m, ["model", "_order"])
        out = d if out is None else out.unionByName(d)
    best = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("_order"))) == 1
    return out.select("model", "accuracy", "sensitivity", "specificity", F.col("ppv").alias("precision"), "kappa",
                      best.alias("is_best"))


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit, save (with settings, final loss and feature width), reload and compare predictions."""
    data, names = _glm_frame(credit(spark, folder))
    lr = LogisticRegression(maxIter=100, regParam=0.01)
    model = Pipeline(stages=[lr]).fit(data)
    target = path or scratch_path(spark, "credit-model")
    model.write().overwrite().save(f"{target}/model")
    fitted = model.stages[-1]
    meta = {"settings": {p.name: v for p, v in fitted.extractParamMap().items()},
            "final_loss": float(fitted.summary.objectiveHistory[-1]), "feature_width": len(names)}
    spark.createDataFrame([(json.dumps(meta, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{target}/metadata")
    loaded = PipelineModel.load(f"{target}/model")

    def scored(m, tag):
        return m.transform(data).select(
            KEY, F.col("prediction").cast("int").alias(f"{tag}prediction"),
            vector_to_array("probability")[1].alias(f"{tag}probability"))

    return scored(model, "").join(scored(loaded, "reloaded_"), KEY).select(
        KEY, "prediction", "reloaded_prediction", "probability", "reloaded_probability")


def _c(m: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of m points."""
    if m <= 1:
        return 0.0
    return 2.0 * sum(1.0 / i for i in range(1, int(m))) - 2.0 * (m - 1) / m


def _grow(points: np.ndarray, rng: np.random.Generator, nodes: list) -> int:
    idx = len(nodes)
    nodes.append(None)
    if len(points) <= 1:
        nodes[idx] = (-1, 0.0, -1, -1, len(points))
        return idx
    lo, hi = points.min(0), points.max(0)
    usable = np.where(hi > lo)[0]
    if len(usable) == 0:
        nodes[idx] = (-1, 0.0, -1, -1, len(points))
        return idx
    f = int(rng.choice(usable))
    t = float(rng.uniform(lo[f], hi[f]))
    left = _grow(points[points[:, f] < t], rng, nodes)
    right = _grow(points[points[:, f] >= t], rng, nodes)
    nodes[idx] = (f, t, left, right, len(points))
    return idx


def isolation_forest_outliers(spark: SparkSession, folder: str, trees: int = 100, sample: int = 256,
                              seed: int = 42, share: float = 0.1) -> DataFrame:
    """Isolation forest (Liu et al. 2008): 100 trees on 256 sampled rows, the top 10% flagged.

    Each tree's sample is the rows with the lowest seeded hashes for that tree; trees are grown in
    parallel (one group per tree), the forest (at most trees x 511 nodes) is broadcast, and every row
    is scored in Arrow batches.
    """
    df = credit(spark, folder)
    cols = numeric_columns(df, exclude=[KEY])
    data = df.dropna(subset=cols).select(KEY, *[F.col(c).cast("double").alias(c) for c in cols])
    n = data.count()
    keep = min(1.0, 4.0 * sample / max(n, 1))
    cand = data.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).withColumn(
        "_u", uniform(seed, KEY, "tree")).where(F.col("_u") < keep)
    picked = cand.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_u", KEY))).where(
        F.col("_r") <= sample).drop("_r", "_u")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pts = pdf[cols].to_numpy(dtype=float)
        nodes: list = []
        _grow(pts, np.random.default_rng(seed * 1000 + t), nodes)
        return pd.DataFrame([(t, i, *nd) for i, nd in enumerate(nodes)],
                            columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    forest = picked.groupBy("tree").applyInPandas(
        fit, "tree int, node int, feature int, threshold double, left int, right int, size long").collect()
    by_tree: dict[int, list] = {}
    for r in sorted(forest, key=lambda r: (r["tree"], r["node"])):
        by_tree.setdefault(r["tree"], []).append((r["feature"], r["threshold"], r["left"], r["right"], r["size"]))
    model = spark.sparkContext.broadcast(by_tree)
    cn = _c(min(sample, n)) or 1.0

    def score(batches):
        forest_ = []
        for nodes in model.value.values():
            feature, threshold, left, right, size = map(np.array, zip(*nodes))
            forest_.append((feature, threshold, left, right, np.array([_c(m) for m in size])))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for feature, threshold, left, right, rest in forest_:
                at = np.zeros(len(x), dtype=int)
                # All rows of the batch go down one level at a time.
                while len(rows := np.flatnonzero(feature[at] >= 0)):
                    here = at[rows]
                    at[rows] = np.where(x[rows, feature[here]] < threshold[here], left[here], right[here])
                    total[rows] += 1
                total += rest[at]
            e_h = total / len(forest_)
            yield pd.DataFrame({KEY: pdf[KEY].to_numpy(), "score": np.power(2.0, -e_h / cn)})

    scores = data.mapInPandas(score, f"{KEY} long, score double")
    q = exact_quantiles(scores.select(F.lit(1).alias("_g"), F.col("score").alias("value")), ["_g"], "value",
                        [1.0 - share]).first()
    cut = q["q"] if q else None
    return scores.select(KEY, "score", (F.col("score") >= F.lit(cut)).alias("is_outlier"))


def lof_outliers(spark: SparkSession, folder: str, neighbours: int = 20, share: float = 0.1) -> DataFrame:
    """Local outlier factors of the credit applications over 20 nearest neighbours, the top 10% flagged."""
    df = credit(spark, folder)
    return local_outlier_factors(df, KEY, numeric_columns(df, exclude=[KEY]), neighbours, share)


def gradient_descent_fit(spark: SparkSession, folder: str, steps: int = 100, rate: float = 0.01) -> DataFrame:
    """Full-batch gradient descent for m x + c, m1 x + m2 x^2 + c and tanh(m x + c) with the loss per step.

    The two polynomial models need only fixed moments of (x, y), computed in one pass. The tanh
    model's gradient depends on the parameters, so each of its steps is one aggregation.
    """
    df = credit(spark, folder).where(F.col("duration").isNotNull() & F.col("install_rate").isNotNull())
    xy = df.select((F.col("duration") / 72.0).alias("x"), (F.col("install_rate") / 4.0).alias("y")).cache()
    x, y = F.col("x"), F.col("y")
    mom = xy.agg(*[F.avg(x ** i * y ** j).alias(f"m{i}{j}") for i, j in
                   [(1, 0), (2, 0), (3, 0), (4, 0), (0, 1), (0, 2), (1, 1), (2, 1)]]).first()
    E = {k: mom[k] for k in mom.asDict()}
    rows = []
    m = c = 0.0
    for s in range(1, steps + 1):
        loss = m * m * E["m20"] + c * c + E["m02"] + 2 * m * c * E["m10"] - 2 * m * E["m11"] - 2 * c * E["m01"]
        gm = 2 * (m * E["m20"] + c * E["m10"] - E["m11"])
        gc = 2 * (m * E["m10"] + c - E["m01"])
        m, c = m - rate * gm, c - rate * gc
        rows.append(("linear", s, float(loss), m, None, c))
    m1 = m2 = c = 0.0
    for s in range(1, steps + 1):
        # E[(m1 x + m2 x^2 + c - y)^2] expanded in moments.
        loss = (m1 * m1 * E["m20"] + m2 * m2 * E["m40"] + c * c + E["m02"] + 2 * m1 * m2 * E["m30"]
                + 2 * m1 * c * E["m10"] + 2 * m2 * c * E["m20"] - 2 * m1 * E["m11"] - 2 * m2 * E["m21"]
                - 2 * c * E["m01"])
        g1 = 2 * (m1 * E["m20"] + m2 * E["m30"] + c * E["m10"] - E["m11"])
        g2 = 2 * (m1 * E["m30"] + m2 * E["m40"] + c * E["m20"] - E["m21"])
        gc = 2 * (m1 * E["m10"] + m2 * E["m20"] + c - E["m01"])
        m1, m2, c = m1 - rate * g1, m2 - rate * g2, c - rate * gc
        rows.append(("poly", s, float(loss), m1, m2, c))
    m = c = 0.0
    for s in range(1, steps + 1):
        p = F.tanh(F.lit(m) * x + F.lit(c))
        r = p - y
        dp = 1 - p * p
        g = xy.agg(F.avg(r * r), F.avg(2 * r * dp * x), F.avg(2 * r * dp)).first()
        m, c = m - rate * g[1], c - rate * g[2]
        rows.append(("tanh", s, float(g[0]), m, None, c))
    xy.unpersist()
    return spark.createDataFrame(rows, "model string, step int, loss double, m double, m2 double, c double")
