"""Model evaluation: confusion matrices, classification reports, binary diagnostics, error metrics,
ROC and cost-based cutoff selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.windows import global_rank, running_sum


def confusion_cells(df: DataFrame, actual: str, predicted: str, classes: Sequence[int]) -> DataFrame:
    """(actual, predicted, count) for every pair of ``classes``, zero cells included."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cls = F.array(*[F.lit(c) for c in classes])
    spark = df.sparkSession
    grid = spark.range(1).select(F.explode(cls).alias("actual")).select(
        "actual", F.explode(cls).alias("predicted")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows (0/0 is 0)."""
    tp = cells.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("c"), F.col("count").alias("tp"))
    pred = cells.groupBy(F.col("predicted").alias("c")).agg(F.sum("count").alias("pred"))
    act = cells.groupBy(F.col("actual").alias("c")).agg(F.sum("count").alias("support"))
    per = tp.join(pred, "c").join(act, "c")
    prec = F.when(F.col("pred") == 0, 0.0).otherwise(F.col("tp") / F.col("pred"))
    rec = F.when(F.col("support") == 0, 0.0).otherwise(F.col("tp") / F.col("support"))
    per = per.withColumn("precision", prec).withColumn("recall", rec)
    per = per.withColumn(
        "f1", F.when((F.col("precision") + F.col("recall")) == 0, 0.0).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    )
    classes = per.select(F.col("c").cast("string").alias("class"), "precision", "recall", "f1",
                         F.col("support").cast("bigint"))
    tot = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.when(F.col("n") == 0, 0.0).otherwise(F.col("correct") / F.col("n"))

    def w(c: str):
        return F.when(F.col("n") == 0, 0.0).otherwise(F.col(c) / F.col("n"))

    summary = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), w("wp").alias("precision"), w("wr").alias("recall"),
                 w("wf").alias("f1"), F.col("n").cast("bigint").alias("support")),
    )).alias("s")).select("s.*")
    return classes.unionByName(summary)


def binary_diagnostics(df: DataFrame, actual: str, predicted: str, positives: Sequence[int]) -> DataFrame:
    """Accuracy, sensitivity, specificity, PPV, NPV and Cohen's kappa per named positive label."""
    counts = df.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("k"))
    rows = counts.select(F.explode(F.array(*[F.lit(p) for p in positives])).alias("positive"), "a", "p", "k")
    pos_a = F.col("a") == F.col("positive")
    pos_p = F.col("p") == F.col("positive")
    m = rows.groupBy("positive").agg(
        F.sum(F.when(pos_a & pos_p, F.col("k")).otherwise(0)).alias("tp"),
        F.sum(F.when(~pos_a & pos_p, F.col("k")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos_a & ~pos_p, F.col("k")).otherwise(0)).alias("tn"),
        F.sum(F.when(pos_a & ~pos_p, F.col("k")).otherwise(0)).alias("fn"),
    )
    return diagnostics_from_counts(m, ["positive"]).withColumn("positive", F.col("positive").cast("int"))


def _div(a, b):
    return F.when(b == 0, F.lit(None)).otherwise(a / b)


def diagnostics_from_counts(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    acc = _div(tp + tn, n)
    pe = _div((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn), n * n)
    return m.select(
        *keys,
        acc.alias("accuracy"), _div(tp, tp + fn).alias("sensitivity"), _div(tn, tn + fp).alias("specificity"),
        _div(tp, tp + fp).alias("ppv"), _div(tn, tn + fn).alias("npv"), _div(acc - pe, 1 - pe).alias("kappa"),
    )


def regression_error(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Mean squared error, its root and the row count over rows with a truth value."""
    d = F.col(truth) - F.col(prediction)
    return df.where(F.col(truth).isNotNull()).agg(
        F.avg(d * d).alias("mse"), F.count(F.lit(1)).alias("n")
    ).select("mse", F.sqrt("mse").alias("rmse"), F.col("n").cast("bigint"))


def roc_curve(df: DataFrame, label: str, score: str, positive: int = 1) -> DataFrame:
    """ROC over midpoint cutoffs between distinct scores plus -inf and +inf, the best cutoff and AUC.

    Counts per distinct score, cumulative counts from parallel running sums, and the next distinct
    score from a join on exact score positions: no step holds all scores in one task.
    """
    per = df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == positive).alias("_p"), F.count_if(F.col(label) != positive).alias("_n")
    )
    tot = per.agg(F.sum("_p").alias("P"), F.sum("_n").alias("N")).first()
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    cum = running_sum(per, ["s"], ["_p", "_n"], ["_cp", "_cn"])
    ranked = global_rank(cum, ["s"], "_r")
    nxt = ranked.select((F.col("_r") - 1).alias("_r"), F.col("s").alias("_next"))
    mids = ranked.join(nxt, "_r", "inner").select(
        ((F.col("s") + F.col("_next")) / 2).alias("cutoff"),
        ((F.lit(P) - F.col("_cp")) / F.lit(P)).alias("sensitivity"),
        (F.col("_cn") / F.lit(N)).alias("specificity"),
    )
    spark = df.sparkSession
    ends = spark.createDataFrame(
        [(float("-inf"), 1.0, 0.0), (float("inf"), 0.0, 1.0)], "cutoff double, sensitivity double, specificity double"
    )
    curve = mids.unionByName(ends)
    auc = cum.select(F.sum(F.col("_p") * (F.col("_cn") - F.col("_n") + 0.5 * F.col("_n"))).alias("a")).first()["a"]
    auc = float(auc) / (P * N) if P and N else None
    best = curve.orderBy((F.col("sensitivity") + F.col("specificity")).desc(), F.col("cutoff").asc()).first()
    return curve.select(
        "cutoff", "sensitivity", "specificity", (F.col("cutoff") == F.lit(best["cutoff"])).alias("is_best"),
        F.lit(auc).cast("double").alias("auc"),
    )


def cost_curve(df: DataFrame, label: str, score: str, fp_cost: float = 4.0, fn_cost: float = 1.0,
               steps: int = 100, positive: int = 1) -> DataFrame:
    """Cost fp_cost x FP + fn_cost x FN at cutoffs 0, 1/steps, ..., 1; the first minimum is best.

    A score s is predicted positive at the cutoffs t_i = i / steps below it. Rows are reduced to
    counts per k(s), the number of cutoffs strictly below s (at most steps + 2 groups); FP and FN at
    every cutoff are then running sums over that fixed-size table.
    """
    s = F.col(score).cast("double")
    k0 = F.ceil(s * steps)
    k = k0 - F.when((k0 - 1) / F.lit(float(steps)) >= s, 1).otherwise(0) + F.when(k0 / F.lit(float(steps)) < s, 1).otherwise(0)
    k = F.least(F.greatest(k, F.lit(0)), F.lit(steps + 1))
    per = df.where(F.col(score).isNotNull()).groupBy(k.alias("k")).agg(
        F.count_if(F.col(label) == positive).alias("_p"), F.count_if(F.col(label) != positive).alias("_n")
    )
    spark = df.sparkSession
    grid = spark.range(steps + 2).select(F.col("id").alias("k"))
    full = grid.join(per, "k", "left").na.fill(0, ["_p", "_n"])
    # The table has steps + 2 rows, so ordered windows over it are cheap.
    w_up = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_down = Window.orderBy("k").rowsBetween(1, Window.unboundedFollowing)
    cum = full.select(
        "k",
        F.coalesce(F.sum("_n").over(w_down), F.lit(0)).alias("fp"),
        F.sum("_p").over(w_up).alias("fn"),
    ).where(F.col("k") <= steps)
    out = cum.select((F.col("k") / F.lit(float(steps))).alias("t"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint"),
                     (F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")).cast("bigint").alias("cost"))
    best = F.row_number().over(Window.orderBy(F.col("cost").asc(), F.col("t").asc())) == 1
    return out.select("t", "fp", "fn", "cost", best.alias("is_best"))
