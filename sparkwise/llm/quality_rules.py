"""Learned quality rules: text statistics and an ordered decision list, as Spark expressions only.

``text_statistics`` measures every whole text. ``learn_rules`` finds conjunctions of thresholds that
mark poor texts by sequential covering: a rule is grown condition by condition on one part of the
labelled rows, pruned on another, kept if it is precise there, and the rows it covers are set aside
before the next rule is sought. Every step reads counts per (statistic, bin) that Spark aggregates,
so only a few hundred numbers reach the driver whatever the number of labelled rows.
``rules_column`` turns the list into one conditional expression.

Null and empty texts have no words: all statistics are 0 and they fail the base rule. Documents are
judged row by row, so repeated ids are judged each by its own text. Without labels no rule is learnt
and only the base rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import written
from sparkwise.sources.tables import read_table

SPACE = " \\t\\n\\x0B\\f\\r"
WINDOW = 8

#: Ratios that a rule may test, as SQL over the counts of ``text_statistics``.
RATIOS = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_words": "n_capital_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words": "cast(n_words as double)",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur at least twice, from the words' hashes."""
    starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>")
    )
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted; keep the positions of those with an equal neighbour.
        twice = F.filter(
            ordered,
            lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]),
        )
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return _let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("bigint"),
                lambda total, x: total + x,
            ),
        )

    return _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(
            _let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
        ),
    )


def text_statistics(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Counts of words, characters, symbols and repetitions for every whole text.

    Words are runs without white space; a repeated line holds a word and equals an earlier line.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    split = base.select(
        "doc_id",
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("[!?]")).cast("bigint").alias("n_marks"),
        F.regexp_count("text", F.lit("[A-Z]{3,}")).cast("bigint").alias("n_capital_words"),
        F.length(F.regexp_replace("text", f"[{SPACE}]+", "")).cast("bigint").alias("word_chars"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup")
            ),
        ).alias("lines"),
        _let(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda h: F.struct(
                F.size(h).cast("bigint").alias("n"),
                F.size(F.array_distinct(h)).cast("bigint").alias("distinct"),
                _repeated_words(h).alias("repeat"),
            ),
        ).alias("words"),
    )
    return split.select(
        "doc_id",
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("lines.dup").alias("n_dup_lines"),
        F.col("words.repeat").alias("n_repeat_words"),
        "n_marks",
        "n_capital_words",
        F.col("words.distinct").alias("n_distinct_words"),
        F.col("lines.n").alias("n_lines"),
    )


@dataclass(frozen=True)
class Condition:
    """``statistic > cut`` or ``statistic <= cut``."""

    statistic: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(RATIOS[self.statistic])
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _with_bins(rows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Add ``bins``: for every statistic (in the order of ``cuts``), how many cut points its value exceeds."""
    def code(name: str) -> Column:
        value = F.expr(RATIOS[name])
        return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts[name]]), lambda c: value > c))

    return rows.withColumn("bins", F.array(*map(code, cuts)))


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """(poor, good) rows per statistic and bin."""
    counted = (
        rows.select("poor", F.posexplode("bins").alias("at", "bin"))
        .groupBy("at", "bin")
        .agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good"))
    )
    names = list(cuts)
    return {(names[r["at"]], r["bin"]): (r["poor"], r["good"]) for r in counted.collect()}


def _best_condition(counts, cuts, poor: int, good: int) -> tuple[float, Condition] | None:
    """The condition with the largest gain: poor rows kept, weighted by the rise in log precision."""
    from math import log2

    before = log2((poor + 1) / (poor + good + 2))
    best = None
    for name, at in cuts.items():
        p = g = 0
        for b, cut in enumerate(at):
            dp, dg = counts.get((name, b), (0, 0))
            p, g = p + dp, g + dg
            for above, kp, kg in ((False, p, g), (True, poor - p, good - g)):
                gain = kp * (log2((kp + 1) / (kp + kg + 2)) - before)
                if kp and kg < good and (best is None or gain > best[0] + 1e-9):
                    best = gain, Condition(name, above, cut)
    return best if best and best[0] > 0 else None


def learn_rules(
    rows: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    cut_points: int = 24,
) -> list[Rule]:
    """An ordered list of rules that mark poor rows, from statistics with a 0/1 column ``good``.

    Two thirds of the rows (by hash of the id) grow the rules, the others prune them. A rule enters
    the list if at least ``min_precision`` of the pruning rows it covers are poor.
    """
    counts_only = rows.select(
        *[c for c in rows.columns if c not in ("poor", "prune", "bins")],
        (1 - F.col("good")).alias("poor"),
        (F.xxhash64("doc_id") % 3 == 0).alias("prune"),
    )
    table = written(counts_only, "labelled-statistics").persist()
    try:
        grid = [i / cut_points for i in range(1, cut_points)]
        values = table.select(*[F.expr(sql).alias(n) for n, sql in RATIOS.items()])
        poor_values = table.where("poor = 1").select(*[F.expr(sql).alias(n) for n, sql in RATIOS.items()])
        # Cut points from all rows and from the poor ones: a rare fault still gets its own thresholds.
        cuts = {
            n: sorted({*a, *b})
            for n, a, b in zip(
                RATIOS,
                values.approxQuantile(list(RATIOS), grid, 0.002),
                poor_values.approxQuantile(list(RATIOS), grid, 0.002),
            )
        }
        rules: list[Rule] = []
        left = _with_bins(table, cuts)
        for _ in range(max_rules):
            grow, rule = left.where(~F.col("prune")), ()
            while len(rule) < max_conditions:
                counts = _counts(grow.where(_covers(rule)), cuts)
                one = [v for (n, _), v in counts.items() if n == "words"]
                poor, good = sum(v[0] for v in one), sum(v[1] for v in one)
                found = _best_condition(counts, cuts, poor, good) if poor and good else None
                if found is None:
                    break
                rule = (*rule, found[1])
            if not rule:
                break
            # Prune: the shortest beginning of the rule with the best (poor - good) / covered.
            held = left.where("prune").agg(
                *[
                    F.sum(F.when(_covers(rule[: k + 1]), value).otherwise(0))
                    for k in range(len(rule))
                    for value in (F.col("poor"), 1 - F.col("poor"))
                ]
            )
            held = [x or 0 for x in held.first()]
            worth = [(p - g) / max(p + g, 1) for p, g in zip(held[::2], held[1::2])]
            k = worth.index(max(worth))
            poor, good = held[2 * k], held[2 * k + 1]
            if not poor or poor / (poor + good) < min_precision:
                break
            rules.append(rule[: k + 1])
            left = left.where(~_covers(rule[: k + 1]))
        return rules
    finally:
        table.unpersist()


def rules_column(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that marks the row as poor, null if none does."""
    out = None
    for number, rule in enumerate(rules, 1):
        out = F.when(_covers(rule), number) if out is None else out.when(_covers(rule), number)
    return F.lit(None).cast("int") if out is None else out


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Statistics of every document with ``base_failed``, the rule that marks it and ``kept``."""
    stats = written(text_statistics(docs, text), "text-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    rules = learn_rules(stats.join(known, "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        stats.withColumn("base_failed", failed)
        .withColumn("rule", rules_column(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``documents`` by the base rule and by rules learnt from ``labels``."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
