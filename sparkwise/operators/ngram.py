"""N-gram language models as tables: counts, conditional probabilities, add-lambda smoothing,
perplexity, sampling, a character trigram model and one-edit spelling correction.

A model is a table (n, context array<string>, token, count); contexts of unigrams are empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.functions.hashing import uniform
from sparkwise.session import cut_lineage

START, END = "<s>", "</s>"
UNSEEN_PROB = 1e-6


def ngrams(tokens: Column, n: int) -> Column:
    """Array of structs (context, token) for every n-gram of a token array (none when too short)."""
    size = F.size(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.struct(F.slice(tokens, i + 1, n - 1).alias("context"), F.element_at(tokens, i + n).alias("token")),
    )
    empty = F.array().cast("array<struct<context:array<string>,token:string>>")
    return F.when(size >= n, grams).otherwise(empty)


def unigrams(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.struct(F.array().cast("array<string>").alias("context"), t.alias("token")))


def padded(tokens: Column, n: int) -> Column:
    """Tokens with n - 1 start symbols before and one end symbol after."""
    return F.concat(F.array_repeat(F.lit(START), n - 1), tokens, F.array(F.lit(END)))


def gram_column(tokens: Column, n: int, pad: bool = False) -> Column:
    if n == 1:
        return unigrams(tokens)
    return ngrams(padded(tokens, n) if pad else tokens, n)


def count_ngrams(docs: DataFrame, tokens: str, n: int, pad: bool = False) -> DataFrame:
    """(n, context, token, count) over every document (repeats count each time)."""
    g = docs.select(F.explode(gram_column(F.col(tokens), n, pad)).alias("g")).select("g.*")
    return g.groupBy("context", "token").agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(n).cast("int").alias("n"), "context", "token", "count"
    )


def with_probabilities(counts: DataFrame) -> DataFrame:
    """Adds prob = count / total count of the (n, context); totals are aggregated then joined back."""
    totals = counts.groupBy("n", "context").agg(F.sum("count").alias("_total"))
    return counts.join(totals, ["n", "context"]).withColumn("prob", F.col("count") / F.col("_total")).drop("_total")


def context_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("n", "context").agg(F.sum("count").alias("n_context"))


def smoothed(counts: DataFrame, lam: float, vocab_size: int) -> DataFrame:
    """(c + lambda) / (N_context + lambda V) for seen n-grams, and the unseen probability per context."""
    j = counts.join(context_totals(counts), ["n", "context"])
    denom = F.col("n_context") + F.lit(lam * vocab_size)
    return j.select("n", "context", "token", "count", ((F.col("count") + lam) / denom).alias("prob"),
                    (F.lit(lam) / denom).alias("unseen_prob"))


def scored_grams(eval_docs: DataFrame, tokens: str, train_counts: DataFrame, n: int) -> DataFrame:
    """Distinct evaluation n-grams with their multiplicity m, train count c and context total N."""
    ev = count_ngrams(eval_docs, tokens, n).withColumnRenamed("count", "m")
    tc = train_counts.where(F.col("n") == n)
    tot = context_totals(tc)
    return (ev.join(tc.select("n", "context", "token", F.col("count").alias("c")), ["n", "context", "token"], "left")
            .join(tot, ["n", "context"], "left")
            .select("n", "context", "token", "m", F.coalesce("c", F.lit(0)).alias("c"),
                    F.coalesce("n_context", F.lit(0)).alias("n_context")))


def mle_perplexity(grams: DataFrame) -> DataFrame:
    """exp(-mean ln P) with P = c / N, and 1e-6 for unseen n-grams or contexts; per n."""
    p = F.when((F.col("c") > 0) & (F.col("n_context") > 0), F.col("c") / F.col("n_context")).otherwise(F.lit(UNSEEN_PROB))
    return grams.groupBy("n").agg(
        F.sum("m").alias("ngrams"), (F.sum(F.col("m") * F.log(p)) / F.sum("m")).alias("_mean_ln")
    ).select("n", F.col("ngrams").cast("bigint"), F.exp(-F.col("_mean_ln")).alias("perplexity"))


def lambda_grid_perplexity(grams: DataFrame, lambdas: Sequence[float], vocab_size: int) -> DataFrame:
    """Add-lambda perplexity for every lambda of a fixed grid, from one join of the counts."""
    ex = grams.select("*", F.explode(F.array(*[F.lit(float(x)) for x in lambdas])).alias("lambda"))
    p = (F.col("c") + F.col("lambda")) / (F.col("n_context") + F.col("lambda") * F.lit(float(vocab_size)))
    return ex.groupBy("n", "lambda").agg(
        F.exp(-F.sum(F.col("m") * F.log(p)) / F.sum("m")).alias("val_perplexity")
    )


def sample_sequences(model: DataFrame, samples: int, cap: int, seed: int, spark) -> DataFrame:
    """Weighted next-token sampling from a trigram model table (context [a, b], token, count).

    Every context's tokens get cumulative count ranges. A sample draws an integer r in
    [0, total) and takes the token whose range holds r. To keep that lookup an equi-join, the ranges
    are cut into blocks of width total / tokens of the context, so each block overlaps about two
    tokens however skewed the context is. Each step sends the samples' contexts to the model, which is
    never shuffled again; lineage is cut between steps.
    """
    m = model.select(F.element_at("context", 1).alias("a"), F.element_at("context", 2).alias("b"), "token", "count")
    w = Window.partitionBy("a", "b").orderBy("token").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ctx = Window.partitionBy("a", "b")
    ranged = m.select(
        "a", "b", "token", (F.sum("count").over(w) - F.col("count")).alias("lo"), F.sum("count").over(w).alias("hi"),
        F.sum("count").over(ctx).alias("total"), F.count(F.lit(1)).over(ctx).alias("k"),
    ).withColumn("width", F.greatest(F.lit(1), F.floor(F.col("total") / F.col("k"))))
    blocks = ranged.select(
        "a", "b", "token", "lo", "hi", "total", "width",
        F.explode(F.sequence(F.floor(F.col("lo") / F.col("width")), F.floor((F.col("hi") - 1) / F.col("width")))).alias("block"),
    )
    blocks = cut_lineage(blocks)
    state = spark.range(samples).select(
        F.col("id").cast("int").alias("sample_id"), F.lit(START).alias("a"), F.lit(START).alias("b"),
        F.array().cast("array<string>").alias("tokens"), F.lit(None).cast("string").alias("stop"),
    )
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for step in range(cap + 1):
        active = state.where(F.col("stop").isNull())
        done = state.where(F.col("stop").isNotNull())
        if step == cap:
            state = done.unionByName(active.withColumn("stop", F.lit("cap")))
            break
        # At most one context for each sample.
        near = blocks.join(F.broadcast(active.select("a", "b").distinct()), ["a", "b"], "left_semi")
        totals = near.select("a", "b", "total", "width").distinct()
        j = active.join(totals, ["a", "b"], "left")
        r = F.floor(uniform(seed, "sample_id", stream=step) * F.col("total")).cast("long")
        j = j.withColumn("_r", r).withColumn("block", F.floor(F.col("_r") / F.col("width")))
        picked = j.join(near.select("a", "b", "block", "token", "lo", "hi"), ["a", "b", "block"], "left").where(
            F.col("token").isNull() | ((F.col("lo") <= F.col("_r")) & (F.col("_r") < F.col("hi")))
        )
        nxt = picked.select(
            "sample_id",
            F.when(F.col("token").isNull(), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.when(F.col("token").isNull(), F.col("b")).otherwise(F.col("token")).alias("b"),
            F.when(F.col("token").isNull() | (F.col("token") == END), F.col("tokens"))
            .otherwise(F.concat("tokens", F.array("token"))).alias("tokens"),
            F.when(F.col("total").isNull(), "dead_end").when(F.col("token") == END, "end").alias("stop"),
        )
        # A union adds the partitions of both inputs; coalescing keeps the count fixed across steps.
        state = cut_lineage(done.unionByName(nxt).coalesce(parts))
    return state.select("sample_id", "tokens", "stop")


def char_trigram_model(words: DataFrame, token: str = "token") -> DataFrame:
    """(a, b, c, logp): ln P(c | ab) over every occurrence padded as '^^' + token + '$'."""
    chars = F.regexp_extract_all(F.concat(F.lit("^^"), F.col(token), F.lit("$")), F.lit("(?s)."), 0)
    g = words.select(F.explode(ngrams(chars, 3)).alias("g")).select(
        F.element_at("g.context", 1).alias("a"), F.element_at("g.context", 2).alias("b"), F.col("g.token").alias("c"))
    counts = g.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("_n"))
    tot = counts.groupBy("a", "b").agg(F.sum("_n").alias("_t"))
    return counts.join(tot, ["a", "b"]).select("a", "b", "c", F.log(F.col("_n") / F.col("_t")).alias("logp"))


def char_trigram_scores(words: DataFrame, model: DataFrame, word: str = "word") -> DataFrame:
    """score and log_score of each word: the product of its padded trigram probabilities (1e-6 unseen)."""
    chars = F.regexp_extract_all(F.concat(F.lit("^^"), F.col(word), F.lit("$")), F.lit("(?s)."), 0)
    g = words.select(word, F.explode(ngrams(chars, 3)).alias("g")).select(
        word, F.element_at("g.context", 1).alias("a"), F.element_at("g.context", 2).alias("b"), F.col("g.token").alias("c"))
    j = g.join(model, ["a", "b", "c"], "left")
    agg = j.groupBy(word).agg(F.sum(F.coalesce("logp", F.lit(math.log(UNSEEN_PROB)))).alias("log_score"))
    return agg.select(word, F.exp("log_score").alias("score"), "log_score")


LETTERS = "abcdefghijklmnopqrstuvwxyz"


def one_edit_candidates(word: str) -> Column:
    """Every string one delete, adjacent swap, replacement or insertion (letters a-z) away from ``word``."""
    letters = "array(" + ", ".join(f"'{c}'" for c in LETTERS) + ")"
    w = word
    return F.expr(f"""concat(
      if(char_length({w}) >= 1,
         transform(sequence(0, char_length({w}) - 1), i -> concat(substring({w}, 1, i), substring({w}, i + 2))),
         array()),
      if(char_length({w}) >= 2,
         transform(sequence(0, char_length({w}) - 2),
                   i -> concat(substring({w}, 1, i), substring({w}, i + 2, 1), substring({w}, i + 1, 1), substring({w}, i + 3))),
         array()),
      if(char_length({w}) >= 1,
         flatten(transform(sequence(0, char_length({w}) - 1),
                 i -> transform({letters}, c -> concat(substring({w}, 1, i), c, substring({w}, i + 2))))),
         array()),
      flatten(transform(sequence(0, char_length({w})),
              i -> transform({letters}, c -> concat(substring({w}, 1, i), c, substring({w}, i + 1)))))
    )""")


def spell_correct(words: DataFrame, dictionary: DataFrame, scores: DataFrame) -> DataFrame:
    """(word, correction, changed): the best-scoring dictionary word one edit away, ties by word.

    Dictionary words and words without a candidate stay unchanged. Candidates are generated per
    word (about 54 per character) and matched to the dictionary with a join.
    """
    known = dictionary.select(F.col("token").alias("word")).withColumn("_known", F.lit(True))
    tagged = words.select("word").join(known, "word", "left")
    unknown = tagged.where(F.col("_known").isNull()).select("word")
    cands = unknown.select("word", F.explode(one_edit_candidates("word")).alias("candidate")).distinct()
    hits = cands.join(dictionary.select(F.col("token").alias("candidate")), "candidate", "inner")
    scored = hits.join(scores.select(F.col("word").alias("candidate"), "log_score"), "candidate", "left")
    best = scored.groupBy("word").agg(F.max(F.coalesce("log_score", F.lit(float("-inf")))).alias("_best"))
    # Among equal best scores the smallest word wins.
    top = scored.join(best.select("word", "_best"), "word").where(
        F.coalesce("log_score", F.lit(float("-inf"))) == F.col("_best")
    ).groupBy("word").agg(F.min("candidate").alias("_corr"))
    out = tagged.join(top, "word", "left")
    corr = F.coalesce("_corr", F.col("word"))
    return out.select("word", corr.alias("correction"), (corr != F.col("word")).alias("changed"))
