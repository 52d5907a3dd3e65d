"""Sentence corpus jobs: normalisation, vocabularies, id sequences, TF-IDF, n-gram models,
perplexity and smoothing, text generation, the character model, spelling correction and
naive Bayes text models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.functions import text as tx
from sparkwise.operators import ngram as ng
from sparkwise.operators import prepare
from sparkwise.operators import text as tops
from sparkwise.operators.quantiles import quantile_columns
from sparkwise.session import scratch_path
from sparkwise.sources.tables import read_table

KEY = "sentence_id"
STOP_WORDS = ["a", "an", "and", "in", "is", "it", "of", "on", "or", "the", "to"]
LAMBDAS = [round(0.1 * i, 1) for i in range(1, 21)]


def sentences(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentences")


def normalize_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised sentence, white-space tokens and tokens longer than three characters."""
    return tops.normalize_tokenize(sentences(spark, folder), KEY, "sentence")


def clean_text_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences reduced to lower-case a-z words without stop words."""
    return tops.clean_text(sentences(spark, folder), KEY, "sentence", STOP_WORDS)


def token_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of tokens per sentence."""
    lengths = normalize_tokenize(spark, folder).select(F.lit(1).alias("_g"), F.size("tokens").cast("double").alias("value"))
    mom = lengths.groupBy("_g").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = quantile_columns(lengths, ["_g"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return mom.join(q, "_g").select("count", "mean", "std", "min", "q1", "median", "q3", "max")


def vocabulary_build(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of at most 10,000 ids: 1 for unknown words, then words by frequency."""
    return tops.build_vocabulary(normalize_tokenize(spark, folder), max_id=10000)


def encode_sequences(spark: SparkSession, folder: str, length: int = 20) -> DataFrame:
    """Fixed-length id sequences, cut and zero-padded on the right."""
    toks = normalize_tokenize(spark, folder)
    ids = tops.to_ids(toks, KEY, vocabulary_build(spark, folder))
    return ids.join(toks.select(KEY, F.size("tokens").cast("int").alias("length")), KEY).select(
        KEY, tops.pad_sequences(F.col("ids"), length).alias("ids"), "length")


def next_token_pairs(spark: SparkSession, folder: str, start_id: int = 10000, end_id: int = 10001) -> DataFrame:
    """Input and target id sequences for next-word training, with start and end ids."""
    toks = normalize_tokenize(spark, folder)
    ids = tops.to_ids(toks, KEY, vocabulary_build(spark, folder))
    seq = F.concat(F.array(F.lit(start_id)), F.col("ids"), F.array(F.lit(end_id)))
    n = F.size(seq)
    return ids.select(KEY, F.slice(seq, 1, n - 1).cast("array<int>").alias("input_ids"),
                      F.slice(seq, 2, n - 1).cast("array<int>").alias("target_ids"))


def tfidf_weights(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Unit-length TF-IDF rows over the 1,000 most frequent terms; summed weight per term to ``out``."""
    docs = sentences(spark, folder).select(KEY, tx.terms("sentence").alias("terms"))
    weights, _model = tops.tfidf(docs, KEY, "terms", 1000)
    out = out or scratch_path(spark, "tfidf-weights")
    weights.groupBy("term").agg(F.sum("weight").alias("total_weight")).write.mode("overwrite").parquet(out)
    return weights


def lexicon_sentiment(spark: SparkSession, folder: str, lexicon: DataFrame, out: str | None = None) -> DataFrame:
    """Polarity of each sentence from a supplied (token, polarity) lexicon; corpus summary to ``out``."""
    toks = normalize_tokenize(spark, folder)
    pol = tops.lexicon_polarity(toks, KEY, lexicon)
    out = out or scratch_path(spark, "lexicon-sentiment")
    pol.agg(F.avg("polarity").alias("mean_polarity")).write.mode("overwrite").parquet(f"{out}/mean")
    pol.groupBy("polarity").agg(F.count(F.lit(1)).alias("sentences")).write.mode("overwrite").parquet(
        f"{out}/distribution")
    return pol


def fill_missing_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing age, gender and accents become 'unknown'."""
    return prepare.fill_missing(sentences(spark, folder), {"age": "unknown", "gender": "unknown", "accents": "unknown"})


FILL_MISSING_DEFAULTS_SQL = """
SELECT sentence_id, client_id, sentence, up_votes, down_votes, coalesce(age, 'unknown') AS age,
       coalesce(gender, 'unknown') AS gender, coalesce(accents, 'unknown') AS accents, locale
FROM sentences
"""


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous 70/10/20 train, validation and test ranges in sentence_id order."""
    return prepare.ordered_split(sentences(spark, folder), KEY, 0.7, 0.8)


ORDERED_SPLIT_SQL = """
WITH r AS (SELECT sentence_id, row_number() OVER (ORDER BY sentence_id) - 1 AS pos, count(*) OVER () AS n FROM sentences)
SELECT sentence_id, CASE WHEN pos < floor(0.7 * n) THEN 'train' WHEN pos < floor(0.8 * n) THEN 'validation'
                         ELSE 'test' END AS split
FROM r
"""


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(sentence_id, tokens): maximal runs of letters or digits of the lower-cased sentence."""
    return sentences(spark, folder).select(KEY, tx.word_runs("sentence").alias("tokens"))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return word_tokens(spark, folder).join(ordered_split(spark, folder), KEY)


def ngram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram, bigram and padded trigram counts with conditional probabilities."""
    toks = word_tokens(spark, folder)
    counts = (ng.count_ngrams(toks, "tokens", 1).unionByName(ng.count_ngrams(toks, "tokens", 2))
              .unionByName(ng.count_ngrams(toks, "tokens", 3, pad=True)))
    return ng.with_probabilities(counts)


def _train_counts(parts: DataFrame, splits: tuple[str, ...] = ("train",)) -> tuple[DataFrame, int]:
    train = parts.where(F.col("split").isin(list(splits)))
    counts = ng.count_ngrams(train, "tokens", 1).unionByName(ng.count_ngrams(train, "tokens", 2))
    return counts, 0


def _vocab_size(parts: DataFrame) -> int:
    return parts.where(F.col("split") == "train").select(F.explode("tokens")).distinct().count()


def smoothed_ngram_probs(spark: SparkSession, folder: str, lam: float = 1.0) -> DataFrame:
    """Add-lambda unigram and bigram probabilities from train counts, with the unseen probability."""
    parts = split_tokens(spark, folder)
    counts, _ = _train_counts(parts)
    return ng.smoothed(counts, lam, _vocab_size(parts))


def corpus_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed unigram and bigram perplexity of each split under the train model."""
    parts = split_tokens(spark, folder)
    counts, _ = _train_counts(parts)
    out = None
    for split in ("train", "validation", "test"):
        docs = parts.where(F.col("split") == split)
        for n in (1, 2):
            p = ng.mle_perplexity(ng.scored_grams(docs, "tokens", counts, n)).select(
                F.lit(split).alias("split"), F.col("n").cast("int"), "ngrams", "perplexity")
            out = p if out is None else out.unionByName(p)
    # A split without n-grams still gets its row, with null perplexity.
    grid = spark.createDataFrame([(s, n) for s in ("train", "validation", "test") for n in (1, 2)], "split string, n int")
    return grid.join(out, ["split", "n"], "left").select(
        "split", "n", F.coalesce("ngrams", F.lit(0)).cast("bigint").alias("ngrams"), "perplexity")


def tune_smoothing_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Validation perplexity of add-lambda unigram and bigram models for twenty lambdas."""
    parts = split_tokens(spark, folder)
    counts, _ = _train_counts(parts)
    v = _vocab_size(parts)
    val = parts.where(F.col("split") == "validation")
    grams = ng.scored_grams(val, "tokens", counts, 1).unionByName(ng.scored_grams(val, "tokens", counts, 2))
    grid = ng.lambda_grid_perplexity(grams, LAMBDAS, v)
    # 40 rows: the ranking window is over the grid, not the data.
    best = F.row_number().over(Window.partitionBy("n").orderBy("val_perplexity", "lambda")) == 1
    return grid.select(F.col("n").cast("int"), F.round("lambda", 1).alias("lambda"), "val_perplexity",
                       best.alias("is_best"))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Best lambda on validation, then test perplexity with train plus validation counts."""
    parts = split_tokens(spark, folder)
    v = _vocab_size(parts)
    tuned = tune_smoothing_lambda(spark, folder).where("is_best").collect()
    test = parts.where(F.col("split") == "test")
    full, _ = _train_counts(parts, ("train", "validation"))
    out = []
    for row in sorted(tuned, key=lambda r: r["n"]):
        grams = ng.scored_grams(test, "tokens", full, row["n"])
        ppl = ng.lambda_grid_perplexity(grams, [row["lambda"]], v).first()
        out.append((row["n"], float(row["lambda"]), float(row["val_perplexity"]),
                    float(ppl["val_perplexity"]) if ppl else None))
    return spark.createDataFrame(out, "n int, best_lambda double, val_perplexity double, test_perplexity double")


def generate_text(spark: SparkSession, folder: str, samples: int = 1000, cap: int = 20, seed: int = 42) -> DataFrame:
    """Sentences sampled from the trigram model until the end symbol, a dead end or the cap."""
    toks = word_tokens(spark, folder)
    model = ng.count_ngrams(toks, "tokens", 3, pad=True)
    return ng.sample_sequences(model, samples, cap, seed, spark)


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_tokenize(spark, folder).select(F.explode("tokens").alias("word")).distinct()


def char_trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct word scored by the padded character trigram model of the corpus."""
    occurrences = normalize_tokenize(spark, folder).select(F.explode("tokens").alias("token"))
    model = ng.char_trigram_model(occurrences, "token")
    return ng.char_trigram_scores(distinct_words(spark, folder), model, "word")


def spell_correct(spark: SparkSession, folder: str, min_count: int = 5) -> DataFrame:
    """Rare words corrected to the best-scoring dictionary word one edit away."""
    toks = normalize_tokenize(spark, folder)
    dictionary = tops.token_counts(toks).where(F.col("count") >= min_count).select("token")
    scores = char_trigram_scores(spark, folder)
    return ng.spell_correct(distinct_words(spark, folder), dictionary, scores)


def naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors and add-one smoothed per-word log probabilities of up_votes classes."""
    s = sentences(spark, folder)
    docs = s.select("up_votes", tx.word_runs(tx.normalize("sentence")).alias("tokens"))
    n = docs.count()
    priors = docs.groupBy("up_votes").agg(F.count(F.lit(1)).alias("_rows"))
    occ = docs.select("up_votes", F.explode("tokens").alias("token"))
    counts = occ.groupBy("up_votes", "token").agg(F.count(F.lit(1)).alias("count"))
    class_tot = occ.groupBy("up_votes").agg(F.count(F.lit(1)).alias("_tot"))
    vocab = occ.select("token").distinct()
    v = vocab.count()
    # Every (class, word) cell is part of the model, zero counts included; the classes are the
    # label's values.
    classes = [r["up_votes"] for r in priors.select("up_votes").collect()]
    cells = vocab.select("token", F.explode(F.array(*[F.lit(c) for c in classes])).alias("up_votes"))
    j = cells.join(counts, ["up_votes", "token"], "left").join(priors, "up_votes").join(class_tot, "up_votes", "left")
    c = F.coalesce("count", F.lit(0))
    return j.select(
        F.col("up_votes").cast("int"), "token", c.cast("bigint").alias("count"),
        F.log((c + 1) / (F.coalesce("_tot", F.lit(0)) + F.lit(v))).alias("log_prob"),
        F.log(F.col("_rows") / F.lit(n)).alias("log_prior"),
    )


def topic_model_lda(spark: SparkSession, folder: str, k: int = 5, words: int = 10, vocab: int = 1000,
                    seed: int = 42) -> DataFrame:
    """Five LDA topics of ten words over the sentence corpus, with the model's perplexity bound."""
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizerModel

    docs = sentences(spark, folder).select(KEY, tx.extract_all(F.lower("sentence"), r"[\p{L}\p{N}]{2,}").alias("tokens"))
    counts = tops.token_counts(docs)
    top = counts.orderBy(F.col("count").desc(), F.col("token")).limit(vocab)
    vocabulary = [r["token"] for r in top.collect()]
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="features")
    data = cv.transform(docs).select(KEY, "features")
    model = LDA(k=k, seed=seed, maxIter=20, optimizer="online").fit(data)
    perplexity = float(math.exp(model.logPerplexity(data)))
    topics = model.describeTopics(words)
    vocab_arr = F.array(*[F.lit(w) for w in vocabulary])
    ex = topics.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("r", "t"))
    return ex.select(
        F.col("topic").cast("int"), (F.col("r") + 1).cast("int").alias("rank"),
        F.element_at(vocab_arr, F.col("t.termIndices") + 1).alias("word"), F.col("t.termWeights").alias("weight"),
        F.lit(perplexity).alias("perplexity"),
    )


def vote_text_classifier(spark: SparkSession, folder: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Naive Bayes prediction of up_votes from sentence words, plain and with class undersampling."""
    out = out or scratch_path(spark, "vote-text-classifier")
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    from sparkwise.functions.hashing import uniform

    s = fill_missing_defaults(spark, folder)
    docs = s.select(KEY, F.col("up_votes").cast("double").alias("label"),
                    tx.word_runs(tx.normalize("sentence")).alias("tokens"))
    docs = docs.withColumn("_test", uniform(seed, KEY) < 0.2)
    train, test = docs.where(~F.col("_test")), docs.where(F.col("_test"))
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=2**31 - 1).fit(train)
    rows = []
    for variant in ("plain", "undersampled"):
        t = train if variant == "plain" else train.join(prepare.undersample(train, KEY, "label", seed).select(KEY),
                                                        KEY, "left_semi")
        model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(cv.transform(t))
        cv.write().overwrite().save(f"{out}/vocabulary")
        model.write().overwrite().save(f"{out}/model_{variant}")
        pred = model.transform(cv.transform(test))
        p = pred.select(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        tp = p.where(F.col("label") == F.col("prediction")).groupBy("label").agg(F.count(F.lit(1)).alias("tp"))
        sup = p.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
        prd = p.groupBy(F.col("prediction").alias("label")).agg(F.count(F.lit(1)).alias("pred"))
        j = sup.join(tp, "label", "left").join(prd, "label", "left").na.fill(0, ["tp", "pred"])
        prec = F.when(F.col("pred") == 0, 0.0).otherwise(F.col("tp") / F.col("pred"))
        rec = F.col("tp") / F.col("support")
        f1 = F.when((prec + rec) == 0, 0.0).otherwise(2 * prec * rec / (prec + rec))
        m = j.agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                  (F.sum(prec * F.col("support")) / F.sum("support")).alias("precision"),
                  (F.sum(rec * F.col("support")) / F.sum("support")).alias("recall"),
                  (F.sum(f1 * F.col("support")) / F.sum("support")).alias("f1"),
                  F.sum("support").alias("n")).first()
        rows.append((variant, float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]),
                     int(m["n"])))
    return spark.createDataFrame(rows, "variant string, accuracy double, precision double, recall double, "
                                       "f1 double, test_rows bigint")
