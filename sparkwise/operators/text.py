"""Text operators: normalisation, cleaning, vocabularies, id sequences, TF-IDF, lexicon polarity,
chunking, lead sentences, paragraph extraction and reply parsing.

Everything runs as JVM expressions (regular expressions and array functions); vocabularies and
lexicons are tables joined to the exploded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.functions import text as tx
from sparkwise.operators.windows import top_k


def normalize_tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """normalized text, white-space tokens and tokens longer than three code points."""
    norm = tx.normalize(text)
    tokens = tx.split_on_space(norm)
    return df.select(
        key, norm.alias("normalized"), tokens.alias("tokens"),
        F.filter(tokens, lambda t: F.char_length(t) > 3).alias("long_tokens"),
    )


def clean_text(df: DataFrame, key: str, text: str, stop_words: Sequence[str]) -> DataFrame:
    """Lower-case, keep ASCII a-z and white space, drop stop words, rejoin with single spaces."""
    kept = F.regexp_replace(F.lower(F.col(text)), r"[^a-z\s\p{Z}\u0085]", "")
    words = F.filter(tx.split_on_space(kept), lambda w: ~w.isin(list(stop_words)))
    return df.select(key, F.coalesce(F.array_join(words, " "), F.lit("")).alias("cleaned"))


def token_counts(tokens: DataFrame, column: str = "tokens") -> DataFrame:
    """(token, count) over every token occurrence (a partial aggregation per token)."""
    return tokens.select(F.explode(column).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def build_vocabulary(tokens: DataFrame, max_id: int = 10000, column: str = "tokens") -> DataFrame:
    """(id, token, count): id 1 is '<OOV>', then words by count (ties by token) from id 2, ids < max_id."""
    counts = token_counts(tokens, column)
    top = top_k(counts, [F.col("count").desc(), F.col("token").asc()], max_id - 2, "_r")
    words = top.select((F.col("_r") + 1).cast("int").alias("id"), "token", F.col("count").cast("bigint"))
    oov = tokens.sparkSession.createDataFrame([(1, "<OOV>", None)], "id int, token string, count bigint")
    return oov.unionByName(words)


def to_ids(tokens: DataFrame, key: str, vocabulary: DataFrame, unknown: int = 1, column: str = "tokens") -> DataFrame:
    """(key, ids): each token's vocabulary id in order, ``unknown`` for tokens not in the vocabulary.

    The vocabulary has at most a fixed number of ids, so it is broadcast to the exploded tokens.
    """
    pos = tokens.select(key, F.posexplode(column).alias("_pos", "token"))
    vocab = F.broadcast(vocabulary.where(F.col("token") != "<OOV>").select("token", "id"))
    ided = pos.join(vocab, "token", "left").select(key, "_pos", F.coalesce("id", F.lit(unknown)).alias("id"))
    seqs = ided.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "id"))).alias("_s"))
    out = tokens.select(key).join(seqs, key, "left")
    return out.select(key, F.coalesce(F.transform("_s", lambda s: s["id"]), F.array().cast("array<int>"))
                      .cast("array<int>").alias("ids"))


def pad_sequences(ids: Column, length: int) -> Column:
    """The first ``length`` ids, zero-padded on the right to ``length``."""
    cut = F.slice(ids, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(0), F.lit(length) - F.size(cut))).cast("array<int>")


def tfidf(docs: DataFrame, key: str, terms_col: str = "terms", max_terms: int = 1000,
          vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """TF-IDF over the top ``max_terms`` terms; rows scaled to unit length.

    Returns (weights (key, term, weight), model (term, idf)). idf = ln((1 + n) / (1 + df)) + 1.
    Passing a fitted ``vocabulary`` model (term, idf) applies it to new documents.
    """
    occ = docs.select(key, F.explode(terms_col).alias("term"))
    tf = occ.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    if vocabulary is None:
        n = docs.count()
        totals = tf.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("_df"))
        vocab = top_k(totals, [F.col("_total").desc(), F.col("term").asc()], max_terms, "_r")
        model = vocab.select("term", (F.log((1.0 + n) / (1.0 + F.col("_df"))) + 1.0).alias("idf"))
    else:
        model = vocabulary
    # The model has at most ``max_terms`` rows.
    raw = tf.join(F.broadcast(model), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    weights = raw.join(norms, key).select(key, "term", (F.col("_w") / F.col("_norm")).alias("weight"))
    return weights.where(F.col("weight") > 0), model


def lexicon_polarity(tokens: DataFrame, key: str, lexicon: DataFrame, column: str = "tokens") -> DataFrame:
    """(key, matched, polarity): tokens found in the lexicon (repeats count) and their mean polarity."""
    occ = tokens.select(key, F.explode(column).alias("token")).withColumn("token", F.lower("token"))
    lex = lexicon.select(F.lower("token").alias("token"), "polarity")
    hits = occ.join(lex, "token", "inner").groupBy(key).agg(
        F.count(F.lit(1)).alias("_m"), F.avg("polarity").alias("_p")
    )
    out = tokens.select(key).join(hits, key, "left")
    return out.select(key, F.coalesce("_m", F.lit(0)).cast("int").alias("matched"),
                      F.coalesce("_p", F.lit(0.0)).alias("polarity"))


def chunk_text(df: DataFrame, key: str, text: str, size: int = 500) -> DataFrame:
    """Consecutive ``size``-code-point pieces; null or empty text gives none."""
    n = F.char_length(F.col(text))
    starts = F.when(n > 0, F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    return df.select(key, text, F.explode(starts).alias("chunk_index")).select(
        key, F.col("chunk_index").cast("int"),
        F.expr(f"substring({text}, chunk_index * {size} + 1, {size})").alias("chunk"),
    )


# A sentence ends at '.', '!' or '?' followed by white space or the end of the text.
SENTENCE = r"(?s).+?(?:[.!?](?=[\s\p{Z}]|$)|$)"


def lead_sentences(df: DataFrame, key: str, text: str, count: int = 3) -> DataFrame:
    """The first ``count`` trimmed sentences joined by spaces, and the number of sentences."""
    present = df.where(F.col(text).isNotNull() & (F.col(text) != ""))
    parts = F.filter(F.transform(F.regexp_extract_all(F.col(text), F.lit(SENTENCE), 0), lambda s: tx.strip_space(s)),
                     lambda s: s != "")
    return present.select(
        key, F.array_join(F.slice(parts, 1, count), " ").alias("summary"), F.size(parts).cast("int").alias("sentences")
    )


def parse_replies(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Reply lines: 'key: value' fields, other lines as text with a leading 'Q:' removed."""
    lines = F.filter(F.transform(F.split(F.col(text), r"\r\n|\r|\n"), lambda s: tx.strip_space(s)), lambda s: s != "")
    ex = df.select(*keys, F.posexplode(lines).alias("_i", "line"))
    field = r"^([^:\r\n]{1,40}):[ ]*(.*)$"
    is_field = F.col("line").rlike(field)
    return ex.select(
        *keys, (F.col("_i") + 1).cast("int").alias("line_no"),
        F.when(is_field, "field").otherwise("text").alias("kind"),
        F.when(is_field, tx.strip_space(F.regexp_extract("line", field, 1))).alias("key"),
        F.when(is_field, tx.strip_space(F.regexp_extract("line", field, 2))).otherwise(
            tx.strip_space(F.regexp_replace("line", r"^Q:", ""))).alias("value"),
    )


def extract_paragraphs(df: DataFrame, key: str, html: str) -> DataFrame:
    """Paragraph text of each HTML page: scripts, styles and comments removed, tags stripped,
    entities decoded and white space collapsed; pages without paragraph text are dropped."""
    h = F.col(html)
    h = F.regexp_replace(h, r"(?is)<!--.*?-->", "")
    h = F.regexp_replace(h, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    h = F.regexp_replace(h, r"(?is)</body\s*>.*$", "")
    paras = F.regexp_extract_all(h, F.lit(r"(?is)<p(?:\s[^>]*)?>(.*?)(?=<p(?:\s[^>]*)?>|</p\s*>|$)"), 1)
    cleaned = F.transform(paras, lambda p: _collapse(decode_entities(F.regexp_replace(p, r"(?s)<[^>]*>", ""))))
    kept = F.filter(cleaned, lambda p: p != "")
    out = df.select(key, "url", kept.alias("_p"))
    return out.select(key, "url", F.array_join("_p", " ").alias("text"), F.size("_p").cast("int").alias("paragraphs")) \
        .where(F.col("text") != "")


def _collapse(c: Column) -> Column:
    return tx.strip_space(F.regexp_replace(c, r"[\s\p{Z}\u0085]+", " "))


def decode_entities(c: Column) -> Column:
    """Decode every HTML character reference once: named, decimal and hexadecimal."""
    named = {name: text for name, text in html5.items() if name.endswith(";")}
    # One constant map, built when the query is planned.
    table = F.str_to_map(F.lit("\x02".join(f"{n}\x01{t}" for n, t in named.items())), F.lit("\x02"), F.lit("\x01"))

    def one(p: Column) -> Column:
        name = F.regexp_extract(p, r"^&([A-Za-z][A-Za-z0-9]*;)", 1)
        dec = F.regexp_extract(p, r"^&#([0-9]{1,7});", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]{1,6});", 1)
        code = F.when(dec != "", dec.cast("int")).when(hexa != "", F.conv(hexa, 16, 10).cast("int"))
        char = F.when(name != "", F.element_at(table, name)).when((code > 0) & (code < 0x110000), _chr(code))
        return F.coalesce(F.concat(char, F.regexp_replace(p, r"^&[^;]*;", "")), p)

    return F.array_join(F.transform(F.split(c, "(?=&)"), one), "")


def _chr(code: Column) -> Column:
    """The character with Unicode code point ``code`` (UTF-8 bytes built arithmetically)."""

    def b(x: Column) -> Column:
        return F.lpad(F.hex(x), 2, "0")

    one = b(code)
    two = F.concat(b(0xC0 + F.shiftright(code, 6)), b(0x80 + F.pmod(code, 64)))
    three = F.concat(b(0xE0 + F.shiftright(code, 12)), b(0x80 + F.pmod(F.shiftright(code, 6), 64)),
                     b(0x80 + F.pmod(code, 64)))
    four = F.concat(b(0xF0 + F.shiftright(code, 18)), b(0x80 + F.pmod(F.shiftright(code, 12), 64)),
                    b(0x80 + F.pmod(F.shiftright(code, 6), 64)), b(0x80 + F.pmod(code, 64)))
    hexstr = F.when(code < 0x80, one).when(code < 0x800, two).when(code < 0x10000, three).otherwise(four)
    return F.decode(F.unhex(hexstr), "UTF-8")


def year_codes(pages: DataFrame, variable: str, text: str, years: Sequence[int]) -> DataFrame:
    """For each variable and year, the code after the '[yy]' marker of that year, or 'N/A'."""
    ex = pages.select(variable, text, F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    # The code follows the two-digit year in brackets, e.g. '[13]ER53001'.
    code = F.expr(
        f"regexp_extract({text}, concat('\\\\[', lpad(cast(pmod(year, 100) as string), 2, '0'), "
        f"'\\\\]([\\\\p{{L}}\\\\p{{N}}_]+)'), 1)"
    )
    return ex.select(variable, F.col("year").cast("int"), F.when(code == "", "N/A").otherwise(code).alias("code"))
