"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.llm import (
    additive_model,
    decontaminate,
    near_duplicates,
    personal_data,
    pieces,
    quality_rules,
    quotes,
    repeated_passages,
    toxicity,
    url_filter,
)
from sparkwise.llm.common import bounded_sample, per_batch

SYLLABLES = ["th", "er", "on", "ing", "re", "é", "ba", "lo", "Mi", "ten", "qu", "or"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, edits, shared passages, null, empty and very long texts."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 200)) for _ in range(30)]
    near = [t.replace(t.split()[10], "changed", 1) for t in base[:10]]
    shared = [prose(rng, 20) + "\n" + base[20] + "\n" + prose(rng, 20) for _ in range(3)]
    odd = [None, "", " \n\t", "one", "a b c d", "x" * 5000, "ab " * 400, prose(rng, 9000), "▁ \x00 漢字"]
    return base + near + base[:5] + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def labels(spark, docs):
    return spark.createDataFrame([(0, 1, 0), (1, 0, 1), (1, 0, 1), (None, 1, 0), (2, None, None)], "doc_id bigint, quality int, toxic int")


def test_text_statistics_equal_brute_force(docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 1000 else {}
        inside = {k + j for k, w in enumerate(windows) if counts.get(w, 0) > 1 for j in range(8)}
        assert got[i]["n_words"] == len(words)
        assert got[i]["word_chars"] == sum(map(len, words))
        if len(windows) < 1000:
            assert got[i]["n_repeat_words"] == len(inside)


def test_rules_find_the_faulty_texts(spark):
    rng = random.Random(5)
    good = [prose(rng, 60) for _ in range(200)]
    bad = [" ".join(w + rng.choice("#*$%") for w in prose(rng, 60).split()) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert all(r["kept"] == (r["doc_id"] < 200) for r in judged)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = additive_model.fit_additive(x[:3000], y[:3000], pairs=2)
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))


def test_pieces_round_trip(docs, nothing, texts, vocabulary):
    encoded = pieces.encode_texts(docs, vocabulary)
    assert encoded.where("exact = false").count() == 0
    assert {r["doc_id"]: r["text"] for r in pieces.decode_ids(encoded, vocabulary).collect()} == dict(enumerate(texts))
    assert pieces.encode_texts(nothing, vocabulary).count() == 0


def test_segmentation_is_the_most_likely_one(vocabulary):
    encoder, rng = pieces.Encoder(vocabulary), random.Random(1)
    chance = dict(vocabulary.pieces.values())
    for size in (3, 12, 300):
        text = pieces.MARK + "".join(rng.choices("abcthenostir", k=size))
        best = [0.0] + [-1e300] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - vocabulary.longest), end):
                found = vocabulary.pieces.get(text[start:end])
                if found:
                    best[end] = max(best[end], best[start] + found[1])
        assert sum(chance[i] for i in encoder._stream(text)) == pytest.approx(best[-1])


def test_ids_of_a_word_do_not_depend_on_its_batch():
    # "in%%%" is as likely as in|%|%% and as in|%%|%.
    plain = {pieces.MARK: -3.0, pieces.MARK + "in": -2.0, "%": -4.0, "%%": -5.0} | {c: -6.0 for c in "abcdefghijkl"}
    vocabulary = pieces.Vocabulary({p: (256 + k, chance) for k, (p, chance) in enumerate(plain.items())}, list(range(256)))
    alone = pieces.Encoder(vocabulary).encode("in%%%")
    others = [c * 5 for c in "abcdefghijkl"]
    ids, counts = pieces.Encoder(vocabulary).encode_batch(["in%%%", *others])
    assert ids[: counts[0]].tolist() == alone
    ids, counts = pieces.Encoder(vocabulary).encode_batch(["in%%%"])
    assert ids.tolist() == alone


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(2)
    vectors = (rng.random((700, 40)) * (rng.random((700, 40)) < 0.1)).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = toxicity.ExampleIndex(vectors[:600], np.zeros(600), np.arange(600), block=32)
    best, _ = index.nearest(vectors[600:], 7)
    assert np.allclose(best, -np.sort(-(vectors[600:] @ vectors[:600].T), 1)[:, :7], atol=1e-5)


def test_toxic_words_are_learnt(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 40) + (" grumbol " + prose(rng, 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).join(docs, "doc_id")
    assert scored.where("held_out and predicted <> toxic").count() == 0


def test_quotes_link_replies(spark):
    # Made-up mail thread.
    rows = [
        (1, 0, "user", "First question\nsecond line"),
        (1, 1, "assistant", "An answer\n> First question\n> second line"),
        (1, 2, "user", "Thanks\n> An answer\n>> first  QUESTION\n>> second line"),
        (1, 3, "user", None),
        (1, 4, "user", "> never said\nhello"),
    ]
    out = quotes.unquote(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = {r["turn"]: (r["text"], r["reply_to"], r["thread"], r["depth"]) for r in out.collect()}
    assert got[1] == ("An answer", 0, 0, 1)
    assert got[2] == ("Thanks", 1, 0, 2)
    assert got[3][1] is None and got[4] == ("hello", None, 4, 0)


def test_cascade_is_exact_and_rules_win(spark):
    hosts = [f"h{i}.example.com" for i in range(3000)]
    keys = spark.createDataFrame([(h, i % 7 == 0) for i, h in enumerate(hosts)], "key string, listed boolean")
    levels = url_filter.bloom_cascade(keys, bits_per_key=3, hashes=2)
    assert len(levels) > 2
    assert keys.where(url_filter.in_cascade(F.col("key"), levels) != F.col("listed")).count() == 0
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/1?x", "http://x.com/de/", None, "no scheme", "http://casino.net"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    for size in (64 << 20, 0):
        got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.unwanted_host, max_bytes=size).collect()}
        assert got[urls[0]] == ("example.org/es/", "block") and got[urls[1]] == ("example.org/en/1", "block")
        assert got[None] == (None, "allow") and got[urls[5]] == (None, "block")


def test_benchmark_passages_equal_brute_force(spark, docs, nothing, texts):
    items = [(1, " ".join(texts[3].split()[5:30])), (2, "one"), (3, None), (4, " ".join(texts[8].split()[:13]).upper())]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: [w.decode() for w in decontaminate.words_of((t or "").encode())]
    windows = {}
    for item, text in items:
        words = split(text)
        for k in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    for block in (500_000, 7):
        for r in decontaminate.find_benchmark_passages(docs, bench, block_words=block).collect():
            words, hit, found = split(texts[r["doc_id"]]), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= owners
            assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    assert decontaminate.find_benchmark_passages(nothing, bench).count() == 0


def test_near_duplicates_equal_brute_force(docs, nothing, texts):
    hashes = near_duplicates.WordHashes()
    with np.errstate(over="ignore"):
        sets = [set(near_duplicates.shingle_set((t or "").encode(), hashes).tolist()) for t in texts]
    parent = list(range(len(sets)))
    for _ in sets:  # spread the smallest id along the links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    parent[i] = min(parent[i], parent[j])
        break
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 0.85).collect()}
    assert got == dict(enumerate(parent))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_copies_among_documents_of_one_template(spark):
    """Made-up forms: two of each kind are near copies, all others only share the long template."""
    rng = random.Random(11)
    template = prose(rng, 300)
    kinds = [f"{template} {prose(rng, 10)}" for _ in range(300)]
    forms = [f"{kind} {prose(rng, 21)}" for kind in kinds for _ in range(2)]
    rng.shuffle(forms)
    hashes = near_duplicates.WordHashes()
    with np.errstate(over="ignore"):
        sets = [set(near_duplicates.shingle_set(t.encode(), hashes).tolist()) for t in forms]
    expected = {i: next(j for j, b in enumerate(sets) if 100 * len(a & b) >= 85 * len(a | b)) for i, a in enumerate(sets)}
    assert len(set(expected.values())) == 300
    rows = spark.createDataFrame(list(enumerate(forms)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(rows, 0.85).collect()} == expected


def test_long_texts_are_worked_through_in_small_parts(spark):
    rows = spark.range(40, numPartitions=1).withColumn("text", F.repeat(F.lit("long "), 60_000))
    parts = per_batch(rows, "id bigint, rows int", lambda b: {"id": b.column(0), "rows": [b.num_rows] * b.num_rows})
    found = parts.collect()
    assert sorted(r["id"] for r in found) == list(range(40))
    assert max(r["rows"] for r in found) <= 4
    assert per_batch(rows.where("id < 0"), "id bigint", lambda b: {"id": b.column(0)}).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in near_duplicates.components(links).collect()}
    assert all(got[i] == 0 for i in range(1, 61)) and got[101] == 100


def test_patterns_and_tagger():
    # Made-up addresses and numbers.
    text = "mail a.b@x.example.com now, 10.0.0.255 or 1.2.3.256, card 4111 1111 1111 1111, call +1 (555) 010-9999"
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@x.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    rng = random.Random(4)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    rows = [f"{prose(rng, 6)} password={secret()} {prose(rng, 6)} year {rng.randint(1900, 2000)} {prose(rng, 3)}" for _ in range(200)]
    model = personal_data.train_tagger([(t, personal_data.labelled_spans(t)) for t in rows[:150]])
    right = sum(spans == personal_data.labelled_spans(t) for t, spans in zip(rows[150:], personal_data.tagged_spans(rows[150:], model)))
    assert right >= 45
    assert personal_data.pattern_spans("1" * 20000) == []


def test_secrets_far_from_any_digit_are_found():
    # Made-up passwords of letters only, deep in texts without a digit.
    rng = random.Random(6)
    secret = lambda: "".join(rng.choices("abcdefXYZQRS", k=20))
    rows = [f"{prose(rng, rng.randint(4, 60))} password={secret()} {prose(rng, rng.randint(4, 60))}" for _ in range(240)]
    rows = ["".join(c for c in t if not c.isdigit() and c != "@") for t in rows]
    model = personal_data.train_tagger([(t, personal_data.labelled_spans(t)) for t in rows[:200]])
    right = sum(spans == personal_data.labelled_spans(t) != [] for t, spans in zip(rows[200:], personal_data.tagged_spans(rows[200:], model)))
    assert right >= 34
    for text in (*rows[:20], "x", "y" * 128, "z" * 129):
        covered = {p for s in personal_data.window_starts(text) for p in range(s, s + personal_data.WINDOW)}
        assert covered >= set(range(len(text)))


def test_spans_do_not_depend_on_the_texts_tagged_together():
    # Made-up keys in long texts, which together have thousands of windows.
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    rows = [f"{prose(rng, 4)} password={key()} {prose(rng, 12)}" for _ in range(200)]
    model = personal_data.train_tagger([(t, personal_data.labelled_spans(t)) for t in rows[:150]], epochs=6)
    texts = [" ".join(rng.choices(rows, k=rng.randint(1, 40))) for _ in range(300)]
    assert sum(len(personal_data.window_starts(t)) for t in texts) > 5000
    alone = [personal_data.tagged_spans([t], model)[0] for t in texts]
    assert personal_data.tagged_spans(texts, model) == alone and sum(map(len, alone)) > 3000


def test_only_windows_with_tags_need_the_best_path():
    # Made-up passwords in a few of many texts.
    rng = random.Random(10)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    rows = [f"{prose(rng, 6)} password={key()} {prose(rng, 6)}" if k % 4 == 0 else prose(rng, 16) for k in range(400)]
    model = personal_data.train_tagger([(t, personal_data.labelled_spans(t)) for t in rows])
    x = np.concatenate([personal_data._cut(personal_data._classes(t), personal_data.window_starts(t)) for t in rows])
    scores, lead = model.scores(x)
    assert np.allclose(scores[:, :, : personal_data.TAGS], model.emissions(x)[0], atol=1e-3)
    every = model._best_path(scores[:, :, : personal_data.TAGS])
    assert (model.tag(x) == every).all() and every.any()
    assert len(model._may_hold(lead)) < len(x) / 2


def test_repeated_passages_equal_brute_force(docs, nothing, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        expected[i] = hashlib.sha256(bytes(c for c, g in zip(raw, gone) if not g)).digest()
    got = {r["doc_id"]: hashlib.sha256(r["kept"]).digest() for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_deep_shallow_sort():
    rng = np.random.default_rng(1)
    rows = rng.integers(97, 99, (400, 40), np.uint8)
    rows[:200, :30] = 97
    order, common = repeated_passages.deep_shallow_sort(np.zeros(400, np.int64), rows)
    ordered = [rows[k].tobytes() for k in order]
    assert ordered == sorted(ordered)
    assert common[0] == -1 and all(ordered[k][: common[k]] == ordered[k - 1][: common[k]] for k in range(1, 400))


def test_scores_without_labels_or_rows(docs, nothing, labels):
    assert additive_model.score_quality(docs, labels).count() == docs.count()
    assert toxicity.score_toxicity(docs, labels.where("doc_id < 0")).where("score between 0 and 1").count() == docs.count()
    for judged in (
        additive_model.score_quality(nothing, labels),
        toxicity.score_toxicity(nothing, labels),
        personal_data.find_personal_data(nothing),
        quality_rules.judge_quality(nothing, labels),
    ):
        assert judged.count() == 0


def test_long_reply_chain_next_to_short_ones(spark):
    # Made-up messages: in conversation 1 each quotes the one before it, in conversation 2 only the first.
    chain = [(1, k, "user", f"said {k}" + (f"\n> said {k - 1}" if k else "")) for k in range(70)]
    short = [(2, k, "user", f"said {k}" + ("\n> said 0" if k else "")) for k in range(4)]
    rows = quotes.unquote(spark.createDataFrame(chain + short, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(rows) == 74
    assert all(r["thread"] == 0 and r["text"] == f"said {r['turn']}" for r in rows)
    assert all(r["depth"] == (r["turn"] if r["conv_id"] == 1 else min(r["turn"], 1)) for r in rows)


def test_sample_is_the_same_with_a_known_row_count(spark):
    rows = spark.range(50_000)
    plain, counted = (bounded_sample(rows, F.col("id"), 1_000, total).collect() for total in (None, 50_000))
    assert len(plain) == 1_000 and plain == counted
