"""Spelling variants, token counts and tokenizer alignment against brute force, on small made-up texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import islice

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwise.llm import spelling_variants, token_alignment, token_counts

COLUMNS = "doc_id bigint, text string, word string, n_tokens string, groups string"

#: Pieces that tokenizers treat in special ways: special tokens, joined letters, several kinds of space.
PARTS = ["don't ", "<|endoftext|>", "<|startoftext|>", "<s>", "<0x41>", "é", "漢字", "क़", "  ", "   ", "\n\n", "\t", "12,5", "'re", "!!!"]
PARTS += [" ", "ＡＢ", "Σ", "İ", "x" * 30, "hello ", "world", " the", "각", "\x00", "\u0085", "\x1c", "\r\n", "🙂", "　", "<|", "|>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = [None, "", " ", "x" * 3000, "漢" * 2000, "́" * 500, "a▁ b", " a"]
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 300))) for _ in range(150)] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with clashing extra columns, one row twice, and one without an id."""
    rows = [*enumerate(texts), (0, texts[0]), (None, "hello world")]
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], COLUMNS)


def brute_variants(rows, every, least):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            key = zlib.crc32(f"{doc}:{run}".encode())
            if key % every == 0:
                run = run[: key % len(run)] + run[key % len(run) + 1 :]
            counts[run] += len(run) >= 6
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    found = {w: sorted((o for o in counts if near(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 5 * counts[w] else None for w, o in found.items()}
    root = {}
    for word in counts:
        root[word] = word
        while form[root[word]]:
            root[word] = form[root[word]]
    return {w: (form[w], root[w], n, len(found[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("cell_words", [20, 20_000])
def test_variants_equal_brute_force(spark, cell_words):
    rng = random.Random(2)
    stems = ["".join(rng.choices(["ba", "na", "é", "to", "ri", "Às", "ß"], k=rng.randint(3, 5))) for _ in range(60)]
    chain = ["bananas"] * 300 + ["banamas"] * 55 + ["baramas"] * 10 + ["baramass"] * 2
    words = chain + rng.choices(stems, weights=[1.2**-k for k in range(60)], k=4000)
    rng.shuffle(words)
    rows = [(i, " ".join(words[i * 40 : i * 40 + 40])) for i in range(110)] + [(200, None), (201, ""), (202, "y" * 4000 + " 漢÷×")]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in [*rows, rows[0]]], COLUMNS)
    counts = spelling_variants.word_counts(docs, min_letters=6, slip_every=7).where("n >= 2")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(counts, cell_words=cell_words).collect()}
    assert got == brute_variants([*rows, rows[0]], 7, 2)
    assert got["baramas"][:2] == ("banamas", "bananas")


def test_variants_of_nothing(docs):
    assert spelling_variants.group_variants(spelling_variants.word_counts(docs.where("doc_id < 0"), 6)).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(50_000, 500), (40, 20), (300, 50)])
def test_token_counts_equal_the_tokenizer(docs, texts, chunk, overlap):
    path = vocabulary("word_bpe_49k.json")
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = token_counts.count_tokens(docs, path, chunk, overlap).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row["doc_id"] is not None:
            assert row["n_tokens"] == len(encoded[row["doc_id"]])
            assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())


def test_token_counts_of_nothing(docs):
    assert token_counts.count_tokens(docs.where("doc_id < 0"), vocabulary("word_bpe_49k.json")).count() == 0


def test_common_places_equal_a_set_intersection():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.cumsum(rng.integers(1, rng.integers(2, 30), rng.integers(0, 200))) for _ in range(2))
        _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
        got = token_alignment.common_places(a, b)
        assert got[0].tolist() == in_a.tolist() and got[1].tolist() == in_b.tolist()


def test_alignment_equals_brute_force(docs, texts):
    paths = [vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")]
    one, two = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True

    def size(piece):
        return 1 if re.fullmatch("<0x..>", piece) else len(piece.replace("▁", " ").encode())

    groups, links = {}, Counter()
    for i, text in [*enumerate(texts), (0, texts[0]), (None, "hello world")]:
        kept = text and "▁" not in text
        a = one.encode(" " + text, add_special_tokens=False).ids if kept else []
        b = two.encode(text) if kept else []
        ends_a = np.cumsum([len(one.id_to_token(t)) for t in a]).tolist()
        ends_b = np.cumsum([size(two.id_to_piece(t)) for t in b]).tolist()
        owner = defaultdict(lambda: ([], []))
        shared = sorted(set(ends_a) & set(ends_b))
        for side, (ids, ends) in enumerate([(a, ends_a), (b, ends_b)]):
            for token, end in zip(ids, ends):
                owner[int(np.searchsorted(shared, end))][side].append(token)
        groups[i] = [owner[k] for k in range(len(shared))]
        links.update((x[-1], y[-1]) for x, y in groups[i])
    for row in token_alignment.align_tokens(docs, *paths).collect():
        a, b = iter(row["a"]), iter(row["b"])
        own = [(list(islice(a, m)), list(islice(b, n))) for m, n in zip(row["a_sizes"], row["b_sizes"], strict=True)]
        assert own == groups[row["doc_id"]] and not [*a, *b]

    best = {b: max(n for (_, y), n in links.items() if y == b) for _, b in links}
    for row in token_alignment.summarise_alignment(docs, *paths).collect():
        own = groups[row["doc_id"]]
        ids = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        counts = [(links[a[-1], b[-1]], best[b[-1]]) for a, b in own]
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own))
        assert row["n_groups"] == row["n_links"] == len(own)
        assert (row["n_best"], row["count_sum"]) == (sum(n == most for n, most in counts), sum(n for n, _ in counts))
        assert row["groups_sha256"] == (sha256(ids.encode()).hexdigest() if own else "")


def test_alignment_of_nothing(docs):
    paths = [vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")]
    assert token_alignment.summarise_alignment(docs.where("doc_id < 0"), *paths).count() == 0
