"""Personal data in texts: exact patterns, and a character tagger for what has no pattern.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A bidirectional LSTM
with CRF transitions, trained in NumPy on labelled spans, tags characters and adds spans of its own:
forms the patterns miss and secrets such as keys, tokens and passwords. It reads the whole text in
overlapping windows. Where windows overlap, each character takes its tag from the window
in which it stands furthest from an edge; spans are then read from the tags of the whole text. Spans
that touch a pattern's span are dropped, so pattern spans always stay as they are.

Null and empty texts have no spans. Repeated ids are read row by row. If no sampled text holds a
labelled span, only the patterns are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.common import bounded_sample, per_batch
from sparkwise.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
TAGGED = [*KINDS, "secret"]
TAGS = 2 * len(TAGGED) + 1  # nothing, then a first and a further tag for each kind

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails as the first part also fails from any later digit of it.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Forms in which keys and passwords stand in labelled texts.
_SECRET = re.compile(r"AKIA[A-Z0-9]{16}|(?<=password=)[^\s\"']{8,64}|(?<=token = \")[^\s\"]{16,64}")
#: Each of those forms holds one of these.
_SIGNS = ("AKIA", "password=", 'token = "')


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each ``@`` with the run of address characters before it and a dotted name behind it."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return out


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by start and then in the order of ``KINDS``."""
    out = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


WINDOW, STEP = 128, 104
#: Windows tagged together: their states fit a core's cache, and each product is too small to be worth more threads.
AT_ONCE = 1024
#: Columns for the scores of a place: the tags and padding.
COLUMNS = 16
#: Classes of characters: digits share one, as do lower-case letters, capitals and other letters.
_PUNCTUATION = " \n\t.,:;!?@+-_=()[]{}<>/\\\"'#%&*|~$^`"
CLASSES = len(_PUNCTUATION) + 7
_CLASS = np.full(128, CLASSES - 1, np.uint8)
for _k, _c in enumerate(_PUNCTUATION):
    _CLASS[ord(_c)] = _k
_CLASS[48:58] = len(_PUNCTUATION)
_CLASS[65:91] = len(_PUNCTUATION) + 1
_CLASS[97:103] = len(_PUNCTUATION) + 2  # a-f, which also spell numbers to base 16
_CLASS[103:123] = len(_PUNCTUATION) + 3
_CLASS_OF_BYTE = bytes(_CLASS) * 2
_HIDDEN = re.compile("[0-9@]")


def _classes(text: str) -> np.ndarray:
    if text.isascii():
        return np.frombuffer(text.encode().translate(_CLASS_OF_BYTE), np.uint8)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _CLASS[np.minimum(codes, 127)], np.uint8(len(_PUNCTUATION) + 4))


def window_starts(text: str) -> list[int]:
    """Starts of the windows, which together cover every character of the text."""
    return list(range(0, max(len(text) - WINDOW + STEP, 1), STEP)) if text else []


def _cut(classes: np.ndarray, starts: list[int]) -> np.ndarray:
    """Windows as rows; places behind the text's end have the class of padding."""
    padded = np.concatenate([classes, np.full(WINDOW, CLASSES - 2, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class Tagger:
    """Weights of a bidirectional LSTM (input table, recurrence) and of its CRF output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, hidden: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        weights = {}
        for side in ("ahead", "back"):
            weights[f"{side}_in"] = draw(CLASSES, 4 * hidden, scale=0.3)
            weights[f"{side}_in"][:, hidden : 2 * hidden] += 1  # remember by default
            weights[f"{side}_up"] = draw(hidden, 4 * hidden, scale=hidden**-0.5)
            weights[f"{side}_out"] = draw(hidden, TAGS, scale=hidden**-0.5)
        weights["bias"], weights["move"] = np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32)
        return cls(weights)

    def _side(self, x: np.ndarray, side: str) -> list[tuple]:
        """States step by step: gates, cell, its squashed value, output and the cell before."""
        table, up = self.weights[f"{side}_in"], self.weights[f"{side}_up"]
        h = np.zeros((len(x), up.shape[0]), np.float32)
        c, n, steps = h, up.shape[0], []
        for t in range(x.shape[1]):
            z = table[x[:, t]] + h @ up
            gates = _sigmoid(z[:, : 3 * n])
            new = np.tanh(z[:, 3 * n :])
            before, h_before = c, h
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            steps.append((gates, new, before, squashed, h, h_before))
        return steps

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, back = self._side(x, "ahead"), self._side(x[:, ::-1], "back")
        w = self.weights
        scores = np.stack([a[4] @ w["ahead_out"] + b[4] @ w["back_out"] for a, b in zip(ahead, back[::-1])]) + w["bias"]
        return scores, ahead, back

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of ``emissions`` (place, window, tag) without the states that only training needs.

        Tags are padded to ``COLUMNS``. The second array (place, window) says by how much the best tag
        scores higher than no tag.
        """
        m, n, places = len(x), len(self.weights["ahead_up"]), np.ascontiguousarray(x.T, np.intp)
        padding = ((0, 0), (0, COLUMNS - TAGS))
        scores, lead = np.empty((len(places), m, COLUMNS), np.float32), np.empty(places.shape, np.float32)
        bias = np.tile(np.pad(self.weights["bias"][None], padding), (m, 1))
        z, seen, own = np.empty((5, m, n), np.float32), np.empty((4, m, n), np.float32), np.empty((m, COLUMNS), np.float32)
        gates, (take, keep, show, _, c) = z[:4], z
        for side in ("ahead", "back"):
            table, up, out = (self.weights[f"{side}_{part}"] for part in ("in", "up", "out"))
            # sigmoid(z) = (tanh(z / 2) + 1) / 2, so one tanh serves the gates and the new values. Each gate has
            # a block of its own, and h is twice the output, which the weights behind it make up for.
            half = np.float32([0.5, 0.5, 0.5, 1])[:, None, None]
            table, up = (np.ascontiguousarray(w.reshape(-1, 4, n).swapaxes(0, 1)) * half for w in (table, up))
            up, out = up / 2, np.pad(out, padding) / 2
            h = np.zeros((m, n), np.float32)
            c[:] = 0
            for t in range(len(places)) if side == "ahead" else reversed(range(len(places))):
                np.matmul(h, up, out=gates)
                gates += table.take(places[t], axis=1, out=seen, mode="clip")
                np.tanh(gates, out=gates)
                z[:3] += 1
                z[:2] *= z[3:]  # the new values and the cell before
                np.add(take, keep, out=c)
                c *= 0.5
                np.tanh(c, out=h)
                h *= show
                np.matmul(h, out, out=own)
                if side == "ahead":
                    np.add(own, bias, out=scores[t])
                    continue
                scores[t] += own
                # The best of each 8 neighbouring columns; those from 1 and from 3 on make up all tags.
                best = scores[t].ravel()
                for shift in (4, 2, 1):
                    best = np.maximum(best[:-shift], best[shift:])
                np.maximum(best[1::COLUMNS], best[3::COLUMNS], out=lead[t])
                lead[t] -= scores[t, :, 0]
        return scores, lead

    def _may_hold(self, lead: np.ndarray) -> np.ndarray:
        """Windows in which some path could score higher than the one that tags nothing.

        All tags are taken as one, with the best score of any at each place and the best of their moves.
        No path scores higher than that, so windows left out here have nothing to tag.
        """
        move = self.weights["move"] - self.weights["move"][0, 0]
        near = np.float32(0.01)  # far more than what rounding can add up to
        enter, stay, leave = move[0, 1:].max(), move[1:, 1:].max(), move[1:, 0].max() + near
        outside, inside = np.zeros(lead.shape[1], np.float32), lead[0]
        for step in lead[1:]:
            inside, outside = np.maximum(inside + stay, outside + enter) + step, np.maximum(outside, inside + leave)
        return np.flatnonzero((outside > 0) | (inside > -near))

    def tag(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of each window (Viterbi)."""
        tags, held, scores = np.zeros(x.shape, np.int8), [], []
        for start in range(0, len(x), AT_ONCE):
            some, lead = self.scores(x[start : start + AT_ONCE])
            may = self._may_hold(lead)
            held.append(start + may)
            scores.append(some[:, may, :TAGS])
            if sum(map(len, held)) >= AT_ONCE or start + AT_ONCE >= len(x):
                rows = np.concatenate(held)
                if len(rows):
                    tags[rows] = self._best_path(np.concatenate(scores, 1))
                held, scores = [], []
        return tags

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        move = self.weights["move"]
        best, back = scores[0], []
        for step in scores[1:]:
            paths = best[:, :, None] + move
            back.append(paths.argmax(1))
            best = np.take_along_axis(paths, back[-1][:, None], 1)[:, 0] + step
        tags = [best.argmax(1)]
        for pointer in reversed(back):
            tags.append(pointer[np.arange(len(pointer)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log likelihood of tags ``y``."""
        w, move = self.weights, self.weights["move"]
        scores, ahead, back = self.emissions(x)
        steps, m = x.shape[1], len(x)
        add = lambda v, axis: np.log(np.exp(v - (top := v.max(axis, keepdims=True))).sum(axis)) + top.squeeze(axis)
        alpha, beta = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            alpha.append(add(alpha[-1][:, :, None] + move, 1) + scores[t])
            beta.append(add(move + (scores[steps - t] + beta[-1])[:, None, :], 2))
        beta.reverse()
        total = add(alpha[-1], 1)[:, None]
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        errors = np.exp(np.stack(alpha) + np.stack(beta) - total)
        errors[np.arange(steps)[:, None], np.arange(m), y.T] -= 1
        errors /= m
        for t in range(1, steps):
            pair = alpha[t - 1][:, :, None] + move + (scores[t] + beta[t])[:, None, :] - total[:, :, None]
            grads["move"] += np.exp(pair).sum(0) / m
        moves = np.bincount((y[:, :-1] * TAGS + y[:, 1:]).ravel(), minlength=TAGS * TAGS)
        grads["move"] -= moves.reshape(TAGS, TAGS).astype(np.float32) / m
        grads["bias"] = errors.sum((0, 1))
        for side, states, own, seen in (("ahead", ahead, errors, x), ("back", back, errors[::-1], x[:, ::-1])):
            up, out = w[f"{side}_up"], w[f"{side}_out"]
            n = up.shape[0]
            dh = dc = np.zeros((m, n), np.float32)
            one_hot = np.eye(CLASSES, dtype=np.float32)
            for t in reversed(range(steps)):
                gates, new, before, squashed, h, h_before = states[t]
                grads[f"{side}_out"] += h.T @ own[t]
                dh = dh + own[t] @ out.T
                i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate(
                    [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1
                )
                grads[f"{side}_in"] += one_hot[seen[:, t]].T @ dz
                grads[f"{side}_up"] += h_before.T @ dz
                dh, dc = dz @ up.T, dc * f
        return grads


def train_tagger(
    texts: list[tuple[str, list[Span]]], hidden: int = 16, epochs: int = 10, batch: int = 24, rate: float = 0.02, seed: int = 7
) -> Tagger | None:
    """Fit a tagger to texts with labelled spans (Adam); None if there are no spans."""
    rows, tags = [], []
    for text, spans in texts:
        y = np.zeros(len(text) + WINDOW, np.int64)
        for kind, start, end in spans:
            y[start:end] = 2 * TAGGED.index(kind) + 2
            y[start] -= 1
        if starts := window_starts(text):
            rows.append(_cut(_classes(text), starts))
            tags.append(y[np.minimum(np.array(starts)[:, None] + np.arange(WINDOW), len(y) - 1)])
    if not rows or not any(y.any() for y in tags):
        return None
    x, y = np.concatenate(rows), np.concatenate(tags)
    model, rng = Tagger.start(hidden, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in mean.items()}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), batch):
            step += 1
            grads = model.gradients(x[order[a : a + batch]], y[order[a : a + batch]])
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                fix = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                slower = rate * (1 - 0.9 * epoch / epochs)
                model.weights[k] -= (slower * fix * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)
    return model


def tagged_spans(texts: list[str], model: Tagger | None, least: int = 6) -> list[list[Span]]:
    """Spans of ``least`` characters at least that the tagger finds in each text.

    All kinds but secrets hold a digit or ``@``.
    """
    out: list[list[Span]] = [[] for _ in texts]
    starts = [window_starts(t) for t in texts]
    held = [k for k, s in enumerate(starts) if s]
    if model is None or not held:
        return out
    x = np.concatenate([_cut(_classes(texts[k]), starts[k]) for k in held])
    tags = model.tag(x)
    depth, at = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]), 0
    for k in held:
        own = np.array(starts[k])
        size = len(texts[k])
        # For every place: the tag from the window in which it lies deepest.
        places = (own[:, None] + np.arange(WINDOW)).ravel()
        flat = tags[at : at + len(own)].ravel()
        at += len(own)
        if not flat.any():
            continue
        order = np.lexsort((-np.tile(depth, len(own)), places))
        places, flat = places[order], flat[order]
        first = np.concatenate([[True], places[1:] != places[:-1]]) & (places < size) & (flat > 0)
        places, flat = places[first], flat[first]
        if not len(places):
            continue
        kind = (flat - 1) // 2
        begins = np.concatenate([[True], (np.diff(places) > 1) | (kind[1:] != kind[:-1]) | (flat[1:] % 2 == 1)])
        edges = np.append(np.flatnonzero(begins), len(places))
        for a, b in zip(edges[:-1], edges[1:]):
            start, end = int(places[a]), int(places[b - 1]) + 1
            if end - start >= least and (TAGGED[kind[a]] == "secret" or _HIDDEN.search(texts[k], start, end)):
                out[k].append((TAGGED[kind[a]], start, end))
    return out


def labelled_spans(text: str) -> list[Span]:
    """Training labels: spans of the patterns and of known forms of secrets, without overlaps."""
    spans, free = [], 0
    for kind, start, end in sorted(pattern_spans(text) + [("secret", *m.span()) for m in _SECRET.finditer(text)], key=lambda s: s[1]):
        if start >= free:
            spans.append((kind, start, end))
            free = end
    return spans


def fit_tagger(docs: DataFrame, max_parts: int = 1_200) -> Tagger | None:
    """A tagger trained on labelled passages of ``docs`` (column ``text``).

    It learns from at most ``max_parts`` passages with a digit, an ``@`` or a known secret and a third as many
    others, both fixed samples by hash.
    """

    def passages(batch: pa.RecordBatch) -> dict:
        parts, marked = [], []
        for text in batch.column(0).to_pylist():
            found = {True: [], False: []}
            secret = any(sign in (text or "") for sign in _SIGNS)
            for start in window_starts(text or ""):
                part = text[start : start + WINDOW]
                some = found[bool(_HIDDEN.search(part) or secret and _SECRET.search(part))]
                if len(some) < 4:
                    some.append(part)
                elif all(len(f) == 4 for f in found.values()):
                    break
            for mark, some in found.items():
                parts += some
                marked += [mark] * len(some)
        return {"part": parts, "marked": marked}

    parts = per_batch(docs.select(F.col("text").cast("string")), "part string, marked boolean", passages)
    samples = [bounded_sample(parts.where(F.col("marked") == mark), F.col("part"), rows) for mark, rows in ((True, max_parts), (False, max_parts // 3))]
    sample = samples[0].unionByName(samples[1]).collect()
    return train_tagger([(r["part"], labelled_spans(r["part"])) for r in sample])


def all_spans(texts: list[str], model: Tagger | None) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text the spans of the patterns, and these together with the tagger's."""
    base, every = [pattern_spans(t) for t in texts], []
    for own, more in zip(base, tagged_spans(texts, model)):
        added = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in own)]
        every.append(sorted(own + added, key=lambda s: (s[1], TAGGED.index(s[0]))))
    return base, every


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``base`` (spans of the patterns) and ``spans`` (with those of the tagger)."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = fit_tagger(texts)
    span = "struct<kind:string,start:int,end:int>"

    def find(batch: pa.RecordBatch) -> dict:
        base, every = all_spans([t or "" for t in batch.column(1).to_pylist()], model)
        named = lambda found: [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]
        return {"doc_id": batch.column(0), "base": named(base), "spans": named(every)}

    return per_batch(texts, f"doc_id bigint, base array<{span}>, spans array<{span}>", find)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind; null texts stay null."""
    model = fit_tagger(docs)
    names, place = docs.columns, docs.columns.index("text")

    def mask(batch: pa.RecordBatch) -> dict:
        columns = {name: batch.column(k) for k, name in enumerate(names)}
        texts = batch.column(place).to_pylist()
        found = all_spans([t or "" for t in texts], model)[1]
        columns["text"] = [t if t is None else mask_spans(t, spans) for t, spans in zip(texts, found)]
        return columns

    return per_batch(docs, docs.schema, mask)


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are masked as one."""
    out, free = [], 0
    for kind, start, end in spans:
        if start >= free:
            out += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of personal-data spans for every text of ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
