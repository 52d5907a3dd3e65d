"""Conversations without quotations: quoted passages are linked to the messages they repeat.

Lines that begin with ``>`` are quotations, one level per mark. Each run of lines at one level is a
passage; its normalised text is hashed and looked up among what the messages of the same
conversation said themselves. The first message that said it, if earlier, is the one replied to. The
result holds one row per message with its own words, the message it answers, its depth and the
message that began its thread. Sorted by (conversation, thread, turn), every message follows the one
it answers, so no conversation, however long, has to be gathered into one task.

Null and empty texts give an empty message without links. A repeated turn number counts as one
message: its texts are told apart by row, and replies point to the turn number. A quotation found in
no earlier message is removed all the same and links nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.common import written


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def passages(text: Column) -> Column:
    """Array of (level, text): runs of lines with the same number of leading ``>`` marks."""
    marks = r"^(?:[ \t]*>)+[ \t]?"
    lines = F.transform(
        F.split(F.coalesce(text.cast("string"), F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, marks, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, marks, "").alias("text"),
        ),
    )

    def runs(rows: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(1), F.size(rows)),
            lambda i: (i == 1) | (F.get(rows, i - 1)["level"] != F.get(rows, i - 2)["level"]),
        )
        return _let(
            starts,
            lambda s: F.transform(
                s,
                lambda at, k: F.struct(
                    F.get(rows, at - 1)["level"].alias("level"),
                    F.array_join(
                        F.transform(
                            F.slice(rows, at, F.coalesce(F.get(s, k + 1), F.size(rows) + 1) - at), lambda x: x["text"]
                        ),
                        "\n",
                    ).alias("text"),
                ),
            ),
        )

    return _let(lines, runs)


def _digest(text: Column) -> Column:
    """Hash of a passage, blind to case, white space and empty ends; compared within one conversation only."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def unquote(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text", role: str = "role") -> DataFrame:
    """One row per message: ``conv_id, turn, role, text`` without quotations, ``reply_to``, ``thread``, ``depth``."""
    parsed = written(
        messages.select(
            F.col(conversation).alias("conv_id"),
            F.col(turn).alias("turn"),
            F.col(role).cast("string").alias("role"),
            passages(F.col(text)).alias("parts"),
            F.xxhash64(F.col(text)).alias("version"),
        ),
        "passages",
    )
    own = F.filter("parts", lambda p: p["level"] == 0)
    said = F.array_join(F.transform(own, lambda p: p["text"]), "\n")
    # What a message said: each of its passages, each line of them, and all of it.
    spoken = F.array_distinct(
        F.transform(
            F.concat(
                F.transform(own, lambda p: p["text"]),
                F.flatten(F.transform(own, lambda p: F.split(p["text"], "\n"))),
                F.array(said),
            ),
            _digest,
        )
    )
    nothing = _digest(F.lit(""))
    first_said = (
        parsed.select("conv_id", "turn", F.explode(spoken).alias("digest"))
        .where(F.col("digest") != nothing)
        .groupBy("conv_id", "digest")
        .agg(F.min("turn").alias("source"))
    )
    quoted = (
        parsed.select("conv_id", "turn", "version", F.explode(F.filter("parts", lambda p: p["level"] > 0)).alias("part"))
        .select("conv_id", "turn", "version", F.col("part.level").alias("level"), _digest(F.col("part.text")).alias("digest"))
        .where(F.col("digest") != nothing)
    )
    # The outermost quotation is the message answered; deeper ones are what that message quoted.
    answered = (
        quoted.join(first_said, ["conv_id", "digest"])
        .where(F.col("source") < F.col("turn"))
        .groupBy("conv_id", "turn", "version")
        .agg(F.min(F.struct("level", (-F.col("source")).alias("latest"))).alias("best"))
        .select("conv_id", "turn", "version", (-F.col("best.latest")).alias("reply_to"))
    )
    threads = _threads(answered)
    return (
        parsed.select("conv_id", "turn", "version", "role", F.trim(said).alias("text"))
        .join(threads, ["conv_id", "turn", "version"], "left")
        .select(
            "conv_id",
            "turn",
            "role",
            "text",
            "reply_to",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("depth", F.lit(0).cast("bigint")).alias("depth"),
        )
    )


def _threads(answered: DataFrame) -> DataFrame:
    """Follow every reply to the message that began its thread.

    Each round doubles the distance covered, so a chain of a million replies takes twenty rounds. Replies
    that have arrived leave the search, so one long chain costs later rounds no more than its own length.
    Of several messages with one turn number, the one with the earliest answer carries the thread on.
    """
    keys, state = ["conv_id", "turn"], ["conv_id", "turn", "version", "reply_to", "thread", "depth", "arrived"]
    links = written(
        answered.withColumns(
            {"thread": F.col("reply_to"), "depth": F.lit(1).cast("bigint"), "arrived": F.lit(False)}
        ).select(state),
        "replies",
    )
    arrived = links.where("arrived")
    while not links.isEmpty():
        wanted = links.select("conv_id", F.col("thread").alias("turn")).distinct()
        up = (
            arrived.unionByName(links)
            .join(wanted, keys, "left_semi")
            .groupBy("conv_id", F.col("turn").alias("thread"))
            .agg(F.min(F.struct("reply_to", "version", "thread", "depth", "arrived")).alias("up"))
        )
        moved = written(
            links.join(up, ["conv_id", "thread"], "left").select(
                "conv_id",
                "turn",
                "version",
                "reply_to",
                F.coalesce("up.thread", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
                F.coalesce("up.arrived", F.lit(True)).alias("arrived"),
            ),
            "replies",
        )
        arrived, links = arrived.unionByName(moved.where("arrived")), moved.where("not arrived")
    return arrived.drop("arrived")


def chat_text(role: Column, text: Column) -> Column:
    """One message in chat markup: its role, its text and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n<|end|>\n"))
