"""Recommendation operators: engagement labels, histories, fallbacks, co-occurrence and A/B counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.functions.hashing import uniform
from sparkwise.functions.text import strip_space
from sparkwise.operators.windows import global_rank, relative_to_group, top_k, top_k_per_group


def item_tag_strings(
    taggings: DataFrame,
    tags: DataFrame,
    taggable_type: str = "Content",
    item_col: str = "content_id",
) -> DataFrame:
    """(item, tags): the distinct names of an item's tags, sorted by code point, joined by spaces.

    Only taggings of exactly ``taggable_type`` whose tag exists count. ``tags`` is a fixed reference
    table of a few hundred rows, so it is broadcast.
    """
    t = taggings.where(F.col("taggable_type") == taggable_type).select(
        F.col("taggable_id").alias(item_col), "tag_id"
    )
    named = t.join(F.broadcast(tags.select("tag_id", "name")), "tag_id", "inner")
    return named.groupBy(item_col).agg(
        F.array_join(F.array_sort(F.collect_set("name")), " ").alias("tags")
    )


def items_with_tags(items: DataFrame, tag_strings: DataFrame, item_col: str = "content_id") -> DataFrame:
    """Left join of items to their tag string; an item without tags gets ''."""
    return items.join(tag_strings, item_col, "left").withColumn("tags", F.coalesce("tags", F.lit("")))


def engagement_labels(
    interactions: DataFrame,
    catalog: DataFrame,
    tag_strings: DataFrame,
    min_interactions: int = 5,
) -> DataFrame:
    """Items with at least ``min_interactions`` interactions, attributes, tags and a score in [0, 1].

    Interactions are counted per item before tags are attached, so tags never multiply the count.
    The count is a partial aggregation: a hot item is reduced on the map side.
    """
    counts = interactions.groupBy("content_id").agg(F.count(F.lit(1)).alias("interaction_count"))
    kept = counts.where(F.col("interaction_count") >= min_interactions)
    items = kept.join(
        catalog.select("content_id", "like_count", "title", "description"), "content_id", "inner"
    )
    items = items_with_tags(items, tag_strings)
    scored = relative_to_group(items, [], "interaction_count", "score", how="max")
    return scored.select(
        "content_id", "interaction_count", "like_count", "title", "description", "tags", "score"
    )


def popular_items(
    interactions: DataFrame, min_interactions: int = 10, k: int = 10
) -> DataFrame:
    """Fallback list: items favourited most often (a null favourite counts as not), then by volume."""
    stats = interactions.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.avg(F.when(F.col("is_favorite"), 1.0).otherwise(0.0)).alias("favorite_rate"),
    )
    eligible = stats.where(F.col("interaction_count") >= min_interactions)
    order = [F.col("favorite_rate").desc(), F.col("interaction_count").desc(), F.col("content_id").asc()]
    ranked = top_k(eligible, order, k)
    return ranked.select(
        F.col("rank").cast("int"),
        "content_id",
        "interaction_count",
        "favorite_rate",
        F.col("favorite_rate").alias("score"),
        F.lit("fallback").alias("confidence"),
    )


def user_history(
    interactions: DataFrame,
    catalog: DataFrame,
    tag_strings: DataFrame,
    min_interactions: int = 5,
    limit: int = 50,
) -> DataFrame:
    """Every user's top ``limit`` items with at least ``min_interactions`` interactions.

    One shuffle builds all users' histories at once; the per-user cut is a window group limit, so
    an automated account with a huge history is trimmed to ``limit`` rows per task before it moves.
    """
    known = interactions.join(catalog.select("content_id"), "content_id", "left_semi")
    pairs = known.groupBy("user_id", "content_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.max("created_at").alias("last_interaction"),
    ).where(F.col("interaction_count") >= min_interactions)
    order = [
        F.col("interaction_count").desc(),
        F.col("last_interaction").desc(),
        F.col("content_id").asc(),
    ]
    top = top_k_per_group(pairs, ["user_id"], order, limit)
    best = F.max("interaction_count").over(Window.partitionBy("user_id"))
    top = top.withColumn("score", F.col("interaction_count").cast("double") / best)
    with_items = top.join(catalog.select("content_id", "title"), "content_id", "inner")
    return items_with_tags(with_items, tag_strings).select(
        "user_id",
        F.col("rank").cast("int"),
        "content_id",
        "title",
        "interaction_count",
        "last_interaction",
        "tags",
        "score",
    )


def draw_active_user(interactions: DataFrame, min_interactions: int, seed: int, default: int = 1) -> DataFrame:
    """One user with at least ``min_interactions``, each with the same chance however active.

    The draw is the lowest seeded hash of a user id, so it doesn't depend on the order of the rows. Without an
    eligible user it is ``default`` with 0 interactions.
    """
    users = interactions.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("interaction_count"))
    eligible = users.where(F.col("interaction_count") >= min_interactions).withColumn("draw", uniform(seed, "user_id"))
    nobody = interactions.sparkSession.range(1).select(F.lit(default).cast("bigint").alias("user_id"), F.lit(0).cast("bigint").alias("interaction_count"), F.lit(2.0).alias("draw"))
    return eligible.unionByName(nobody).orderBy("draw", "user_id").limit(1).drop("draw")


def most_active_user(
    interactions: DataFrame,
    as_of: _dt.datetime,
    days: int = 30,
    min_interactions: int = 10,
    min_items: int = 3,
) -> DataFrame:
    """The single most active user in the ``days`` before ``as_of``; empty when nobody qualifies."""
    since = as_of - _dt.timedelta(days=days)
    recent = interactions.where(F.col("created_at") >= F.lit(since))
    users = recent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_distinct("content_id").alias("unique_content"),
        F.max("created_at").alias("last_activity"),
    ).where((F.col("interaction_count") >= min_interactions) & (F.col("unique_content") >= min_items))
    order = [F.col("interaction_count").desc(), F.col("last_activity").desc(), F.col("user_id").asc()]
    return top_k(users, order, 1).select("user_id", "interaction_count", "unique_content", "last_activity")


def cold_start(labels: DataFrame, k: int = 10, seed: int = 42, confidence: float = 0.3) -> DataFrame:
    """k random items from the top quarter by score, shown by score.

    The pool cut needs each item's exact position by score; it is computed with range-bucketed
    running counts, so no single task holds the whole item table.
    """
    n = labels.count()
    pool_size = n // 4
    ranked = global_rank(
        labels.withColumn("_neg", -F.col("interaction_count")).select("content_id", "score", "_neg"),
        ["_neg", "content_id"],
        "_pos",
    )
    pool = ranked.where(F.col("_pos") <= pool_size)
    picks = pool.withColumn("_u", uniform(seed, "content_id")).orderBy("_u", "content_id").limit(k)
    order = [F.col("score").desc(), F.col("content_id").asc()]
    return picks.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "content_id",
        "score",
        F.lit(float(confidence)).alias("confidence"),
    )


def pairs_within_groups(
    df: DataFrame, group: str, item: str, chunk: int = 256
) -> DataFrame:
    """All (group, a, b) with a < b for items a, b of the same group, with skew-safe join keys.

    A group of B items yields B(B-1)/2 pairs, which the caller needs (they are its output). Each group
    is cut into ceil(B / chunk) hashed chunks, and pairs are produced per (chunk_i, chunk_j) join key,
    so no join key holds more than about chunk x chunk pairs however large one group is.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    chunked = df.join(sizes, group).withColumn(
        "_chunks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(chunk))).cast("int")
    ).withColumn("_c", F.pmod(F.xxhash64(F.col(item)), F.col("_chunks")).cast("int"))
    left = chunked.select(
        F.col(group), F.col(item).alias("a"), F.col("_c").alias("_ca"),
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_cb"),
    )
    right = chunked.select(
        F.col(group), F.col(item).alias("b"), F.col("_c").alias("_cb"),
        F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_ca"),
    )
    return left.join(right, [group, "_ca", "_cb"]).where(F.col("a") < F.col("b")).select(group, "a", "b")


def liked_items(ratings: DataFrame, like_threshold: float = 3.5) -> DataFrame:
    """(user_id, content_id) of the items that a user likes: their mean rating is at least ``like_threshold``."""
    means = ratings.groupBy("user_id", "content_id").agg(F.avg("rating").alias("_mean"))
    return means.where(F.col("_mean") >= like_threshold).select("user_id", "content_id")


def rating_cooccurrence(ratings: DataFrame, like_threshold: float = 3.5) -> DataFrame:
    """(content_a, content_b, users): users who like both items, a < b."""
    pairs = pairs_within_groups(liked_items(ratings, like_threshold), "user_id", "content_id")
    return pairs.groupBy(F.col("a").alias("content_a"), F.col("b").alias("content_b")).agg(
        F.count(F.lit(1)).alias("users")
    )


def ab_counts(events: DataFrame) -> DataFrame:
    """Impressions and successes per (test, variant); variants compare trimmed and lower-cased."""
    v = events.withColumn("variant", F.lower(strip_space("variant")))
    counts = v.groupBy("test_name", "variant").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("success")).alias("successes"),
    )
    return with_test_totals(counts)


def with_test_totals(counts: DataFrame) -> DataFrame:
    """Adds success_rate and test_impressions to per-variant counts (a few rows per test)."""
    totals = counts.groupBy("test_name").agg(F.sum("impressions").alias("test_impressions"))
    return counts.join(totals, "test_name").select(
        "test_name",
        "variant",
        F.col("impressions").cast("bigint"),
        F.col("successes").cast("bigint"),
        (F.col("successes") / F.col("impressions")).cast("double").alias("success_rate"),
        F.col("test_impressions").cast("bigint"),
    )
