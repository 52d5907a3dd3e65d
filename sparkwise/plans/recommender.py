"""Content recommender jobs over interactions, the catalogue, taggings, tags and A/B events.

Interactions can be delivered twice (identical copies share an interaction_id); every job counts
each interaction_id once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import recommend as rec
from sparkwise.operators.relational import dedupe_copies
from sparkwise.sources.tables import read_table

AS_OF = _dt.datetime(2026, 4, 1, 0, 0, 0)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction log with redelivered copies removed."""
    return dedupe_copies(read_table(spark, folder, "interactions"), "interaction_id")


def content_tags(spark: SparkSession, folder: str) -> DataFrame:
    return rec.item_tag_strings(read_table(spark, folder, "taggings"), read_table(spark, folder, "tags"))


def popular_content(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback recommendations: the ten most-favourited items among those with 10+ interactions."""
    return rec.popular_items(interactions(spark, folder), min_interactions=10, k=10)


POPULAR_CONTENT_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions),
s AS (
  SELECT content_id, count(*) AS interaction_count,
         avg(CASE WHEN is_favorite THEN 1.0 ELSE 0.0 END) AS favorite_rate
  FROM i GROUP BY content_id HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY favorite_rate DESC, interaction_count DESC, content_id) AS INTEGER) AS rank,
       content_id, interaction_count, favorite_rate, favorite_rate AS score, 'fallback' AS confidence
FROM s ORDER BY favorite_rate DESC, interaction_count DESC, content_id LIMIT 10
"""


def sample_eligible_users(spark: SparkSession, folder: str) -> DataFrame:
    """One user with at least five interactions, drawn at random for a trial recommendation."""
    return rec.draw_active_user(interactions(spark, folder), min_interactions=5, seed=42)


def interaction_content_join(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions with their item's title, type and like count; orphans are dropped."""
    catalog = read_table(spark, folder, "content_catalog").select(
        "content_id", "title", "content_type", "like_count"
    )
    return interactions(spark, folder).select(
        "interaction_id", "user_id", "content_id", "interaction_type", "created_at", "is_favorite"
    ).join(catalog, "content_id", "inner").select(
        "interaction_id", "user_id", "content_id", "interaction_type", "created_at", "is_favorite",
        "title", "content_type", "like_count",
    )


INTERACTION_CONTENT_JOIN_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions)
SELECT i.interaction_id, i.user_id, i.content_id, i.interaction_type, i.created_at, i.is_favorite,
       c.title, c.content_type, c.like_count
FROM i JOIN content_catalog c USING (content_id)
"""


def orphan_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per content id missing from the catalogue: interactions, users, first and last seen."""
    catalog = read_table(spark, folder, "content_catalog").select("content_id")
    orphans = interactions(spark, folder).join(catalog, "content_id", "left_anti")
    return orphans.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


ORPHAN_INTERACTIONS_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions)
SELECT content_id, count(*) AS interactions, count(DISTINCT user_id) AS users,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM i WHERE content_id NOT IN (SELECT content_id FROM content_catalog)
GROUP BY content_id
"""


def content_tag_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Text features of every catalogue item with interactions: title, description and tags."""
    catalog = read_table(spark, folder, "content_catalog")
    touched = read_table(spark, folder, "interactions").select("content_id")
    items = catalog.join(touched, "content_id", "left_semi").select(
        "content_id", "title", F.coalesce("description", F.lit("")).alias("description"), "like_count"
    )
    return rec.items_with_tags(items, content_tags(spark, folder)).select(
        "content_id", "title", "description", "like_count", "tags"
    )


_TAGS_CTE = """
t AS (
  SELECT g.taggable_id AS content_id, array_to_string(list_sort(list(DISTINCT n.name)), ' ') AS tags
  FROM taggings g JOIN tags n ON g.tag_id = n.tag_id
  WHERE g.taggable_type = 'Content' GROUP BY g.taggable_id)
"""

CONTENT_TAG_STRINGS_SQL = f"""
WITH {_TAGS_CTE}
SELECT c.content_id, c.title, coalesce(c.description, '') AS description, c.like_count,
       coalesce(t.tags, '') AS tags
FROM content_catalog c LEFT JOIN t USING (content_id)
WHERE c.content_id IN (SELECT content_id FROM interactions)
"""


def content_engagement_labels(spark: SparkSession, folder: str, min_interactions: int = 5) -> DataFrame:
    """Training labels: items with 5+ interactions, attributes, tags and a score scaled to the busiest."""
    return rec.engagement_labels(
        interactions(spark, folder),
        read_table(spark, folder, "content_catalog"),
        content_tags(spark, folder),
        min_interactions=min_interactions,
    )


CONTENT_ENGAGEMENT_LABELS_SQL = f"""
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions),
{_TAGS_CTE},
k AS (
  SELECT i.content_id, count(*) AS interaction_count FROM i
  WHERE i.content_id IN (SELECT content_id FROM content_catalog)
  GROUP BY i.content_id HAVING count(*) >= 5)
SELECT k.content_id, k.interaction_count, c.like_count, c.title, c.description,
       coalesce(t.tags, '') AS tags,
       k.interaction_count / max(k.interaction_count) OVER () AS score
FROM k JOIN content_catalog c USING (content_id) LEFT JOIN t USING (content_id)
"""


def user_history_top(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's top 50 items with at least five interactions, with tags and a relative score."""
    return rec.user_history(
        interactions(spark, folder),
        read_table(spark, folder, "content_catalog"),
        content_tags(spark, folder),
        min_interactions=5,
        limit=50,
    )


USER_HISTORY_TOP_SQL = f"""
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions),
{_TAGS_CTE},
p AS (
  SELECT user_id, content_id, count(*) AS interaction_count, max(created_at) AS last_interaction
  FROM i WHERE content_id IN (SELECT content_id FROM content_catalog)
  GROUP BY user_id, content_id HAVING count(*) >= 5),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY interaction_count DESC, last_interaction DESC, content_id) AS rank
  FROM p)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.content_id, c.title, r.interaction_count,
       r.last_interaction, coalesce(t.tags, '') AS tags,
       r.interaction_count / max(r.interaction_count) OVER (PARTITION BY r.user_id) AS score
FROM r JOIN content_catalog c USING (content_id) LEFT JOIN t USING (content_id)
WHERE r.rank <= 50
"""


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The most active user of the 30 days before 2026-04-01 (10+ interactions, 3+ items)."""
    return rec.most_active_user(interactions(spark, folder), AS_OF)


MOST_ACTIVE_USERS_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions)
SELECT user_id, count(*) AS interaction_count, count(DISTINCT content_id) AS unique_content,
       max(created_at) AS last_activity
FROM i WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY user_id HAVING count(*) >= 10 AND count(DISTINCT content_id) >= 3
ORDER BY interaction_count DESC, last_activity DESC, user_id LIMIT 1
"""


def cold_start_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Ten seeded random picks from the top quarter of items by engagement score."""
    return rec.cold_start(content_engagement_labels(spark, folder), k=10, seed=42)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions that rate an item."""
    return interactions(spark, folder).where((F.col("interaction_type") == "rate") & F.col("rating").isNotNull())


def rating_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rated both items of a pair highly (mean rating >= 3.5), for every item pair."""
    return rec.rating_cooccurrence(ratings(spark, folder))


RATING_COOCCURRENCE_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions),
l AS (
  SELECT user_id, content_id FROM i
  WHERE interaction_type = 'rate' AND rating IS NOT NULL
  GROUP BY user_id, content_id HAVING avg(rating) >= 3.5)
SELECT a.content_id AS content_a, b.content_id AS content_b, count(*) AS users
FROM l a JOIN l b ON a.user_id = b.user_id AND a.content_id < b.content_id
GROUP BY 1, 2
"""


def ab_test_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and successes per A/B test variant, in one batch over the event table."""
    events = dedupe_copies(read_table(spark, folder, "ab_events"), "event_id")
    return rec.ab_counts(events)


AB_TEST_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM ab_events),
v AS (
  SELECT test_name, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS variant,
         count(*) AS impressions, count(*) FILTER (WHERE success) AS successes
  FROM e GROUP BY 1, 2)
SELECT test_name, variant, impressions, successes, successes / impressions AS success_rate,
       CAST(sum(impressions) OVER (PARTITION BY test_name) AS BIGINT) AS test_impressions
FROM v
"""


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features of each interaction's event time (UTC); Monday is day 0."""
    i = interactions(spark, folder)
    ts = F.col("created_at")
    return i.select(
        "interaction_id",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.weekday(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
    )


TIME_FEATURES_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions)
SELECT interaction_id,
       CAST(year(created_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(created_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(created_at AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST((isodow(created_at AT TIME ZONE 'UTC') - 1) AS INTEGER) AS day_of_week,
       CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM i
"""


def daily_mean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per UTC day from the first to the last interaction day; empty days included."""
    i = interactions(spark, folder).select(F.to_date("created_at").alias("day"), "rating")
    per_day = i.where(F.col("rating").isNotNull()).groupBy("day").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("ratings")
    )
    span = i.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # The calendar has one row per day of the span: tiny next to the data, whatever its size.
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(per_day, "day", "left").select(
        "day", "mean_rating", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings")
    )


DAILY_MEAN_SERIES_SQL = """
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions),
d AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, rating FROM i),
s AS (SELECT day, avg(rating) AS mean_rating, count(*) AS ratings FROM d WHERE rating IS NOT NULL GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day, s.mean_rating, coalesce(s.ratings, 0) AS ratings FROM cal LEFT JOIN s USING (day)
"""


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of ratings and like counts in one pass each.

    ``percentile_approx`` keeps a fixed-size sketch per task (Greenwald-Khanna), merged on the
    reduce side: memory does not grow with the table, unlike exact percentiles.
    """
    probs = [0.25, 0.5, 0.75, 0.99]
    accuracy = 10000  # relative rank error 1/accuracy, well inside the 0.01 allowed.

    def measure(df: DataFrame, col: str, name: str) -> DataFrame:
        stats = df.where(F.col(col).isNotNull()).agg(
            F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("v"),
            F.count(F.lit(1)).alias("n"),
        )
        return stats.select(
            F.lit(name).alias("measure"),
            F.posexplode("v").alias("i", "value"),
            "n",
        ).select("measure", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                 "value", "n")

    ratings = measure(interactions(spark, folder), "rating", "rating")
    likes = measure(read_table(spark, folder, "content_catalog"), "like_count", "like_count")
    return ratings.unionByName(likes)
