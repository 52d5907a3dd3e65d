"""Graph and basket jobs over interactions: the item co-rating graph and content itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import graph, itemsets
from sparkwise.plans.recommender import rating_cooccurrence
from sparkwise.sources.tables import read_table


def co_rating_edges(spark: SparkSession, folder: str, min_users: int = 2) -> DataFrame:
    """Undirected edges between items rated highly by at least ``min_users`` common users."""
    pairs = rating_cooccurrence(spark, folder).where(F.col("users") >= min_users)
    return pairs.select(F.col("content_a").alias("a"), F.col("content_b").alias("b"))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, edges and mean degree of the co-rating graph."""
    return graph.graph_summary(co_rating_edges(spark, folder))


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Local clustering coefficient of every co-rating graph node, with their average."""
    return graph.clustering_coefficients(co_rating_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected component (smallest node id) and component size of every co-rating graph node."""
    return graph.connected_components(co_rating_edges(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Closed content itemsets that at least 1% of users used, whatever they did with the items."""
    return itemsets.closed_itemsets(read_table(spark, folder, "interactions"), "user_id", "content_id", min_support)


def association_rules(spark: SparkSession, folder: str, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules between frequent content itemsets with a confidence of at least 0.5, without those that follow from others."""
    rows = read_table(spark, folder, "interactions")
    return itemsets.association_rules(rows, "user_id", "content_id", min_support, min_confidence)
