"""Graph analytics on the stored follower edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from pagemill.operators.graphs.communities import find_communities
from pagemill.operators.graphs.components import connected_components
from pagemill.operators.graphs.labels import summarize_groups
from pagemill.operators.graphs.overlap import find_shared_predecessors
from pagemill.operators.graphs.ranking import page_rank
from pagemill.operators.graphs.suggestions import suggest_two_hop_neighbors
from pagemill.scratch import materialize
from pagemill.sites.addresses import RELATIONS
from pagemill.sources.inputs import read_input


def to_follow_edges(stored_edges: DataFrame) -> DataFrame:
    """Convert stored edges to directed edges where ``src`` follows ``dst``, dropping self-loops."""
    has_numeric_id = col("user_id").rlike(r"^[0-9]{1,18}\z")
    user_id = col("user_id").try_cast("bigint")
    peer_id = col("peer.id")
    is_inbound = col("subs_type") == "subscriber"
    is_follow = (
        col("subs_type").isin(*RELATIONS) & has_numeric_id & (user_id != peer_id)
    )
    return stored_edges.where(is_follow).select(
        when(is_inbound, peer_id).otherwise(user_id).alias("src"),
        when(is_inbound, user_id).otherwise(peer_id).alias("dst"),
    )


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's followers, followed accounts and mutual follows.

    Both directions of a pair share a grouping key, which avoids a self-join on the edges.
    """
    pairs = (
        to_follow_edges(read_input(spark, data_dir, "stored_edges"))
        .groupBy(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .agg(expr("any(src < dst) AS upward"), expr("any(src > dst) AS downward"))
    )
    endpoints = pairs.selectExpr(
        "stack(2, low, upward, downward, high, downward, upward) AS (account_id, outbound, inbound)"
    )
    return (
        endpoints.groupBy("account_id")
        .agg(
            count_if("inbound").alias("followers"),
            count_if("outbound").alias("followed"),
            count_if(col("inbound") & col("outbound")).alias("mutual"),
        )
        .withColumn("reciprocity", try_divide("mutual", "followed"))
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 3
) -> DataFrame:
    """Find account pairs with shared followers and the Jaccard similarity of their audiences."""
    return find_shared_predecessors(
        _load_follow_graph(spark, data_dir), min_shared
    ).selectExpr(
        "a AS account_a",
        "b AS account_b",
        "shared",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def follow_suggestions(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Recommend accounts to follow, ranked by how many of an account's followees follow them."""
    suggestions = suggest_two_hop_neighbors(_load_follow_graph(spark, data_dir), top)
    return suggestions.selectExpr(
        "src AS account_id", "place", "dst AS suggested_id", "paths"
    )


def follower_influence(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score each account's influence by running PageRank on the follow graph."""
    return page_rank(_load_follow_graph(spark, data_dir), damping, iterations).toDF(
        "account_id", "score"
    )


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components, each labeled with its smallest account id."""
    labels = connected_components(
        to_follow_edges(read_input(spark, data_dir, "stored_edges"))
    )
    return summarize_groups(labels).selectExpr(
        "id AS account_id", "smallest AS group_id", "size AS group_size"
    )


def follower_communities(
    spark: SparkSession, data_dir: str, *, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of accounts, each labeled with its smallest account id.

    Mutual follows have twice the weight. A higher ``resolution`` produces smaller communities.
    """
    edges = _load_follow_graph(spark, data_dir).withColumn("weight", lit(1))
    labels = find_communities(edges, resolution)
    return summarize_groups(labels).selectExpr(
        "id AS account_id", "smallest AS community_id", "size AS community_size"
    )


def _load_follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the follow edges, deduplicating any stored twice or from both endpoints."""
    return materialize(
        to_follow_edges(read_input(spark, data_dir, "stored_edges")).distinct()
    )
