"""Per-user reports on the stored follower edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from pagemill.sites.addresses import RELATIONS
from pagemill.sources.inputs import read_input_or_values, read_input

EDITORIAL_ACCOUNT = "Редакция блогов"


def follower_report_counts(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] | None = None
) -> DataFrame:
    """Count stored subscribers and subscriptions for ``names`` (default: all tracked users).

    Names must match exactly, edges are not deduplicated, and names with no edges get zero counts.
    """
    user_names = read_input_or_values(
        spark, data_dir, "tracked_users", user_name=names
    ).dropna()
    counts = (
        read_input(spark, data_dir, "stored_edges")
        .where(col("user_name").isin(*names) if names else lit(True))
        .groupBy("user_name")
        .agg(
            *(
                count_if(col("subs_type") == kind).alias(f"{kind}s")
                for kind in RELATIONS
            )
        )
    )
    return user_names.distinct().join(counts, "user_name", "left").fillna(0)


def follower_report_edges(
    spark: SparkSession, data_dir: str, *, name: str = EDITORIAL_ACCOUNT
) -> DataFrame:
    """List the stored subscribers and subscriptions of the user with exactly this name."""
    edges = read_input(spark, data_dir, "stored_edges")
    is_user_edge = (col("user_name") == name) & col("subs_type").isin(*RELATIONS)
    return edges.where(is_user_edge).selectExpr(
        "record_id",
        "user_id",
        "subs_type",
        "peer.id AS peer_id",
        "peer.name AS peer_name",
        "peer.url AS peer_url",
        "peer.image_url",
    )
