"""PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pagemill.operators.skew import SALT_COLUMN, find_hot_keys
from pagemill.scratch import checkpoint_and_measure, materialize_and_count


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return each vertex ``id`` with its ``score``; scores start uniform and always sum to 1.

    ``edges`` must be a materialized table of distinct edges. They are salted, partitioned and
    sorted once, so each iteration shuffles only the scores. The score of a dangling vertex (one
    with no outgoing edges) is redistributed evenly; that contribution is the same for all
    vertices, so it is tracked as a single scalar.
    """
    endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (src, outgoing)")
    vertices, vertex_count = materialize_and_count(
        endpoints.groupBy("src").agg(F.sum("outgoing").alias("out"))
    )
    hot_keys = find_hot_keys(edges, ["src"])
    join_keys = ["src", SALT_COLUMN]
    salted_edges = hot_keys.scatter(edges, by="dst").join(
        hot_keys.replicate(vertices).hint("merge"), join_keys
    )

    def compute_score(uniform_mass: float) -> Column:
        return uniform_mass / max(vertex_count, 1) + damping * coalesce(
            "received", lit(0.0)
        )

    received, uniform_mass = vertices.selectExpr("src", "0D AS received"), 1.0
    try:
        salted_edges.persist()
        for _ in range(iterations):
            scored_edges = salted_edges.join(
                hot_keys.replicate(received).hint("merge"), join_keys, "left"
            )
            contribution_sum = F.sum(compute_score(uniform_mass) / col("out")).alias(
                "received"
            )
            received, total_received = checkpoint_and_measure(
                scored_edges.groupBy("dst")
                .agg(contribution_sum)
                .toDF("src", "received"),
                F.sum("received"),
            )
            uniform_mass = 1 - damping * (total_received or 0.0)
    finally:
        salted_edges.unpersist()
    return (
        vertices.join(received, "src", "left")
        .select("src", compute_score(uniform_mass))
        .toDF("id", "score")
    )
