"""Find pairs of vertices with common predecessors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    struct,
)

from pagemill.operators.latest import top_n_per_key
from pagemill.operators.skew import many_to_many_join, skew_join
from pagemill.scratch import materialize


def find_shared_predecessors(edges: DataFrame, min_shared: int) -> DataFrame:
    """Find all vertex pairs ``a < b`` with at least ``min_shared`` common predecessors.

    Returns ``a, b, shared, size_a, size_b``. ``edges`` must be a materialized table of distinct
    edges. The result is exact.

    A self-join on the source is quadratic in its out-degree, so each target excludes its
    ``min_shared - 1`` highest-degree sources from the join (prefix filtering: Chaudhuri, Ganti
    and Kaushik, ICDE 2006). A qualifying pair still matches on its lowest-degree common source,
    and the few excluded sources are then checked by lookup.
    """
    if min_shared < 1:
        raise ValueError("Pairs must share at least one predecessor.")
    out_degrees = (
        edges.groupBy("src").agg(count("*").alias("targets")).where("targets > 1")
    )
    eligible_edges = materialize(
        skew_join(edges, out_degrees, ["src"], spread_by="dst")
    )
    excluded_edges = top_n_per_key(
        eligible_edges, ["dst"], [desc("targets"), "src"], min_shared - 1
    )
    target_stats = materialize(
        edges.groupBy("dst")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_shared)
        .join(
            excluded_edges.groupBy("dst").agg(collect_list("src").alias("aside")),
            "dst",
            "left",
        )
    )
    prefixes = materialize(
        eligible_edges.join(excluded_edges, ["src", "dst"], "anti").select("src", "dst")
    )
    prefix_matches = many_to_many_join(
        prefixes.toDF("src", "a"),
        prefixes.toDF("src", "b"),
        ["src"],
        spread_by=("a", "b"),
    )
    pairs = materialize(prefix_matches.where("a < b").groupBy("a", "b").count())
    for side, other_side in (("a", "b"), ("b", "a")):
        side_stats = target_stats.toDF(side, f"size_{side}", f"aside_{side}")
        pairs = skew_join(pairs, side_stats, [side], spread_by=other_side)

    # A source excluded by one side is shared if it also has an edge to the other side.
    probes = pairs.withColumn("src", explode_outer(array_union("aside_a", "aside_b")))
    probes = probes.withColumn("dst", expr("IF(array_contains(aside_a, src), b, a)"))
    probe_results = skew_join(
        probes.withColumn("pair", struct("a", "b")),
        edges.withColumn("found", lit(True)),
        ["src", "dst"],
        "left",
        spread_by="pair",
    )
    return (
        probe_results.groupBy("a", "b", "size_a", "size_b", "count")
        .agg((col("count") + count("found")).alias("shared"))
        .where(col("shared") >= min_shared)
        .drop("count")
    )
