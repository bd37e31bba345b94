"""Suggest two-hop neighbours, ranked by path count."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pagemill.operators import running
from pagemill.operators.latest import top_n_per_key
from pagemill.operators.running import with_running_columns
from pagemill.operators.skew import many_to_many_join, get_hot_key_threshold, skew_join
from pagemill.scratch import materialize, materialize_and_count
from pagemill.session import shuffle_partitions

_MAX_HUB_SET_SIZE = 16
_TILE_EDGES_PER_HUB_SET = 40
_INITIAL_CANDIDATES = 4096


def suggest_two_hop_neighbors(edges: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` two-hop neighbours of each ``src``, excluding its direct targets.

    Returns ``src, dst, paths, place``, ranked by path count with ties going to the smaller id.
    ``edges`` must be a materialized table of distinct edges. The result is exact.
    """
    hub_threshold = math.isqrt(get_hot_key_threshold(edges.sparkSession))
    hubs = (
        edges.groupBy(col("src").alias("dst"))
        .count()
        .where(col("count") > hub_threshold)
    )
    path_counts = (
        _count_paths(edges, edges)
        if hubs.isEmpty()
        else _count_paths_with_hubs(edges, hubs, top_n)
    )
    candidates = path_counts.where("src != dst").join(edges, ["src", "dst"], "anti")
    return top_n_per_key(candidates, ["src"], [desc("paths"), "dst"], top_n)


def _count_paths(first_hops: DataFrame, edges: DataFrame) -> DataFrame:
    two_hop_paths = many_to_many_join(
        first_hops.selectExpr("src", "dst AS via"),
        edges.selectExpr("src AS via", "dst"),
        ["via"],
        spread_by=("src", "dst"),
    )
    return two_hop_paths.groupBy("src", "dst").agg(count("*").alias("paths"))


def _count_paths_with_hubs(edges: DataFrame, hubs: DataFrame, top_n: int) -> DataFrame:
    """Compute exact path counts for every candidate that could rank in the ``top_n``.

    A hub with a million followers and a million targets has too many paths to enumerate. Sources
    are grouped by hub set (the ``team`` column), the largest hubs they point to, and the targets
    of each hub set are ranked once. A vertex reached only through the hub set can qualify only if
    its rank is within ``top_n`` plus the number of vertices the source must exclude: itself and
    its direct targets.
    """
    hub_sets = materialize(_build_hub_sets(edges, hubs))
    hub_set_edges = hub_sets.select("src", "team", explode("team").alias("dst"))
    direct_edges = materialize(skew_join(edges, hub_sets, ["src"], spread_by="dst"))
    indexed_edges = with_running_columns(
        direct_edges, ["src"], ["dst"], number=running.row_index()
    )
    last_rank = col("number") + top_n + 1
    ranks = sequence(when(col("number") == 0, 0).otherwise(last_rank), last_rank)
    required_ranks = materialize(
        indexed_edges.select("src", "team", explode(ranks).alias("rank"))
    )

    hub_set_limits = required_ranks.groupBy("team").agg(
        (F.max("rank") + 1).alias("needed")
    )
    top_targets = materialize(
        _top_targets_per_hub_set(hub_set_limits, edges).withColumn(
            "most_first", -col("paths")
        )
    )
    ranked_targets = with_running_columns(
        top_targets, ["team"], ["most_first", "dst"], rank=running.row_index()
    )
    hub_candidates = skew_join(
        required_ranks, ranked_targets, ["team", "rank"], spread_by="src"
    )

    other_paths = materialize(
        _count_paths(edges.join(hub_set_edges, ["src", "dst"], "anti"), edges)
    )
    probes = materialize(skew_join(other_paths, hub_sets, ["src"], spread_by="dst"))
    probes = probes.select("src", explode("team").alias("via"), "dst")
    second_hops = edges.selectExpr("src AS via", "dst")
    matched_hub_paths = skew_join(
        probes, second_hops, ["via", "dst"], "semi", spread_by="src"
    )
    return (
        hub_candidates.select("src", "dst", "paths")
        .union(matched_hub_paths.groupBy("src", "dst").count())
        .distinct()
        .unionByName(other_paths)
        .groupBy("src", "dst")
        .agg(F.sum("paths").alias("paths"))
    )


def _top_targets_per_hub_set(hub_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``paths`` counts for at least the top ``needed`` targets of each hub set.

    Hub sets and targets are hash-partitioned into buckets. Each tile pairs a hub set bucket with
    a target bucket, holds the edges between them, and returns only its local top targets per hub
    set, so individual paths are never expanded into rows.
    """
    spark = edges.sparkSession
    hub_sets, hub_set_count = materialize_and_count(hub_sets)
    members = hub_sets.select("team", explode("team").alias("src"))
    hub_edges, hub_edge_count = materialize_and_count(
        skew_join(
            edges, members.select("src").distinct(), ["src"], "semi", spread_by="dst"
        )
    )
    grid_rows = max(
        math.ceil(hub_set_count / get_hot_key_threshold(spark)),
        shuffle_partitions(spark),
    )
    grid_columns = 1 + hub_edge_count // (
        _TILE_EDGES_PER_HUB_SET * get_hot_key_threshold(spark)
    )

    def hash_bucket(column_name: str, bucket_count: int) -> Column:
        return pmod(F.hash(column_name), lit(bucket_count))

    tiled_hub_sets = hub_sets.withColumn(
        "row", hash_bucket("team", grid_rows)
    ).withColumn("column", explode(sequence(lit(0), lit(grid_columns - 1))))
    hubs_by_row = materialize(
        members.select(hash_bucket("team", grid_rows).alias("row"), "src").distinct()
    )
    tiled_edges = many_to_many_join(
        hubs_by_row, hub_edges, ["src"], spread_by=("row", "dst")
    )
    tiled_edges = tiled_edges.withColumn("column", hash_bucket("dst", grid_columns))
    return (
        tiled_hub_sets.unionByName(tiled_edges, allowMissingColumns=True)
        .repartition(shuffle_partitions(spark), "row", "column")
        .groupBy("row", "column")
        .applyInArrow(_top_targets_in_tile, "team ARRAY<LONG>, dst LONG, paths LONG")
    )


def _top_targets_in_tile(tile: pa.Table) -> pa.Table:
    hub_sets, edges = (tile.filter(pc.is_valid(tile[name])) for name in ("team", "dst"))
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    targets, target_indices = np.unique(edges["dst"].to_numpy(), return_inverse=True)
    hubs, offsets = np.unique(edges["src"].to_numpy(), return_index=True)
    targets_by_hub = dict(zip(hubs.tolist(), np.split(target_indices, offsets[1:])))
    results = [np.empty((3, 0), np.int64)]
    for i, hub_set in enumerate(hub_sets.select(["team", "needed"]).to_pylist()):
        if target_lists := [
            targets_by_hub[hub] for hub in hub_set["team"] if hub in targets_by_hub
        ]:
            top_targets, path_counts = _top_k_by_frequency(
                target_lists, hub_set["needed"], len(targets)
            )
            results.append(
                np.stack(
                    [np.full(len(top_targets), i), targets[top_targets], path_counts]
                )
            )
    hub_set_indices, top_targets, path_counts = np.concatenate(results, axis=1)
    return pa.table(
        {
            "team": hub_sets["team"].take(hub_set_indices),
            "dst": top_targets,
            "paths": path_counts,
        }
    )


def _top_k_by_frequency(
    arrays: list[np.ndarray], k: int, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` most frequent values in the sorted ``arrays``, with their counts.

    All values are below ``upper_bound``. Ties go to the smaller value, so the search stops early
    once ``k`` values appear in every array.
    """
    limit = _INITIAL_CANDIDATES
    while True:
        counts = np.bincount(
            np.concatenate([arr[: arr.searchsorted(limit)] for arr in arrays])
        )
        if limit >= upper_bound or np.count_nonzero(counts == len(arrays)) >= k:
            break
        limit *= 4
    for min_count in range(len(arrays), 0, -1):
        if len(candidates := np.flatnonzero(counts >= min_count)) >= k:
            break
    top_values = candidates[np.argsort(-counts[candidates], kind="stable")[:k]]
    return top_values, counts[top_values]


def _build_hub_sets(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build each source's hub set from the hubs whose out-degree is close to that of its largest.

    Paths through its other hubs are enumerated in full. Excluding much smaller hubs limits the
    number of distinct hub sets that contain a very large hub.
    """
    edges_to_hubs = skew_join(edges, hubs, ["dst"], spread_by="src")
    top_hubs = top_n_per_key(
        edges_to_hubs, ["src"], [desc("count"), "dst"], _MAX_HUB_SET_SIZE
    ).groupBy("src")
    return top_hubs.agg(
        collect_list(struct("dst", "count")).alias("hubs"),
        F.max("count").alias("largest"),
    ).selectExpr(
        "src", "sort_array(filter(hubs, hub -> 4 * hub.count >= largest).dst) AS team"
    )
