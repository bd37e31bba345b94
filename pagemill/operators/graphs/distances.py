"""Multi-source shortest path distances."""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from pagemill.operators.graphs.shortcuts import build_path_shortcuts
from pagemill.operators.latest import earliest_per_key
from pagemill.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_count,
    read_scratch_tables,
)

_EDGES_PER_BLOCK = 200_000
_LABEL_SCHEMA = "id STRING, distance INT, source STRING"


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its nearest ``source`` and the ``distance`` from it.

    Ties go to the smallest source id.

    A breadth-first search would need one Spark job per hop, and a paginated listing is hundreds
    of hops long. Instead, the edges are range-partitioned by string id into blocks of bounded
    size, which keeps the pages of a listing together. Each iteration fully searches every block
    it reaches, so the iteration count depends on block boundaries crossed rather than on hops.
    When a listing's ids are unrelated, as with opaque cursors, shortcut edges cover its n pages
    in log n iterations. The edges are partitioned once, and each iteration writes only the labels
    it improved.
    """
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _compute_distance_labels(edges, sources)
    )


def _compute_distance_labels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    unique_edges = materialize(
        edges.where("src != dst").select("src", "dst").distinct()
    )
    weighted_edges = unique_edges.withColumn("length", lit(1)).union(
        build_path_shortcuts(unique_edges)
    )
    block_count = max(
        math.ceil(weighted_edges.count() / _EDGES_PER_BLOCK),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    block_edges = materialize(
        weighted_edges.repartitionByRange(block_count, "src", "dst").withColumn(
            "block", spark_partition_id()
        )
    )
    vertex_blocks = materialize(
        block_edges.selectExpr("src AS id", "block AS home").distinct()
    )
    # If an executor is lost, its cached partitions are reloaded from the materialized table.
    cached_edges = block_edges.repartitionById(block_count, "block").persist(
        StorageLevel.DISK_ONLY
    )
    frontier = materialize(
        sources.distinct().selectExpr("id", "0 AS distance", "id AS source")
    )
    label_tables = [frontier]
    try:
        while True:
            seeds = frontier.join(vertex_blocks, "id")
            # Safe to broadcast: at most one row per block.
            active_blocks = broadcast(seeds.selectExpr("home AS block").distinct())
            active_edges = cached_edges.join(active_blocks, "block", "semi").groupBy(
                "block"
            )
            cogrouped = (
                seeds.repartitionById(block_count, "home")
                .groupBy("home")
                .cogroup(active_edges)
            )
            candidates = materialize(
                _select_nearest_labels(
                    cogrouped.applyInArrow(_run_block_dijkstra, _LABEL_SCHEMA)
                )
            )
            frontier, improved_count = materialize_and_count(
                _improvements(candidates, read_scratch_tables(label_tables))
            )
            if not improved_count:
                return _select_nearest_labels(read_scratch_tables(label_tables))
            label_tables.append(frontier)
    finally:
        cached_edges.unpersist()


def _select_nearest_labels(labels: DataFrame) -> DataFrame:
    return earliest_per_key(labels, ["id"], ["distance", "source"])


def _improvements(found: DataFrame, known: DataFrame) -> DataFrame:
    existing = known.join(found, "id", "semi").withColumn("is_new", lit(False))
    candidates = existing.unionByName(found.withColumn("is_new", lit(True)))
    return (
        earliest_per_key(candidates, ["id"], ["distance", "source", "is_new"])
        .where("is_new")
        .drop("is_new")
    )


def _run_block_dijkstra(seeds: pa.Table, edges: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra within a single block."""
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        *(edges[name].to_pylist() for name in ("src", "dst", "length"))
    ):
        adjacency[src].append((dst, length))
    queue = sorted(
        zip(*(seeds[name].to_pylist() for name in ("distance", "source", "id")))
    )
    settled = {}
    while queue:
        distance, source, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = {"id": vertex, "distance": distance, "source": source}
            for target, length in adjacency.get(vertex, ()):
                if target not in settled:
                    heapq.heappush(queue, (distance + length, source, target))
    schema = pa.schema(
        {"id": pa.string(), "distance": pa.int32(), "source": pa.string()}
    )
    return pa.Table.from_pylist(list(settled.values()), schema)
