"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
vertex is merged into the member of its neighbourhood with the lowest hash, using a new hash in
every iteration. The graph shrinks by a constant factor per iteration regardless of its diameter.
Here a neighbourhood is a connected component within one Arrow batch of edges, which only speeds
up convergence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from pagemill.operators.graphs.labels import compose_label_mappings, relabel_edges
from pagemill.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each BIGINT vertex ``id`` with a ``label`` that uniquely identifies its component."""
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings = []
    while True:
        find_roots = partial(_find_local_roots, seed=len(mappings))
        root_edges = materialize(
            edges.select("src", "dst").mapInArrow(
                find_roots, "src LONG, dst LONG, rank LONG"
            )
        )
        mapping = materialize(
            root_edges.groupBy(col("src").alias("id")).agg(
                min_by("dst", "rank").alias("label")
            )
        )
        mappings.append(mapping)
        contracted = relabel_edges(root_edges.where("src != dst"), mapping)
        edges, edge_count = materialize_and_count(
            contracted.where("src != dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )
        if not edge_count:
            return compose_label_mappings(mappings)


def min_component_labels(
    vertex_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex in ``range(vertex_count)`` with the smallest vertex in its component."""
    roots = np.arange(vertex_count)
    while (roots[src] != roots[dst]).any():
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Link each vertex to the minimum-rank vertex of its component within the batch."""
    # Multiplying by an odd number permutes the 64-bit integers, so ranks never collide.
    multiplier = np.random.default_rng(seed).integers(2**62, 2**63) | 1
    for batch in batches:
        endpoints = np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        ranks, first_indices, local_ids = np.unique(endpoints * multiplier, True, True)
        roots = min_component_labels(len(ranks), *np.split(local_ids, 2))
        ids = endpoints[first_indices]
        yield pa.record_batch({"src": ids, "dst": ids[roots], "rank": ranks[roots]})
