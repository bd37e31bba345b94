"""Build shortcut edges by pointer jumping along paths that have no other incoming edges.

A paginated listing forms such a path: whatever its pages link to, each is linked only from the
previous page and possibly the next one. Pointers connect edges rather than vertices, which keeps
the two directions of a path separate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    isnull,
)

from pagemill.operators.skew import skew_join
from pagemill.scratch import materialize, materialize_and_count, read_scratch_tables


def build_path_shortcuts(edges: DataFrame) -> DataFrame:
    """Return shortcut edges as ``src``, ``dst`` and ``length``.

    ``edges`` must be a materialized table of distinct edges without self-loops. Each shortcut
    represents an existing walk of that length, so adding shortcuts preserves all distances.
    Lengths are powers of two starting at 2, and a path of n hops takes log n iterations.
    """
    pointers, pointer_count = materialize_and_count(_find_predecessor_edges(edges))
    length, levels = 1, [pointers]
    # A path of twice the length needs more than `length` pointers; any left at exit are cycles.
    while pointer_count > length:
        first_jumps = pointers.selectExpr("edge", "earlier AS middle")
        second_jumps = pointers.selectExpr(
            "edge AS middle", "earlier", "2 * length AS length"
        )
        doubled = skew_join(
            first_jumps, second_jumps, ["middle"], spread_by="edge"
        ).where("edge != earlier")
        pointers, pointer_count = materialize_and_count(
            doubled.select(pointers.columns)
        )
        length *= 2
        levels.append(pointers)
    shortcuts = read_scratch_tables(levels).where("length > 1")
    return shortcuts.selectExpr("earlier.dst AS src", "edge.dst AS dst", "length")


def _find_predecessor_edges(edges: DataFrame) -> DataFrame:
    """Pair each path ``edge`` with ``earlier``, its only possible shortest-path predecessor."""
    endpoints = edges.selectExpr("stack(2, dst, src, src, NULL) AS (id, entrance)")
    vertices = endpoints.groupBy("id").agg(
        array_distinct(array(F.min("entrance"), F.max("entrance"))).alias("entrances"),
        count("entrance").alias("inward"),
        count_if(isnull("entrance")).alias("outward"),
    )
    # Drop sink vertices: they make up most of a crawl and cannot extend a path.
    path_vertices = materialize(vertices.where("inward IN (1, 2) AND outward > 0"))
    incoming_edges = path_vertices.selectExpr("explode(entrances) AS id", "id AS dst")
    return (
        skew_join(incoming_edges, path_vertices, ["id"], spread_by="dst")
        .withColumn("ways", array_remove("entrances", col("dst")))
        .where("size(ways) = 1")
        .selectExpr(
            "struct(id AS src, dst) AS edge",
            "struct(get(ways, 0) AS src, id AS dst) AS earlier",
            "1 AS length",
        )
    )
