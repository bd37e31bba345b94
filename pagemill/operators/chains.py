"""Follow pagination links through captured pages.

Advancing one page per join would take one Spark job per page of the longest listing. These
operators use pointer jumping: each iteration multiplies the distance covered by ``_JUMP_FACTOR``,
so a chain of a thousand pages takes four iterations. Pages are identified by ``seq`` alone, so each
iteration shuffles a few numbers per page and no text.

``starts`` has ``kind`` and ``start_url``. ``pages`` is a table with one row per ``kind`` and
``url``, a unique ``seq`` and a ``next_url``. A chain ends at a page without a next link, before an
already visited page, or before a URL with no captured page.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, isnull, lit, posexplode

from pagemill.operators.skew import HotKeys, find_hot_keys, fits_broadcast, skew_join
from pagemill.scratch import materialize, materialize_and_measure

_JUMP_FACTOR = 6


def follow_chains(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``pages`` on each distinct start's chain, with ``start_url`` and ``depth``.

    An optional ``max_pages`` column in ``starts`` limits the length of each chain.
    """
    limit = col("max_pages") if "max_pages" in starts.columns else lit(None)
    visits = _traverse_chains(starts, pages, origin=col("seq"), max_pages=limit)
    start_urls = pages.selectExpr("seq AS origin", "url AS start_url")
    visits_with_start_url = skew_join(visits, start_urls, ["origin"], spread_by="seq")
    return visits_with_start_url.select("start_url", "depth", "seq").join(pages, "seq")


def chain_gaps(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``kind, url, start_url, depth`` for each chain that ends at an uncaptured URL."""
    start_urls = starts.selectExpr(
        "kind", "start_url AS url", "start_url", "0 AS depth"
    ).distinct()
    next_urls = follow_chains(starts, pages).selectExpr(
        "kind", "next_url", "start_url", "depth + 1"
    )
    return (
        start_urls.union(next_urls)
        .where("url IS NOT NULL")
        .join(pages, ["kind", "url"], "anti")
    )


def find_reachable_pages(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows of ``pages`` reachable from any start, without duplicates.

    All starts share one traversal, so the work stays linear even if many chains merge.
    """
    return pages.join(
        _traverse_chains(starts, pages, origin=lit(0), max_pages=lit(None)),
        "seq",
        "semi",
    )


def _traverse_chains(
    starts: DataFrame, pages: DataFrame, origin: Column, max_pages: Column
) -> DataFrame:
    """Extend the traversals by pointer jumping until they converge.

    The state has two row types. A *visit* records that traversal ``origin`` reaches page ``seq``
    after ``depth`` steps, for all depths below ``span``. A *jump*, whose depth is null, records
    that page ``seq`` is exactly ``span`` steps after page ``origin``.
    """
    page_ids = pages.select("kind", "url", "seq")
    visits = (
        starts.groupBy("kind", col("start_url").alias("url"))
        .agg(F.max(max_pages.cast("bigint")).alias("max_pages"))
        .join(page_ids, ["kind", "url"])
        .select(
            origin.alias("origin"),
            "max_pages",
            "seq",
            lit(0).cast("bigint").alias("depth"),
        )
    )
    links = pages.selectExpr("kind", "next_url AS url", "seq AS origin").where(
        "url IS NOT NULL"
    )
    jumps = skew_join(links, page_ids, ["kind", "url"], spread_by="origin").select(
        "origin", "seq"
    )
    state = materialize(visits.unionByName(jumps, allowMissingColumns=True))
    span = 1
    while True:
        state, max_depth = materialize_and_measure(
            _apply_jumps(state, span), F.max("depth")
        )
        span *= _JUMP_FACTOR
        if max_depth is None or max_depth < span - 1:
            return state.where("depth IS NOT NULL").withColumn(
                "depth", col("depth").cast("int")
            )


def _apply_jumps(state: DataFrame, span: int) -> DataFrame:
    """Apply the jumps ``_JUMP_FACTOR - 1`` times. Visits keep every hop, jumps only the last."""
    jumps = state.where("depth IS NULL").select("origin", "seq")
    if (hot_keys := find_hot_keys(state, ["seq"])) or not fits_broadcast(state):
        state_with_stops = _add_stops_by_salted_join(state, jumps, hot_keys)
    else:
        state_with_stops = _add_stops_by_broadcast_join(state, jumps)
    return (
        state_with_stops.select(
            "origin", "max_pages", "depth", posexplode("stops").alias("taken", "seq")
        )
        .withColumn("depth", expr(f"depth + taken * {span}L"))
        .where("seq IS NOT NULL")
        .where(
            f"IF(depth IS NULL, taken = {_JUMP_FACTOR - 1}, max_pages IS NULL OR depth < max_pages)"
        )
        # Keep only the first visit to each page so that traversals terminate on cycles.
        .groupBy("origin", "max_pages", "seq", isnull("depth").alias("is_jump"))
        .agg(F.min("depth").alias("depth"))
        .drop("is_jump")
    )


def _add_stops_by_broadcast_join(state: DataFrame, jumps: DataFrame) -> DataFrame:
    """Add the ``stops`` array without a shuffle; all joins reuse one broadcast of ``jumps``."""
    stop_columns = ["seq", *(f"stop_{hop}" for hop in range(1, _JUMP_FACTOR))]
    for src_column, dst_column in pairwise(stop_columns):
        state = state.join(
            broadcast(jumps.toDF(src_column, dst_column)), src_column, "left"
        )
    return state.withColumn("stops", array(*stop_columns))


def _add_stops_by_salted_join(
    state: DataFrame, jumps: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the ``stops`` array using salted joins.

    The path from a page is its target followed by the path from that target. Every join key is
    therefore a direct target, and one pass over the state finds the hot keys for all the joins.
    """

    def join_paths(df: DataFrame, paths: DataFrame) -> DataFrame:
        joined = hot_keys.join(df, paths, "left", spread_by="origin")
        return joined.withColumn(
            "stops", expr("concat(array(seq), coalesce(stops, array()))")
        )

    paths = jumps.selectExpr("origin AS seq", "array(seq) AS stops")
    for _ in range(_JUMP_FACTOR - 2):
        paths = join_paths(jumps, paths).selectExpr("origin AS seq", "stops")
    return join_paths(state, paths)
