"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. All PartEnum signatures are compared in packed form. Most sets share too few to have a match.
3. The remaining candidates keep their rarest shared signatures, just enough that similar sets have
   one in common, and are assigned to those signatures' buckets (the ``pool`` column).
4. Each bucket is split into tiles of bounded size, where exact similarities are computed. A tile
   returns one row per linked set, never pairs, and connected components merge the tiles' results.

Unless links are counted, each block of a bucket is first compared only with itself and its two
neighbours. That connects a cluster of near-duplicates, whose remaining pairs then need no
comparison. Only the sets outside the bucket's largest component are compared with all the others.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from pagemill.llm.arrays import Lists, offsets
from pagemill.llm.documents import (
    apply_text_udf,
    materialize_lookup,
    pieces,
    row_key,
    text_column,
    with_struct_fields,
    exclude_rows,
)
from pagemill.llm.partenum import CELL_SUBSETS, PartEnum
from pagemill.llm.words import shingle_sets
from pagemill.operators.graphs.components import (
    connected_components,
    min_component_labels,
)
from pagemill.operators.skew import skew_join
from pagemill.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_and_count,
    materialize_and_measure,
)
from pagemill.session import shuffle_partitions

_SIGNATURES_PER_SHARD = 500_000
_MIN_SHARDS = 256
_PACK_BATCH_SIZE = 300_000
_SIGNATURE_BATCH_SIZE = 200_000
_MULTIPLE_OWNERS = 0
_SHINGLES_PER_BLOCK = 500_000
_MAX_MATRIX_CELLS = 1 << 22


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_sets: int = 1024,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than
    ``shingle_words`` words is one shingle. ``block_sets`` controls the tile size and does not
    affect the result.

    Returns each row's ``row_key``, ``doc_id``, ``n_shingles``, ``is_linked`` and ``component_id``,
    the smallest id in its connected component. ``representative`` is the ``row_key`` of the row
    with that id. ``count_links`` adds ``n_links``, the number of other rows it is linked to, which
    requires comparing all pairs in a cluster of near-duplicates.

    Null or blank texts are never linked, and long texts are not truncated. Each row is treated as
    a separate document, even if its id is null or duplicated, so duplicate rows are linked. Other
    columns are ignored, and empty input returns no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    scheme = PartEnum(min_similarity)
    texts = docs.select(row_key(), text_column())

    def compute() -> DataFrame:
        profiles, total_shingles = _profile_texts(texts, scheme, shingle_words)
        sets = materialize(_deduplicate_sets(profiles))
        shards = math.ceil(
            total_shingles * scheme.signatures_per_feature() / _SIGNATURES_PER_SHARD
        )
        shared_counts = _count_shared_signatures(
            texts, scheme, shingle_words, max(shards, _MIN_SHARDS)
        )
        candidates = materialize(_select_candidates(sets, shared_counts))
        members = materialize(_with_shingles(candidates, texts, shingle_words))
        memberships = _explode_memberships(
            _merge_buckets(_assign_buckets(members, scheme))
        )
        find_links = _find_all_links if count_links else _find_spanning_links
        result = _join_components_to_rows(
            profiles,
            sets,
            candidates,
            find_links(memberships, members, min_similarity, block_sets),
        )
        return result if count_links else result.drop("n_links")

    return materialize_with_cleanup(docs.sparkSession, compute)


def keep_representatives(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, given their :func:`jaccard_join` result.

    The row with the smallest id is kept, and only once if it is duplicated. Texts without words
    belong to no cluster and are all kept.
    """
    linked = components.where("is_linked")
    is_representative = col("row_key") == col("representative")
    duplicate_keys = materialize_lookup(
        linked.where(is_representative).groupBy("row_key").count().where("count > 1")
    )
    non_representative_keys = linked.where(~is_representative).select("row_key")
    unique_docs = exclude_rows(
        docs, non_representative_keys.union(duplicate_keys.select("row_key"))
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(duplicate_keys, row_key() == duplicate_keys["row_key"], "semi")
        .select(row_key(), struct("*").alias("row"))
        .groupBy("row_key")
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_digests(sets: Lists) -> np.ndarray:
    """Return a 128-bit digest of each set as two 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(
        -1, 2
    )


def _profile_texts(
    texts: DataFrame, scheme: PartEnum, shingle_words: int
) -> tuple[DataFrame, int]:
    """Return each row's ``digest`` and ``needed`` points per band, and the total shingle count."""

    def profile_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_words)
        digests = pa.StructArray.from_arrays(
            list(_compute_digests(sets).T), ["high", "low"]
        )
        required_points = [[] for _ in range(len(sets))]
        for band in scheme.bands(sets.sizes):
            for set_index, points in zip(band.sets.tolist(), band.needed.tolist()):
                required_points[set_index].append(points)
        return [sets.sizes, digests, required_points]

    schema = "n_shingles LONG, digest STRUCT<high LONG, low LONG>, needed ARRAY<INT>"
    profiles = with_struct_fields(texts, apply_text_udf(profile_batch, schema)).drop(
        "text"
    )
    return materialize_and_measure(profiles, coalesce(F.sum("n_shingles"), lit(0)))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set. ``first`` orders rows by id, nulls last."""
    sort_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    return (
        profiles.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "needed")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    )


def _count_shared_signatures(
    texts: DataFrame, scheme: PartEnum, shingle_words: int, shards: int
) -> DataFrame:
    """Count the signatures that each ``owner`` (a set in one band) shares with other sets.

    Signatures are shuffled as per-shard arrays of 32-bit values, which are much smaller than rows.
    Hash collisions and duplicates can only inflate a count, so there are no false negatives.
    """
    packed = texts.select("text").mapInArrow(
        partial(
            _pack_signatures, scheme=scheme, shingle_words=shingle_words, shards=shards
        ),
        "shard LONG, signatures ARRAY<INT>, owners ARRAY<LONG>, sharers ARRAY<LONG>",
    )
    shared_owners = packed.groupBy("shard").applyInArrow(
        _find_shared_signature_owners, "owner LONG"
    )
    return shared_owners.groupBy("owner").agg(count("*").alias("shared"))


def _pack_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum, shingle_words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    hashes, owners, seen = [], [], set()
    for chunk in pieces(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        set_ids = _compute_digests(sets)[:, 0]
        is_new = np.zeros(len(sets), bool)
        for set_index, set_id in enumerate(set_ids.tolist()):
            is_new[set_index] = set_id not in seen
            seen.add(set_id)
        sets = sets.where(np.repeat(is_new, sets.sizes))
        for band_index, band in enumerate(scheme.bands(sets.sizes)):
            signatures = band.sign(sets)
            hashes.append(signatures.values)
            owners.append(np.repeat(set_ids[band.sets] ^ band_index, signatures.sizes))
        if sum(map(len, hashes)) >= _PACK_BATCH_SIZE:
            yield _partition_by_shard(
                np.concatenate(hashes), np.concatenate(owners), shards
            )
            hashes, owners, seen = [], [], set()
    if hashes:
        yield _partition_by_shard(
            np.concatenate(hashes), np.concatenate(owners), shards
        )


def _partition_by_shard(
    hashes: np.ndarray, owners: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition signatures by shard, deduplicating them so that a frequent one cannot cause skew.

    Owners of a signature that repeats within this batch are already known to share it. They are
    emitted as ``sharers``, which any shard can pass through.
    """
    _, first_indices, inverse, counts = np.unique(hashes, True, True, True)
    is_duplicate = counts[inverse] > 1
    first_indices = np.sort(first_indices)
    signature_shards = (hashes[first_indices] >> 32).view(np.int64) % shards
    owner_shards = owners[is_duplicate] % shards
    used_shards = np.union1d(signature_shards, owner_shards)

    def group_by_shard(values: np.ndarray, shard_ids: np.ndarray) -> pa.ListArray:
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        return Lists(
            values[order],
            np.searchsorted(shard_ids[order], np.append(used_shards, shards)),
        ).to_arrow()

    columns = {
        "shard": used_shards,
        "signatures": group_by_shard(
            hashes[first_indices].astype(np.int32), signature_shards
        ),
        "owners": group_by_shard(
            np.where(is_duplicate, _MULTIPLE_OWNERS, owners)[first_indices],
            signature_shards,
        ),
        "sharers": group_by_shard(owners[is_duplicate], owner_shards),
    }
    return pa.record_batch(columns)


def _find_shared_signature_owners(shard: pa.Table) -> pa.Table:
    """Return each owner's id once for every signature that it shares with another owner."""
    signatures, owners, known_sharers = (
        Lists.from_arrow(shard[name]).values
        for name in ("signatures", "owners", "sharers")
    )
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    same_as_previous = signatures[1:] == signatures[:-1]
    run_ids = offsets(~same_as_previous)[: len(owners)]
    is_shared = np.zeros(len(owners), bool)
    is_shared[run_ids[1:][same_as_previous & (owners[1:] != owners[:-1])]] = True
    return pa.table(
        {"owner": np.concatenate([owners[is_shared[run_ids]], known_sharers])}
    )


def _select_candidates(sets: DataFrame, shared_counts: DataFrame) -> DataFrame:
    """Select the sets that may have a match and assign each a ``vertex`` id.

    Each required point takes at least one shared signature.
    """
    qualifying_bands = (
        sets.select("digest", posexplode("needed").alias("slot", "points"))
        .withColumn("owner", col("digest.high").bitwiseXOR(col("slot")))
        .join(shared_counts, "owner")
        .where("shared >= points")
    )
    candidates = sets.join(qualifying_bands, "digest", "semi").drop("needed")
    return candidates.withColumn("vertex", monotonically_increasing_id())


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles from one text per candidate, which is cheaper than storing all sets."""
    lookup = materialize_lookup(
        candidates.select("first.row_key", "vertex", "copies", "n_shingles")
    )
    candidate_texts = (
        texts.join(lookup, "row_key").drop("row_key").dropDuplicates(["vertex"])
    )
    shingles = apply_text_udf(
        lambda texts: [shingle_sets(texts, shingle_words).to_arrow()],
        "shingles ARRAY<LONG>",
    )
    return with_struct_fields(candidate_texts, shingles).drop("text")


def _compute_member_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[pa.RecordBatch]:
    for members in pieces(batches, _SIGNATURE_BATCH_SIZE, "shingles"):
        signed_shingles = Lists.from_arrow(members["shingles"])
        sets = Lists(signed_shingles.values.view(np.uint64), signed_shingles.bounds)
        for band_index, band in enumerate(scheme.bands(sets.sizes)):
            columns = {
                "vertex": members["vertex"].take(band.sets),
                "slot": np.full(len(band.sets), band_index),
                "needed": band.needed,
                "signatures": band.sign(sets).to_arrow(),
            }
            yield pa.record_batch(columns)


def _assign_buckets(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign each ``vertex`` to buckets (``pools``) by prefix filtering on its signatures.

    A signature's bucket id is the smallest vertex that has it. All sets rank signatures in the same
    order, most frequent first, and skip them until the required points are reached. The skipped
    signatures alone cannot make a pair similar, so both sets of a similar pair keep the rarest
    signature that they share.
    """
    signatures = members.select("vertex", "shingles").mapInArrow(
        partial(_compute_member_signatures, scheme=scheme),
        "vertex LONG, slot LONG, needed LONG, signatures ARRAY<LONG>",
    )
    signatures = signatures.select(
        "*", posexplode("signatures").alias("place", "hash")
    ).drop("signatures")
    shared_signatures = (
        signatures.groupBy("hash")
        .agg(count("*").alias("holders"), F.min("vertex").alias("pool"))
        .where("holders > 1")
    )
    order = desc("holders"), "hash"
    partition_window = Window.partitionBy(
        "vertex", "slot", expr(f"place DIV {len(CELL_SUBSETS)}")
    )
    cumulative_window = Window.partitionBy("vertex", "slot").orderBy(*order)
    earns_point = (
        row_number().over(partition_window.orderBy(*order)).isin(1, len(CELL_SUBSETS))
    )
    return materialize(
        skew_join(signatures, shared_signatures, ["hash"], spread_by="vertex")
        .repartition("vertex")
        .withColumn("earns_point", earns_point)
        .withColumn("points", count_if("earns_point").over(cumulative_window))
        .where("points >= needed")
        .groupBy("vertex")
        .agg(sort_array(collect_set("pool")).alias("pools"))
    )


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge each bucket into the first bucket of the vertex that serves as its id.

    A cluster of near-duplicates fills many buckets with almost the same sets; this combines them.
    """
    memberships = buckets.select("vertex", explode("pools").alias("pool"))
    merge_targets = buckets.selectExpr("vertex AS pool", "pools[0] AS home")
    return materialize(
        skew_join(memberships, merge_targets, ["pool"], "left", spread_by="vertex")
        .groupBy("vertex")
        .agg(sort_array(collect_set(coalesce("home", "pool"))).alias("pools"))
    )


def _explode_memberships(buckets: DataFrame) -> DataFrame:
    """Return one row per set and bucket, with ``settled`` initialized to false."""
    memberships = buckets.select(
        "vertex", "pools", posexplode("pools").alias("place", "pool")
    )
    earlier_buckets = F.slice("pools", 1, col("place")).alias("earlier_pools")
    return memberships.select(
        "vertex", "pool", earlier_buckets, lit(False).alias("settled")
    )


def _find_all_links(
    seats: DataFrame, members: DataFrame, least: Fraction, block_sets: int
) -> DataFrame:
    """Return each linked set's ``id``, component ``label`` and number of ``links``."""
    links = _compare_blocks(
        seats,
        _plan_blocks(seats, members, block_sets),
        members,
        least,
        _all_partner_blocks(),
    )
    degrees = links.groupBy(col("src").alias("id")).agg(F.sum("links").alias("links"))
    return connected_components(links).join(degrees, "id")


def _find_spanning_links(
    seats: DataFrame, members: DataFrame, least: Fraction, block_sets: int
) -> DataFrame:
    """Return the same components as :func:`_find_all_links`, with ``links`` always set to 1."""
    seats = seats.withColumn("earlier_pools", array().cast("array<long>"))
    block_plan, max_blocks = materialize_and_measure(
        _plan_blocks(seats, members, block_sets), F.max("blocks")
    )
    adjacent_blocks = array(
        *(pmod(col("block") + step, "blocks") for step in (-1, 0, 1))
    )
    labels = connected_components(
        _compare_blocks(
            seats, block_plan, members, least, array_distinct(adjacent_blocks)
        )
    )
    if (max_blocks or 0) > 3:
        large_buckets = skew_join(
            seats, block_plan.where("blocks > 3"), ["pool"], "semi", spread_by="vertex"
        )
        seats = materialize(_mark_largest_component_settled(large_buckets, labels))
        block_plan, num_open_buckets = materialize_and_count(
            _plan_blocks(seats, members, block_sets).where("open > 0")
        )
        if num_open_buckets:
            links = _compare_blocks(
                seats, block_plan, members, least, _all_partner_blocks()
            ).select("src", "dst")
            labels = connected_components(links.union(labels.select("id", "label")))
    return labels.withColumn("links", lit(1))


def _mark_largest_component_settled(seats: DataFrame, labels: DataFrame) -> DataFrame:
    seats = materialize(
        seats.join(labels.withColumnRenamed("id", "vertex"), "vertex", "left")
    )
    component_sizes = seats.dropna(subset="label").groupBy("pool", "label").count()
    largest = component_sizes.groupBy("pool").agg(
        F.max(struct("count", "label")).alias("largest")
    )
    with_largest = skew_join(seats, largest, ["pool"], "left", spread_by="vertex")
    is_settled = coalesce(col("label") == col("largest.label"), lit(False))
    return with_largest.withColumn("settled", is_settled).drop("label", "largest")


def _plan_blocks(seats: DataFrame, members: DataFrame, block_sets: int) -> DataFrame:
    """Compute the number of ``blocks`` per bucket. The first ``open`` ones hold unsettled sets."""

    def count_blocks(condition: Column) -> Column:
        num_sets = count_if(condition)
        num_shingles = F.sum(when(condition, col("n_shingles")))
        return F.least(
            ceil(greatest(num_sets / block_sets, num_shingles / _SHINGLES_PER_BLOCK)),
            num_sets,
        )

    unsettled_blocks = count_blocks(~col("settled"))
    settled_blocks = count_blocks(col("settled"))
    return (
        seats.join(members.select("vertex", "n_shingles"), "vertex")
        .groupBy("pool")
        .agg(
            count("*").alias("sets"),
            unsettled_blocks.alias("open"),
            (unsettled_blocks + settled_blocks).alias("blocks"),
        )
        .where("sets > 1")
    )


def _all_partner_blocks() -> Column:
    """Return all blocks to compare with, skipping settled pairs, which are already connected."""
    return sequence(lit(0), expr("IF(settled, open, blocks) - 1"))


def _compare_blocks(
    seats: DataFrame,
    block_plan: DataFrame,
    members: DataFrame,
    least: Fraction,
    partner_blocks: Column,
) -> DataFrame:
    """Compare each block with its ``partner_blocks`` and materialize the resulting links."""
    tiles = _assign_tiles(
        skew_join(seats, block_plan, ["pool"], spread_by="vertex"),
        members,
        partner_blocks,
    )
    links = tiles.groupBy("pool", "low", "high").applyInArrow(
        lambda tile: _link_tile(tile, least), "src LONG, dst LONG, links LONG"
    )
    return materialize(links)


def _assign_tiles(
    seats: DataFrame, members: DataFrame, partner_blocks: Column
) -> DataFrame:
    """Hash sets into blocks and replicate each to a (``low``, ``high``) tile per partner block."""
    block_expr = "IF(settled, open, 0) + pmod(xxhash64(vertex), IF(settled, blocks - open, open))"
    tiles = (
        seats.join(members, "vertex")
        .withColumn("block", expr(block_expr))
        .withColumn("other", explode(partner_blocks))
        .select(
            "pool",
            F.least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            *("block", "vertex", "copies", "shingles", "earlier_pools"),
        )
    )
    # Spark sizes tasks by input size and would otherwise coalesce these compute-heavy tiles.
    return tiles.repartition(
        shuffle_partitions(seats.sparkSession), "pool", "low", "high"
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's component root within the tile and its linked document count.

    Each pair is counted once: in the tile of its two blocks, in the first bucket containing both.
    """
    tile = tile.sort_by("block")
    blocks, vertices, copies = (
        tile[name].to_numpy() for name in ("block", "vertex", "copies")
    )
    left = slice(0, np.count_nonzero(blocks == tile["low"][0].as_py()))
    right = slice(np.count_nonzero(blocks != tile["high"][0].as_py()), len(blocks))
    sets = Lists.from_arrow(tile["shingles"])
    # common / (a + b - common) >= p / q is equivalent to common * (p + q) >= (a + b) * p.
    p, q = threshold.as_integer_ratio()
    scaled_sizes = sets.sizes * p
    adjacency = (
        _intersection_sizes(sets, left, right) * (p + q)
        >= scaled_sizes[left, None] + scaled_sizes[right]
    )
    adjacency &= (
        _intersection_sizes(Lists.from_arrow(tile["earlier_pools"]), left, right) == 0
    )
    adjacency = np.triu(adjacency, 1 - right.start)
    link_counts = np.zeros(len(blocks), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    roots = _find_component_roots(adjacency, right.start, len(blocks))
    return pa.table(
        {"src": vertices, "dst": vertices[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _intersection_sizes(sets: Lists, left: slice, right: slice) -> np.ndarray:
    """Compute intersection sizes of left and right sets by matrix multiplication.

    The entry for a set paired with itself is not meaningful.
    """
    _, value_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_informative = (frequencies > 1) & (frequencies < len(sets))
    rows = sets.owners()[is_informative[value_ids]]
    columns = offsets(is_informative)[value_ids[is_informative[value_ids]]]
    shape = len(sets.sizes[left]), len(sets.sizes[right])
    overlaps = np.full(shape, np.count_nonzero(frequencies == len(sets)))
    num_columns = np.count_nonzero(is_informative)
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _find_component_roots(
    adjacency: np.ndarray, column_offset: int, num_sets: int
) -> np.ndarray:
    """Return the smallest index in each set's component.

    Each iteration follows one link per set, which avoids building the full edge list.
    """
    roots = np.arange(num_sets)
    while (
        cross_edges := adjacency
        & (roots[: len(adjacency), None] != roots[column_offset:])
    ).any():
        rows, columns = (np.flatnonzero(cross_edges.any(axis)) for axis in (1, 0))
        left = np.concatenate([rows, cross_edges.argmax(0)[columns]])
        right = np.concatenate([cross_edges.argmax(1)[rows], columns]) + column_offset
        roots = min_component_labels(num_sets, roots[left], roots[right])[roots]
    return roots


def _join_components_to_rows(
    profiles: DataFrame, sets: DataFrame, candidates: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each set's component and link count back to its input rows."""
    linked = materialize(
        candidates.join(links.withColumnRenamed("id", "vertex"), "vertex")
    )
    representatives = linked.groupBy("label").agg(F.min("first").alias("head"))
    linked = skew_join(linked, representatives, ["label"], spread_by="vertex")
    set_results = sets.join(
        linked.select("digest", "head", "links"), "digest", "left"
    ).select(
        "digest",
        coalesce("head", "first")["row_key"].alias("head"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    representative = coalesce("head", "row_key")
    return skew_join(
        profiles, set_results, ["digest"], "left", spread_by="row_key"
    ).select(
        "row_key",
        "row_key.doc_id",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("n_links") > 0, lit(False)).alias("is_linked"),
        representative["doc_id"].alias("component_id"),
        representative.alias("representative"),
    )
