"""Pseudonymize personal data and secrets with realistic, format-preserving surrogates.

Each surrogate is generated from a keyed hash of the entity, so all mentions of an entity get the
same one, regardless of document or spelling. Spark then checks the whole corpus for collisions: a
surrogate that equals a real entity or another entity's surrogate is regenerated, and for nearly
exhausted formats the unused values are enumerated and assigned directly. The check stores and
shuffles only keyed digests and shapes, never the personal data.
"""

import hmac
import re
from collections.abc import Iterator
from functools import partial
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from pagemill.functions.binding import prevent_inlining
from pagemill.llm.documents import (
    apply_text_udf,
    materialize_lookup,
    other_columns,
    row_key,
)
from pagemill.llm.entities import (
    ENTITY_PREFILTER,
    Mention,
    capacity,
    find_mentions,
    generate_secret_surrogate,
    generate_surrogate,
    surrogate_at_index,
    format_surrogate,
)
from pagemill.llm.person_names import find_common_words
from pagemill.llm.secret_scan import secrets_in_text
from pagemill.operators.running import row_index, with_running_columns
from pagemill.operators.skew import skew_join
from pagemill.operators.unions import union_by_name
from pagemill.scratch import materialize, materialize_and_count, materialize_and_measure
from pagemill.session import shuffle_partitions

SECRET_KIND = "secret"

# After this many consecutive collisions, the entity's format is probably nearly exhausted.
_MAX_RANDOM_ATTEMPTS = 4
_VALUES_PER_ROW = 10_000
_ENTITY_SCHEMA = "entity BINARY, kind STRING, shape STRING"
_DETECTED_ENTITIES_SCHEMA = f"found ARRAY<STRUCT<{_ENTITY_SCHEMA}, certainty INT>>"
_REWRITTEN_SCHEMA = (
    "text STRING, replaced ARRAY<STRUCT<kind STRING, start INT, end INT>>"
)
# Prefixes that introduce a secret but are not sensitive themselves.
_SECRET_PREFIX_PATTERNS = {
    "assign": re.compile(r"""[^:=]*[:=] *["']?"""),
    "access": re.compile("AKIA"),
}


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite ``text`` and add ``replaced``, the ``kind``, ``start`` and ``end`` of each surrogate.

    Handles names, e-mail addresses, phone, card, bank account and social security numbers, and IP
    addresses. Surrogates preserve formatting, capitalization, script, and the gender and
    grammatical case of names, and have valid check digits. Distinct entities get distinct
    surrogates. If a format has no unused values left, the entity is replaced with a unique tag such
    as ``[ipv4-<digest>]``. Secret scan findings get keyed surrogates in the same format, without a
    collision check.

    Output is deterministic for a given secret ``key`` and corpus. Texts without personal data,
    including null and empty ones, are returned unchanged, and long texts are not truncated.
    Duplicate rows are preserved and rewritten identically, ids may be null, and empty input gives
    empty output. An existing ``replaced`` column is overwritten.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    udf_kwargs = {
        "key": key,
        "common": docs.sparkSession.sparkContext.broadcast(find_common_words(docs)),
    }
    detected = apply_text_udf(
        partial(_extract_entities, **udf_kwargs), _DETECTED_ENTITIES_SCHEMA
    )
    mentions = materialize(docs.select(row_key(), inline(detected["found"])))
    canonical_shape = F.max(struct("certainty", "shape"))["shape"].alias("shape")
    draws = _resolve_collisions(
        materialize(mentions.groupBy("entity", "kind").agg(canonical_shape)), key
    )
    observed_shapes = mentions.selectExpr("row_key", "entity", "shape AS seen_as")
    draw_struct = struct(F.hex("entity").alias("entity"), "shape", "draw")
    overrides_by_row = materialize_lookup(
        skew_join(observed_shapes, draws, ["entity"], spread_by="row_key")
        .where("shape != seen_as OR NOT draw <=> 0")
        .groupBy("row_key")
        .agg(collect_set(draw_struct).alias("draws"))
    )
    df = docs.select(
        row_key(),
        "text",
        struct("*").alias("row"),
        prevent_inlining(secrets_in_text()).alias("secrets"),
    ).join(overrides_by_row, "row_key", "left")
    rewritten = apply_text_udf(
        partial(_rewrite_texts, **udf_kwargs),
        _REWRITTEN_SCHEMA,
        col("draws"),
        col("secrets"),
    )
    passthrough_cols = (
        f"row.{name}" for name in other_columns(docs, ["text", "replaced"])
    )
    df = df.select(*passthrough_cols, inline(array(rewritten)))
    return df.select(*other_columns(docs, ["replaced"]), "replaced")


def _hmac_digest(key: bytes, kind: str, value: str) -> bytes:
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def _generate_surrogate_value(
    entity: bytes | None, kind: str, shape: str, draw: int
) -> str:
    """Return the surrogate for attempt ``draw``, or the value at ``-1 - draw`` if negative."""
    if draw < 0:
        return surrogate_at_index(kind, shape, -1 - draw)
    return generate_surrogate(kind, shape, Random(b"%b%d" % (entity, draw)), draw)


def _iter_mentions(
    texts: pa.Array, common: Broadcast
) -> Iterator[tuple[str | None, list[Mention]]]:
    prefilter_mask = pc.match_substring_regex(texts, ENTITY_PREFILTER).to_pylist()
    for text, is_candidate in zip(texts.to_pylist(), prefilter_mask):
        yield text, find_mentions(text, common.value) if is_candidate else []


def _extract_entities(texts: pa.Array, key: bytes, common: Broadcast) -> list[list]:
    def get_distinct_entities(mentions: list[Mention]) -> list[tuple]:
        entities = {
            (_hmac_digest(key, m.kind, m.value), m.kind, m.shape, m.certainty)
            for m in mentions
        }
        return sorted(entities)

    return [
        [
            get_distinct_entities(mentions)
            for _, mentions in _iter_mentions(texts, common)
        ]
    ]


def _resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each ``entity`` with its ``shape`` and a collision-free ``draw``, null if none exists.

    When several entities draw the same unused value, the one with the smallest digest keeps it.
    """
    used_digests = entities.select(col("entity").alias("drawn"))
    pending = entities
    resolved = []
    for attempt in count():
        draws = pending.select(
            "entity", "kind", "shape", lit(attempt).cast("long").alias("draw")
        )
        if attempt >= _MAX_RANDOM_ATTEMPTS:
            draws = _assign_unused_values(
                draws, used_digests, key, most_values=4 * entities.count()
            )
            resolved.append(draws.where("draw IS NULL"))
        draws = materialize(
            _with_candidate_digest(draws.where("draw IS NOT NULL"), key)
        )
        winners = draws.groupBy("drawn").agg(F.min("entity").alias("winner"))
        winners = winners.join(used_digests, "drawn", "anti")
        joined = skew_join(draws, winners, ["drawn"], "left", spread_by="entity")
        is_winner = col("entity").eqNullSafe(col("winner"))
        joined, num_collisions = materialize_and_measure(joined, count_if(~is_winner))
        used_digests = used_digests.union(joined.where(is_winner).select("drawn"))
        pending = joined.where(~is_winner)
        resolved.append(joined.where(is_winner))
        if not num_collisions:
            return union_by_name(
                df.select("entity", "shape", "draw") for df in resolved
            )


def _assign_unused_values(
    draws: DataFrame, used_digests: DataFrame, key: bytes, most_values: int
) -> DataFrame:
    """Reassign draws to unused values in formats with a capacity of at most ``most_values``.

    Entities and values are paired in keyed digest order, and leftover entities get a null draw.
    Larger formats are at least half unused, so random retries succeed quickly for them.
    """

    @arrow_udf("long")
    def capacity_if_small(kind: pa.Array, shape: pa.Array) -> pa.Array:
        sizes = map(capacity, kind.to_pylist(), shape.to_pylist())
        return pa.array(
            [size if size <= most_values else None for size in sizes], pa.int64()
        )

    format_cols = ["kind", "shape"]
    sizes = (
        draws.select(format_cols)
        .distinct()
        .withColumn("size", capacity_if_small(*format_cols))
        .dropna()
    )
    sizes, num_small_formats = materialize_and_count(sizes)
    if not num_small_formats:
        return draws
    indices_sql = f"sequence(first, least(first + {_VALUES_PER_ROW}, size) - 1)"
    all_values = (
        sizes.withColumn(
            "first", expr(f"explode(sequence(0, size - 1, {_VALUES_PER_ROW}))")
        )
        .repartition(shuffle_partitions(draws.sparkSession))
        .withColumn("number", explode(expr(indices_sql)))
        .selectExpr("binary(NULL) AS entity", *format_cols, "-1 - number AS draw")
    )
    unused = materialize(
        _with_candidate_digest(all_values, key).join(used_digests, "drawn", "anti")
    )
    unused = with_running_columns(
        unused, format_cols, ["drawn"], turn=row_index()
    ).select(*format_cols, "turn", "draw")
    draws = materialize(
        skew_join(draws, sizes, format_cols, "left", spread_by="entity")
    )
    ranked = with_running_columns(
        draws.where("size IS NOT NULL"), format_cols, ["entity"], turn=row_index()
    )
    assigned = (
        ranked.drop("draw").join(unused, [*format_cols, "turn"], "left").drop("turn")
    )
    return materialize(draws.where("size IS NULL").unionByName(assigned))


def _with_candidate_digest(draws: DataFrame, key: bytes) -> DataFrame:
    """Add ``drawn``, the digest of each candidate surrogate, hashed the same way as an entity."""

    def append_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                _hmac_digest(key, row["kind"], _generate_surrogate_value(**row))
                for row in batch.to_pylist()
            ]
            yield batch.append_column("drawn", pa.array(digests, pa.binary()))

    df = draws.select("entity", "kind", "shape", "draw")
    return df.mapInArrow(append_digests, f"{_ENTITY_SCHEMA}, draw LONG, drawn BINARY")


def _merge_secret_mentions(
    text: str, mentions: list[Mention], findings: list[dict]
) -> list[Mention]:
    """Add secret scan findings to ``mentions``, merging overlapping spans into a single secret."""
    prefix_ends = {
        finding["start"]: _SECRET_PREFIX_PATTERNS[finding["kind"]]
        .match(text, finding["start"])
        .end()
        for finding in findings
        if finding["kind"] in _SECRET_PREFIX_PATTERNS
    }
    spans = (
        (prefix_ends.get(finding["start"], finding["start"]), finding["end"])
        for finding in findings
    )
    secrets = [Mention(*span, SECRET_KIND, "", "") for span in spans]
    merged = []
    for mention in sorted([*mentions, *secrets]):
        if merged and mention.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(
                end=max(merged[-1].end, mention.end), kind=SECRET_KIND
            )
        else:
            merged.append(mention)
    return merged


def _format_surrogate(
    mention: Mention, surface_form: str, draws: dict[str, tuple], key: bytes
) -> str:
    if mention.kind == SECRET_KIND:
        return generate_secret_surrogate(
            surface_form, Random(_hmac_digest(key, SECRET_KIND, surface_form))
        )
    entity = _hmac_digest(key, mention.kind, mention.value)
    shape, draw = draws.get(entity.hex().upper(), (mention.shape, 0))
    if draw is None:
        return f"[{mention.kind}-{entity.hex()}]"
    return format_surrogate(
        mention,
        surface_form,
        _generate_surrogate_value(entity, mention.kind, shape, draw),
    )


def _rewrite_texts(
    texts: pa.Array, draws: pa.Array, secrets: pa.Array, key: bytes, common: Broadcast
) -> list[list]:
    rewritten_texts, replaced_spans = [], []
    rows = zip(_iter_mentions(texts, common), draws.to_pylist(), secrets.to_pylist())
    for (text, mentions), overrides, findings in rows:
        overrides = {
            row["entity"]: (row["shape"], row["draw"]) for row in overrides or ()
        }
        parts, spans, input_pos, output_pos = [], [], 0, 0
        for mention in _merge_secret_mentions(text, mentions, findings):
            surrogate = _format_surrogate(
                mention, text[mention.start : mention.end], overrides, key
            )
            parts += [text[input_pos : mention.start], surrogate]
            output_pos += mention.start - input_pos + len(surrogate)
            spans.append((mention.kind, output_pos - len(surrogate), output_pos))
            input_pos = mention.end
        rewritten_texts.append("".join([*parts, text[input_pos:]]) if spans else text)
        replaced_spans.append(spans)
    return [rewritten_texts, replaced_spans]
