"""Extract columns and rows from HTML pages, in batch or streaming queries.

Pages are parsed in the tasks that scan them and the markup is dropped there, so only extracted
values are shuffled. Spark cannot push filters or projections through a Python UDF: filter the pages
and select the passthrough columns *before* calling these operators.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, struct, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from pagemill.functions.urls import resolve
from pagemill.markup.tree import Element, DocumentIndex, parse
from pagemill.operators.fields import Field, Items, FieldReader, Spec, validate_spec

BatchFilter = Callable[[pa.RecordBatch], pa.RecordBatch]

_RAW_COLUMN = "_raw"
# As Python objects, a page's extracted values can take many times the memory of its markup.
_CHUNK_BYTES = 1 << 20


def extract(
    pages: DataFrame, spec: Spec, *, html: str = "body", address: str = "address"
) -> DataFrame:
    """Return one row per page, with the ``html`` column replaced by the fields of ``spec``.

    ``address`` names the column holding the base URL for resolving links.
    """
    return _extract_fields(pages, {None: spec}, html=html, address=address)


def extract_by_kind(
    pages: DataFrame, specs: Mapping[str, Spec], thin_out: BatchFilter | None = None
) -> DataFrame:
    """Like :func:`extract`, but handle several page layouts in a single scan.

    Each page is parsed with the spec for its ``kind``. Fields with the same name share a column,
    which is null for kinds that lack the field. ``thin_out`` optionally prefilters each Arrow
    batch, to avoid parsing pages that the caller would discard anyway.
    """
    return _extract_fields(
        pages.where(col("kind").isin(*specs)), specs, by="kind", thin_out=thin_out
    )


def explode_items(
    pages: DataFrame, items: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Explode an extracted array into rows of the ``keep`` columns, ``pos`` and the item fields."""
    keep = [name for name in pages.columns if name != items] if keep is None else keep
    # With a non-outer explode, Spark adds a size filter that evaluates the array two more times.
    exploded = pages.select(*keep, posexplode_outer(items).alias("pos", "_item"))
    return exploded.where("pos IS NOT NULL").select(*keep, "pos", "_item.*")


def extract_items(
    pages: DataFrame, items: Items, *, html: str = "body", address: str = "address"
) -> DataFrame:
    """Return one row per item of each page; ``pos`` is the zero-based index within the page."""
    if not isinstance(items, Items):
        raise ValueError("Describe the records with items(selector, **fields).")
    _check_name_collisions(
        items.fields, [*(name for name in pages.columns if name != html), "pos"]
    )
    return explode_items(
        extract(pages, {"_items": items}, html=html, address=address), "_items"
    )


def _extract_fields(
    pages: DataFrame,
    specs: Mapping[str | None, Spec],
    *,
    by: str | None = None,
    html: str = "body",
    address: str = "address",
    thin_out: BatchFilter | None = None,
) -> DataFrame:
    merged_spec = _combined(list(specs.values()))
    passthrough_fields = [field for field in pages.schema if field.name != html]
    _check_name_collisions(merged_spec, [field.name for field in passthrough_fields])
    raw_type = _build_raw_schema(merged_spec)
    arrow_type = to_arrow_type(raw_type)
    readers = {kind: _build_reader(spec) for kind, spec in specs.items()}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache results: refetched pages are often unchanged, and error pages tend to be identical.
        @lru_cache(maxsize=64)
        def parse_page(kind: str | None, markup: str | None) -> dict:
            return readers[kind](
                DocumentIndex(Element("") if markup is None else parse(markup)), 0
            )

        for batch in map(thin_out, batches) if thin_out else batches:
            for chunk in _split_batch(batch, html):
                kinds = chunk[by].to_pylist() if by else [None] * len(chunk)
                raw = [
                    parse_page(kind, markup.as_py())
                    for kind, markup in zip(kinds, chunk[html])
                ]
                yield chunk.drop_columns([html]).append_column(
                    _RAW_COLUMN, pa.array(raw, arrow_type)
                )
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    schema = StructType([*passthrough_fields, StructField(_RAW_COLUMN, raw_type)])
    parsed = pages.mapInArrow(parse_batches, schema)
    output_columns = _finished(merged_spec, col(_RAW_COLUMN), col(address))
    return parsed.select(*(field.name for field in passthrough_fields), *output_columns)


def _split_batch(batch: pa.RecordBatch, html: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``_CHUNK_BYTES`` of markup, never splitting a page."""
    start = chunk_bytes = 0
    lengths = pc.binary_length(batch[html].cast(pa.large_binary())).to_pylist()
    for end, length in enumerate(lengths, start=1):
        chunk_bytes += length or 0
        if chunk_bytes >= _CHUNK_BYTES or end == len(batch):
            yield batch[start:end]
            start, chunk_bytes = end, 0


def _check_name_collisions(spec: Spec, existing_columns: Sequence[str]) -> None:
    if collisions := sorted(set(spec) & set(existing_columns)):
        raise ValueError(
            f"These field names are already taken by columns: {collisions}"
        )


def _combined(specs: Sequence[Spec]) -> Spec:
    """Merge the fields of all ``specs`` into one spec that defines the shared output columns."""
    fields_by_name: dict[str, list[Field | Items]] = {}
    for spec in specs:
        validate_spec(spec)
        for name, field in spec.items():
            fields_by_name.setdefault(name, []).append(field)
    merged_spec = {}
    for name, (first, *others) in fields_by_name.items():
        if any(_field_signature(other) != _field_signature(first) for other in others):
            raise ValueError(f"The specs disagree on what kind of field {name!r} is.")
        if isinstance(first, Items):
            first = Items(
                first.selector, _combined([f.fields for f in (first, *others)])
            )
        merged_spec[name] = first
    return merged_spec


def _field_signature(field: Field | Items) -> tuple:
    return (
        () if isinstance(field, Items) else (field.raw_type, field.then, field.is_link)
    )


def _build_raw_schema(spec: Spec) -> StructType:
    schema = StructType()
    for name, field in spec.items():
        is_nested = isinstance(field, Items)
        schema.add(
            name,
            ArrayType(_build_raw_schema(field.fields)) if is_nested else field.raw_type,
        )
    return schema


def _build_reader(spec: Spec) -> Callable[[DocumentIndex, int], dict]:
    """Build a spec's Python-side reader. It omits ``then``, which is never serialized to a task."""

    def build_items_reader(fields: Spec) -> FieldReader:
        read_item = _build_reader(fields)
        return lambda page, matches: [read_item(page, match) for match in matches]

    field_readers = [
        (
            name,
            field.selector,
            (
                build_items_reader(field.fields)
                if isinstance(field, Items)
                else field.read
            ),
        )
        for name, field in spec.items()
    ]

    def read_fields(page: DocumentIndex, scope: int) -> dict:
        return {
            name: read(page, selector.find(page, scope))
            for name, selector, read in field_readers
        }

    return read_fields


def _finished(spec: Spec, raw: Column, address: Column) -> list[Column]:
    """Build a spec's Spark-side output columns, resolving links and applying ``then``."""

    def transform_field(field: Field | Items, value: Column) -> Column:
        if isinstance(field, Items):
            return transform(
                value, lambda item: struct(*_finished(field.fields, item, address))
            )
        if field.is_link:
            value = resolve(value, address)
        return field.then(value) if field.then else value

    return [
        transform_field(field, raw[name]).alias(name) for name, field in spec.items()
    ]
