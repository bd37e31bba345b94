"""Output tables stored as folders of plain Spark writes, with atomic commits.

Each write goes to a new numbered subfolder (a part) and is committed by a marker file next to it.
Readers therefore never see partial writes, a failed job leaves the table unchanged, one listing
gives the table's state, and nothing is modified or deleted in place. A table supports one writer
at a time: a write that overlaps with another fails instead of committing.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit
from pyspark.sql.types import StructType

from pagemill.operators.bloom import bloom_semi_join
from pagemill.operators.skew import fits_broadcast
from pagemill.operators.versions import Versions
from pagemill.scratch import materialize, materialize_and_count
from pagemill.sources.folders import Folder
from pagemill.sources.parts import (
    Part,
    active_parts,
    commit_marker_name,
    next_part_number,
    parse_parts,
    next_part,
)

log = logging.getLogger(__name__)

# Auto-compaction is evaluated every PARTS_PER_CHECK active parts and forced at MOST_PARTS.
PARTS_PER_CHECK = 16
MOST_PARTS = 256


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table concurrently. This write was not committed; retry it."""


class _BaseTable:
    """Base class for both table types. ``file_format`` is ``parquet`` or ``json``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        compacts: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(schema)
        self._format = file_format
        self._partition_by = partition_by
        self._compacts = compacts
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(active_parts(self._parts()))

    def obsolete_folders(self) -> list[str]:
        """Return the subfolders superseded by later writes, for a retention policy to remove.

        Keep them for as long as a reader may still use them or a stopped stream may restart.
        """
        parts = self._parts()
        first_active = min((part.number for part in active_parts(parts)), default=0)
        return [
            f"{self.path}/{part.name}" for part in parts if part.number < first_active
        ]

    def compact(self) -> None:
        """Rewrite the table as a single part, so that reading it is a plain scan."""
        self._compact(self._parts())

    def _compact(self, parts: list[Part]) -> None:
        if len(active_parts(parts)) > 1:
            self._write(self._combined(active_parts(parts)), parts, is_whole=True)

    def _parts(self) -> list[Part]:
        return parse_parts(self._folder.names())

    def _add(self, rows: DataFrame, parts: list[Part], label: str | None) -> DataFrame:
        for part in parts if label else ():
            if part.label == label and part.is_finished:
                log.info("Skipped %s, which %s already holds", label, self.path)
                return self._scan([part])
        new_part = self._write(rows, parts, is_whole=False, label=label)
        if self._is_worth_compacting(active_parts([*parts, new_part])):
            self._compact([*parts, new_part])
        return self._scan([new_part])

    def _write(
        self,
        rows: DataFrame,
        parts: list[Part],
        is_whole: bool,
        label: str | None = None,
    ) -> Part:
        """Write and commit the next part, failing if another writer has changed ``parts``."""
        new_part = next_part(parts, is_whole, label)
        writer = rows.select(*self._stored_schema.names).to(self._stored_schema).write
        writer.format(self._format).partitionBy(*self._partition_by).save(
            f"{self.path}/{new_part.name}"
        )
        if {part for part in self._parts() if part.name != new_part.name} - set(parts):
            raise ConcurrentWriteError(f"Another job is writing to {self.path}.")
        self._folder.touch(commit_marker_name(new_part.name))
        log.info("Wrote %s/%s", self.path, new_part.name)
        return new_part

    def _is_worth_compacting(self, parts: Sequence[Part]) -> bool:
        if not self._compacts or len(parts) % PARTS_PER_CHECK:
            return False
        base_size, *delta_sizes = (self._folder.size_of(part.name) for part in parts)
        return sum(delta_sizes) >= base_size or len(parts) >= MOST_PARTS

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts)

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.format(self._format).schema(self._stored_schema)
        paths = [f"{self.path}/{part.name}" for part in parts]
        return (
            reader.option("basePath", self.path)
            .load(paths)
            .select(*self._stored_schema.names)
        )


class Table(_BaseTable):
    """A table that supports append and overwrite, without deduplication.

    With ``compacts``, small appends are compacted once their total size reaches that of the base
    part. ``view`` is a transformation applied to the stored rows on read.
    """

    def __init__(
        self, *args, view: Callable[[DataFrame], DataFrame] | None = None, **options
    ):
        super().__init__(*args, **options)
        self._view = view or (lambda df: df)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._view(self._scan(active_parts(self._parts())))

    def read_before(self, label: str) -> DataFrame:
        """Return the snapshot before the append with this ``label``, even after compaction."""
        parts = takewhile(
            lambda part: part.label != label or not part.is_finished, self._parts()
        )
        return self._view(self._scan(active_parts(list(parts))))

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them as stored. Skip the write if ``label`` is already committed."""
        return self._add(rows, self._parts(), label)

    def extend(
        self, get_new_rows: Callable[[DataFrame], DataFrame | None]
    ) -> DataFrame:
        """Append what ``get_new_rows`` derives from the stored rows; fail on a concurrent write."""
        parts = self._parts()
        rows = get_new_rows(self._scan(active_parts(parts)))
        return self._scan([]) if rows is None else self._add(rows, parts, None)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._scan([self._write(rows, self._parts(), is_whole=True)])


class KeyedTable(_BaseTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only its own rows as a delta, so its cost does not grow with the table. Reads
    merge the deltas into the first part, the base, without shuffling unaffected rows. The table is
    compacted once the deltas reach the size of the base, which keeps write amplification low.
    Columns listed in ``totals`` are summed instead of overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        totals: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._versions = Versions(schema, keys, totals)
        self._columns = self._versions.schema.names
        stored_schema = self._versions.stamped_schema
        super().__init__(
            spark, path, stored_schema, file_format=file_format, compacts=True
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._combined(active_parts(self._parts())).select(*self._columns)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df`` on whichever key columns it contains."""
        return self._looked_up(active_parts(self._parts()), keys_df).select(
            *self._columns
        )

    def upsert(
        self, rows: DataFrame, *, label: str | None = None, **options
    ) -> DataFrame:
        """Insert new keys and overwrite the supplied fields of existing ones.

        For each field, the value with the highest ``order`` (integer columns) wins, and ties go to
        the later upsert. Columns missing from ``rows`` are left unchanged, and nulls are ignored
        unless ``nulls_overwrite`` is set. Arrays and maps are replaced, not merged. Set
        ``keys_are_unique`` to skip a shuffle when ``rows`` has one row per key. The write is
        skipped if ``label`` is already committed. Returns the supplied values, one row per key.
        """
        parts = self._parts()
        return self._add(self._stamped(rows, parts, **options), parts, label).select(
            *self._columns
        )

    def merge(self, rows: DataFrame, **options) -> DataFrame:
        """Upsert and return the full table with an ``outcome`` column: kept, inserted or updated."""
        parts = self._parts()
        written = self._add(self._stamped(rows, parts, **options), parts, None)
        # Declare the flag columns as totals so that every merge strategy preserves them.
        versions_with_flags = self._versions.with_totals("_before", "_written")
        base, deltas = (
            self._scan(subset).selectExpr("*", "1L AS _before", "0L AS _written")
            for subset in (active_parts(parts)[:1], active_parts(parts)[1:])
        )
        changes = written.selectExpr("*", "0L AS _before", "1L AS _written")
        merged = versions_with_flags.merge(
            base, deltas.union(changes) if len(active_parts(parts)) > 1 else changes
        )
        outcome = "IF(_written = 0, 'kept', IF(_before = 0, 'inserted', 'updated')) AS outcome"
        return merged.select(*self._columns, expr(outcome))

    def revise(
        self,
        rows: DataFrame,
        *,
        compared: Sequence[str],
        overrule: bool = False,
        **options,
    ) -> DataFrame:
        """Upsert only the new or changed ``rows`` (one per key) and return the changes.

        Rows are returned as stored, with ``change`` set to ``inserted``, or to ``updated`` if a
        column in ``compared`` changed. With ``overrule``, incoming rows win regardless of ``order``.
        """
        parts = self._parts()
        if fits_broadcast(self._scan(active_parts(parts))) or not active_parts(parts):
            stored = self._combined(active_parts(parts))
        else:
            rows = materialize(rows)
            stored = self._looked_up(active_parts(parts), rows)
        versioned = self._stamped(rows, parts, keys_are_unique=True, **options)
        changes = self._versions.revisions(stored, versioned, compared, overrule)
        changes, count = materialize_and_count(changes)
        if count:
            self._add(changes, parts, None)
        return changes.where("change IS NOT NULL").select(*self._columns, "change")

    def retain(self, keys_df: DataFrame) -> None:
        """Delete rows whose keys are not in ``keys_df``, rewriting the table only if there are any."""
        parts, keys = self._parts(), self._versions.keys
        stored = self._combined(active_parts(parts))
        if not stored.join(keys_df, keys, "anti").isEmpty():
            self._write(stored.join(keys_df, keys, "semi"), parts, is_whole=True)

    def _stamped(
        self,
        rows: DataFrame,
        parts: Sequence[Part],
        *,
        order: Sequence[Column | str] = (),
        nulls_overwrite: bool = False,
        keys_are_unique: bool = False,
    ) -> DataFrame:
        version = array(*order, lit(next_part_number(parts))).cast("array<bigint>")
        versioned = self._versions.stamp(rows, version, nulls_overwrite)
        return versioned if keys_are_unique else self._versions.fold(versioned)

    def _looked_up(self, parts: Sequence[Part], keys_df: DataFrame) -> DataFrame:
        join_keys = [name for name in self._versions.keys if name in keys_df.columns]
        matched = bloom_semi_join(self._scan(parts), join_keys, keys_df)
        return self._versions.fold(matched) if len(parts) > 1 else matched

    def _combined(self, parts: Sequence[Part]) -> DataFrame:
        if len(parts) < 2:
            return self._scan(parts)
        return self._versions.merge(self._scan(parts[:1]), self._scan(parts[1:]))
