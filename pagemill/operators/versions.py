"""Field-level merges, where each field tracks the version of the row that supplied it.

A version is an array of integers: the caller's ordering values followed by the write number. This
makes the result independent of merge order, and lets a late-arriving older row populate a field
that newer rows omitted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    isnotnull,
    lit,
    map_entries,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import MapType, StructType

from pagemill.operators.bloom import split_by_bloom_filter
from pagemill.operators.skew import fits_broadcast, estimate_source_bytes


class Versions:
    """Merge rules for rows of ``schema`` with the same ``keys``. ``totals`` fields are summed."""

    def __init__(self, schema: str, keys: Sequence[str], totals: Sequence[str] = ()):
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._totals = totals
        fields = [name for name in self.schema.names if name not in (*keys, *totals)]
        self._versions = {name: f"_{name}_version" for name in fields}
        self.stamped_schema = ", ".join(
            [
                schema,
                *(f"{version} ARRAY<BIGINT>" for version in self._versions.values()),
            ]
        )

    def with_totals(self, *names: str) -> "Versions":
        """Return a copy whose schema includes the given additional summed columns."""
        schema = ", ".join([self.schema.toDDL(), *(f"{name} BIGINT" for name in names)])
        return Versions(schema, self.keys, [*self._totals, *names])

    def stamp(self, df: DataFrame, version: Column, nulls_overwrite: bool) -> DataFrame:
        """Add version columns: ``version`` for fields that ``df`` supplies, null for the rest."""
        input_cols = set(df.columns)

        def get_field_version(name: str) -> Column:
            always_versioned = nulls_overwrite and name in input_cols
            return version if always_versioned else when(isnotnull(name), version)

        return df.withColumns(
            {
                f.name: lit(None).cast(f.dataType)
                for f in self.schema
                if f.name not in input_cols
            }
        ).withColumns(
            {column: get_field_version(name) for name, column in self._versions.items()}
        )

    def fold(self, versioned_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate to one row per key, including any ``extra_aggs``. Requires a full shuffle."""
        return versioned_df.groupBy(*self.keys).agg(
            *(
                max_by(name, version).alias(name)
                for name, version in self._versions.items()
            ),
            *(F.max(version).alias(version) for version in self._versions.values()),
            *(F.sum(name).alias(name) for name in self._totals),
            *extra_aggs,
        )

    def merge(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``base`` (unique by key), choosing a strategy by input size."""
        # Avoiding a full shuffle costs a second scan of base, worthwhile only if most rows skip it.
        if 2 * estimate_source_bytes(changes) > estimate_source_bytes(base):
            return self.fold(base.union(changes))
        if fits_broadcast(changes):
            return self._patch(base, changes)
        candidates, unaffected = split_by_bloom_filter(base, self.keys, changes)
        return unaffected.unionByName(self.fold(candidates.unionByName(changes)))

    def _patch(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Broadcast-merge without shuffling ``base``, using one full scan and one key-only scan."""
        key = struct(*self.keys).alias("_key")
        new = col("_new")
        changes = self.fold(changes).select(key, struct("*").alias("_new"))
        merged_cols = {n: coalesce(col(n) + new[n], n, new[n]) for n in self._totals}
        for name, version in self._versions.items():
            is_newer = coalesce(new[version] > col(version), new[version].isNotNull())
            merged_cols[name] = when(is_newer, new[name]).otherwise(col(name))
            merged_cols[version] = greatest(version, new[version])
        joined = base.select("*", key).join(broadcast(changes), "_key", "left")
        matched_keys = base.select(key).join(broadcast(changes), "_key", "semi")
        inserts = changes.join(broadcast(matched_keys), "_key", "anti").select("_new.*")
        return joined.withColumns(merged_cols).drop("_key", "_new").unionByName(inserts)

    def revisions(
        self,
        target: DataFrame,
        source: DataFrame,
        compare_cols: Sequence[str],
        force: bool,
    ) -> DataFrame:
        """Return the merged rows that ``source`` inserts, modifies or advances to a higher order.

        Both inputs must be unique by key. ``change`` is ``inserted`` for a new key, ``updated`` if
        a field in ``compare_cols`` differs, and null otherwise. With ``force``, source values also
        overwrite target values with a higher order, and inherit that order.
        """
        old = col("_old")
        merged_cols = {}
        value_changed = {}
        order_advanced = []
        for name, version in self._versions.items():
            order = _order(col(version))
            old_order = _order(old[version])
            is_current = coalesce(order >= old_order, lit(True))
            use_source = order.isNotNull() & (is_current | force)
            new_version = array_append(
                greatest(order, old_order), element_at(version, -1)
            )
            merged_cols[name] = when(use_source, col(name)).otherwise(old[name])
            merged_cols[version] = when(use_source, new_version).otherwise(old[version])
            value_changed[name] = use_source & ~self._are_equal(
                name, col(name), old[name]
            )
            order_advanced.append(
                use_source & ~coalesce(order <= old_order, lit(False))
            )
        is_updated = reduce(or_, (value_changed[name] for name in compare_cols))
        change_type = when(old.isNull(), "inserted").when(is_updated, "updated")
        return (
            source.join(
                target.select(*self.keys, struct("*").alias("_old")), self.keys, "left"
            )
            .where(
                reduce(or_, [old.isNull(), *value_changed.values(), *order_advanced])
            )
            .withColumns({**merged_cols, "change": change_type})
            .select(*target.columns, "change")
        )

    def _are_equal(self, name: str, left: Column, right: Column) -> Column:
        if isinstance(self.schema[name].dataType, MapType):
            left, right = (sort_array(map_entries(value)) for value in (left, right))
        return left.eqNullSafe(right)


def _order(version: Column) -> Column:
    return F.slice(version, 1, array_size(version) - 1)
