"""Hooks for user-defined processing: per-field processors and per-record pipeline stages."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    flatten,
    get,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pagemill.functions.text import filter_non_empty

# Takes a row's array of values and its rank, and returns an aggregate over all rows of an item.
# Both arguments are null in rows that have no values for the field.
OutputProcessor = Callable[[Column, Column], Column]


def _identity(value: Column) -> Column:
    return value


def take_first(then: Callable[[Column], Column] = _identity) -> OutputProcessor:
    """Build a processor that applies ``then`` to the first non-empty value, without collecting."""

    def aggregate(values: Column, rank: Column) -> Column:
        first = get(filter_non_empty(values), 0)
        return then(min_by(first, when(first.isNotNull(), rank)))

    return aggregate


def reduce_all(
    reduce_values: Callable[[Column], Column] = _identity,
) -> OutputProcessor:
    """Build a processor that applies ``reduce_values`` to an item's full ordered array of values.

    The array must fit in a single row.
    """

    def aggregate(values: Column, rank: Column) -> Column:
        ranked = struct(rank.alias("rank"), values.alias("values"))
        ordered = sort_array(collect_list(when(rank.isNotNull(), ranked)))
        return when(count(rank) > 0, reduce_values(flatten(ordered["values"])))

    return aggregate


def join_with(separator: str) -> OutputProcessor:
    """Build a processor that concatenates all values with ``separator``."""
    return reduce_all(lambda values: array_join(values, separator))


@dataclass(frozen=True)
class FieldRule:
    """A field's processors: ``each`` transforms every value and ``output`` aggregates them."""

    output: OutputProcessor
    each: Callable[[Column], Column] = _identity


def assemble_items(fields: DataFrame, rules: Mapping[str, FieldRule]) -> DataFrame:
    """Return one row per ``item_id`` with one column per rule; fields with no values are null.

    A field's values are the non-null ``fragments`` of the item's rows with that ``field_name``,
    ordered by ``field_id``. All rules run in a single aggregation.
    """

    def aggregate_field(name: str, rule: FieldRule) -> Column:
        fragments = array_compact("fragments")
        has_values = (col("field_name") == name) & (size(fragments) > 0)
        values = when(has_values, transform(fragments, lambda value: rule.each(value)))
        return rule.output(values, when(has_values, col("field_id"))).alias(name)

    return fields.groupBy("item_id").agg(
        *(aggregate_field(name, rule) for name, rule in rules.items())
    )


@dataclass(frozen=True)
class Stage:
    """A transformation applied to all records. Stages with a lower ``priority`` run first."""

    priority: int
    apply: Callable[[DataFrame], DataFrame]


def run_stages(records: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply ``stages`` to ``records`` in ascending priority; ties keep their original order."""
    sorted_stages = sorted(stages, key=lambda stage: stage.priority)
    return reduce(lambda df, stage: df.transform(stage.apply), sorted_stages, records)
