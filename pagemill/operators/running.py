"""Window functions that stay parallel under key skew.

Keys that are not hot use a regular window. Rows with hot keys are range-partitioned into slices;
each slice gets its own window, and one summary row per slice carries values across the slice
boundaries. The result is identical to using a single window per key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from pagemill.operators.skew import HotKeys, find_hot_keys
from pagemill.scratch import materialize


@dataclass(frozen=True)
class RunningWindowFunction:
    """A window function, plus the steps needed to merge its partial results across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    result: Callable[[Column], Column] = lambda column: column


def lag_value(value: Column | str) -> RunningWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return RunningWindowFunction(
        _wrap_in_struct(value),
        lambda v, w: lag(v).over(w),
        max_by,
        coalesce,
        _unwrap_struct,
    )


def lead_value(value: Column | str) -> RunningWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return RunningWindowFunction(
        _wrap_in_struct(value),
        lambda v, w: lead(v).over(w),
        min_by,
        coalesce,
        _unwrap_struct,
    )


def sum_before(value: Column | str) -> RunningWindowFunction:
    """Return the sum over all preceding rows, or 0 for a key's first row."""
    return RunningWindowFunction(
        _to_column(value),
        lambda v, w: coalesce(F.sum(v).over(_preceding_rows_frame(w)), lit(0)),
        lambda v, _: F.sum(v),
        lambda slice_sum, offset: slice_sum + offset,
    )


def row_index() -> RunningWindowFunction:
    """Return the zero-based index of the row within its key, as a BIGINT."""
    return sum_before(lit(1))


def min_before(value: Column | str) -> RunningWindowFunction:
    """Return the minimum over all preceding rows, or null for a key's first row."""
    return RunningWindowFunction(
        _to_column(value),
        lambda v, w: F.min(v).over(_preceding_rows_frame(w)),
        lambda v, _: F.min(v),
        least,
    )


def sum_per_key(value: Column | str) -> RunningWindowFunction:
    """Return the sum over all rows with the same key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningWindowFunction(
        _to_column(value),
        lambda v, w: F.sum(v).over(w.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda _, total: total,
    )


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningWindowFunction
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Rows that tie on ``order_by`` stay in one slice, so drop or aggregate duplicates first. ``df``
    is scanned up to four times and should be materialized or cheap to compute.
    """
    hot_keys = find_hot_keys(df, keys)
    inputs = df.withColumns({name: fn.value for name, fn in columns.items()})
    if hot_keys:
        non_hot_result = _apply_window(
            inputs.where(~hot_keys.is_hot()), keys, order_by, columns
        )
        result = non_hot_result.unionByName(
            _apply_sliced_window(
                inputs.where(hot_keys.is_hot()), hot_keys, order_by, columns
            )
        )
    else:
        result = _apply_window(inputs, keys, order_by, columns)
    return result.withColumns(
        {name: fn.result(col(name)) for name, fn in columns.items()}
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: fn.over(col(name), window) for name, fn in columns.items()}
    )


def _apply_sliced_window(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    columns: dict[str, RunningWindowFunction],
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to ensure that both consumers below,
    # and any retried task, see the same boundaries.
    sliced = materialize(
        df.repartitionByRange(
            hot_keys.pieces_of_all, *hot_keys.keys, *order_by
        ).withColumn("_slice", spark_partition_id())
    ).withColumn("_key", struct(*hot_keys.keys))
    summaries = sliced.groupBy("_key", "_slice").agg(
        *(
            fn.summarise(col(name), struct(*order_by)).alias(name)
            for name, fn in columns.items()
        )
    )
    # Safe to broadcast at any data size: at most one row per hot key plus one per slice boundary.
    carry_over = _apply_window(summaries, ["_key"], ["_slice"], columns).select(
        "_key", "_slice", struct(*columns).alias("_carried")
    )
    partitioned_by_slice = sliced.repartitionById(hot_keys.pieces_of_all, "_slice")
    return (
        _apply_window(partitioned_by_slice, ["_key", "_slice"], order_by, columns)
        .join(broadcast(carry_over), ["_key", "_slice"])
        .withColumns(
            {
                name: fn.combine(col(name), col("_carried")[name])
                for name, fn in columns.items()
            }
        )
        .drop("_key", "_slice", "_carried")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct so lag and lead can tell a null value from a missing row."""
    return struct(_to_column(value).alias("value"))


def _unwrap_struct(box: Column) -> Column:
    return box["value"]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
