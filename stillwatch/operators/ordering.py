"""Order-dependent computations that stay parallel under key skew.

A window partitioned by camera alone would process each camera in a single task. Instead, each
key's rows are split into ordered blocks. Windows run within blocks, and only one or two rows per
block are shuffled to a single partition for the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.functions.clock import floor_div
from stillwatch.runtime import materialize

FRAMES_PER_BLOCK = 4096


def frame_block(frame_no: str = "frame_no") -> Column:
    """Return a frame's block ID. A block holds at most ``FRAMES_PER_BLOCK`` frames per camera."""
    return floor_div(F.col(frame_no), FRAMES_PER_BLOCK)


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function and a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, which is null for the first row.

    For a struct that starts with the ordering columns, this gives the previous row, like ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key, excluding the current row.

    Args:
        rows: Narrow rows uniquely identified by ``keys`` and ``order_by``. Keys must not be null.
        keys: The columns to partition by.
        order_by: The sort order within each key.
        block: A block ID that is non-decreasing in sort order and shared by few rows of a key.
            Pass None if there is no such bound, as with timestamps from a clock that may be stuck.
            Evenly sized blocks are then found by sampling, at the cost of materializing the rows once.
        aggregates: The aggregates to add, keyed by output column name.
    """
    if block is None:
        blocked = materialize(with_sampled_blocks(rows, keys, order_by))
    else:
        blocked = rows.withColumn("_block", block)
    block_key = [*keys, "_block"]
    window_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*window_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*block_key).orderBy(*order_by).rowsBetween(*window_bounds)
    )

    block_totals = blocked.groupBy(*block_key).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prefix_totals = F.struct(
        *(
            agg.aggregate(F.col(name)).over(preceding_blocks).alias(name)
            for name, agg in aggregates.items()
        )
    )
    running_columns = (
        agg.combine(
            F.col("_carried")[name], agg.aggregate(agg.value).over(preceding_rows)
        ).alias(name)
        for name, agg in aggregates.items()
    )
    block_offsets = block_totals.select(*block_key, prefix_totals.alias("_carried"))
    return blocked.join(block_offsets, block_key, "left").select(
        *rows.columns, *running_columns
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each key."""
    return with_running_aggregates(
        rows, keys, order_by, None, **{name: running_sum(F.lit(1))}
    )


def with_sampled_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``_block`` ID by range-partitioning the rows into evenly sized blocks.

    The boundaries are sampled and nondeterministic, so callers should materialize the result.
    """
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge intervals with the same key that are at most ``max_gap`` apart.

    Intervals are first merged within blocks. Only those within ``max_gap`` of a block boundary,
    at most two per block, are then merged across the whole key.

    Args:
        intervals: Rows with ``keys``, the integer bounds ``first`` and ``last``, and the measures.
        keys: The grouping columns within which intervals are merged.
        max_gap: The maximum distance from one interval's ``last`` to the next one's ``first``.
        measures: An aggregate function for each additional column. It must ignore nulls and support
            re-aggregating its own partial results, as ``F.sum`` and ``F.max`` do.
    """
    block_size = FRAMES_PER_BLOCK * max_gap
    first = F.col("first")
    last = F.col("last")
    block = F.col("_block")
    split_intervals = intervals.withColumn(
        "_block", F.explode(overlapping_blocks(first, last, block_size))
    ).select(
        *keys,
        block,
        F.greatest(first, block * block_size).alias("first"),
        (
            block * block_size
            + F.least(last - block * block_size, F.lit(block_size - 1))
        ).alias("last"),
        *(
            F.when(first >= block * block_size, F.col(name)).alias(name)
            for name in measures
        ),
    )
    is_interior = (first - block * block_size >= max_gap) & (
        last - block * block_size < block_size - max_gap
    )
    locally_merged = _merge_intervals_within_blocks(
        split_intervals, keys, max_gap, measures
    ).withColumn("_block", F.when(is_interior, block))
    return _merge_intervals_within_blocks(locally_merged, keys, max_gap, measures).drop(
        "_block"
    )


def overlapping_blocks(first: Column, last: Column, block_size: int) -> Column:
    """Return the IDs of all blocks of length ``block_size`` that an interval overlaps."""
    return F.sequence(floor_div(first, block_size), floor_div(last, block_size))


def concat_ordered(
    text: Column | str, order_by: Column | str, separator: str
) -> Column:
    """Aggregate a group's strings by sorting on ``order_by`` and joining with ``separator``."""
    entries = F.collect_list(
        F.named_struct(F.lit("order"), order_by, F.lit("text"), text)
    )
    return F.array_join(F.sort_array(entries)["text"], separator)


def _merge_intervals_within_blocks(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_block").orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens",
            F.when(F.col("first") - max_previous_end <= max_gap, 0).otherwise(1),
        )
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("_run")
    )
