"""Column functions for arrays of half-open spans. Each takes time proportional to array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return F.coalesce(spans, F.array().cast(SPANS))


def union(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        last_idx = F.size(ends) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_idx) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must be disjoint."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def complement(spans: Column, size: Column) -> Column:
    """Return the gaps that sorted, disjoint spans leave in ``[0, size)``; some may be empty."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(size)), span)
