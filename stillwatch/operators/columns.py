"""Helpers that reduce the overhead of large or expensive column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    With a plain ``withColumn``, predicate pushdown inlines the expression into every filter. The
    optimizer never inlines a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(column)))


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant bigint array, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
