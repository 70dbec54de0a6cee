"""Joins between wide image tables and narrow lookup tables.

Spark chooses the broadcast side by its size on disk, which is misleading for images that compress
a hundredfold. The lookup side is therefore measured and broadcast only if it fits. Otherwise both
sides are shuffled, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.runtime import materialize_with_metrics

BROADCAST_BYTES = 128 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of scalar columns with a known size.

    Attributes:
        rows: The materialized DataFrame.
        totals: Its estimated in-memory size as ``bytes``, plus any other requested aggregates.
    """

    rows: DataFrame
    totals: dict

    @classmethod
    def of(cls, rows: DataFrame, **metrics: Column) -> Self:
        """Materialize ``rows``, estimating their size and computing any additional ``metrics``."""
        fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns))
        string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
        row_bytes = sum(
            (F.zeroifnull(F.octet_length(name)) for name in string_columns), fixed_bytes
        )
        return cls(*materialize_with_metrics(rows, bytes=F.sum(row_bytes), **metrics))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` with this table, broadcasting the table if it fits to avoid a shuffle."""
        can_broadcast = (self.totals["bytes"] or 0) <= BROADCAST_BYTES
        return df.join(
            self.rows.hint("broadcast" if can_broadcast else "merge"), list(keys), how
        )
