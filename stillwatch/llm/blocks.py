"""Partition documents into size-bounded blocks and count their keys across the corpus.

Deduplication generates a key for every few bytes of text, and nearly all keys are unique. As Spark
rows they would be many times larger than the corpus. Instead, each block shuffles its distinct keys
in packed form, at about four bytes each, and receives counts only for the duplicate keys.
"""

from collections.abc import Callable
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwatch.llm.arrays import is_run_start, find_sorted, groups, sizes_to_offsets
from stillwatch.llm.documents import configure_session, to_utf8_bytes
from stillwatch.runtime import materialize

BLOCK_BYTES = 4 * 2**20

_COUNTS_SCHEMA = "block int, shard int, keys binary, counts binary"
_ROW_OVERHEAD_BYTES = 64
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class DocumentBlock:
    """A block of documents, sorted deterministically so every task sees the same order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number: int = rows["block"][0].as_py()
        self.doc_ids: list[int | None] = rows["doc_id"].to_pylist()
        self.texts: list[bytes] = rows["text"].to_pylist()

    @cached_property
    def first_rows(self) -> list[int]:
        """For each row, the index of the first row in the block with the same id and text."""
        seen = {}
        return [
            seen.setdefault(key, row)
            for row, key in enumerate(zip(self.doc_ids, self.texts))
        ]


class BlockPartitioner:
    """Partition documents into blocks of about ``block_bytes``, shuffling texts once per plan.

    Rows are hash-partitioned by id and text. If ``may_repeat`` is set and the duplicates of one row
    would overflow a block, all rows are partitioned by input position instead. That assignment is
    materialized, because a retried task might read the rows in a different order.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, may_repeat: bool = False
    ):
        configure_session(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("bigint"), to_utf8_bytes())
        row_hash = F.xxhash64("doc_id", "text")
        total_bytes, max_duplicate_bytes = _measure_bytes(
            texts, row_hash if may_repeat else None
        )
        self.count = max(ceil(total_bytes / block_bytes), 1)

        def assign_blocks(key: Column) -> DataFrame:
            return texts.withColumn("block", F.pmod(key, F.lit(self.count)).cast("int"))

        if max_duplicate_bytes > block_bytes:
            self._rows = materialize(
                assign_blocks(F.xxhash64(F.monotonically_increasing_id()))
            )
        else:
            self._rows = assign_blocks(row_hash)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[DocumentBlock, pa.Table], list],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their ``messages`` and apply ``func``, which returns the columns."""
        make_table = make_table_factory(schema)

        def process_block(rows: pa.Table, block_messages: pa.Table) -> pa.Table:
            return make_table(func(DocumentBlock(rows), block_messages))

        grouped_messages = messages.groupBy("block")
        return (
            self._rows.groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(process_block, schema)
        )

    def with_key_counts(
        self,
        key_func: Callable[[DocumentBlock], np.ndarray],
        func: Callable[[DocumentBlock, Callable[[np.ndarray], np.ndarray]], list],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func`` over all blocks, then apply ``func`` to each.

        ``func`` also receives a lookup function for the corpus-wide counts of the block's own keys.
        Counts are never too low; about one in ten thousand is too high, because keys are truncated
        for the shuffle. A key costs one entry per block that contains it, regardless of frequency.
        """
        n_shards = self.count
        make_table = make_table_factory(_COUNTS_SCHEMA)

        def build_requests(rows: pa.Table) -> pa.Table:
            block = DocumentBlock(rows)
            keys, counts = np.unique(
                _to_sharded_keys(key_func(block), n_shards), return_counts=True
            )
            requests = [
                (
                    block.number,
                    shard,
                    _pack_uint32(keys[indices]),
                    _pack_uint32(counts[indices]),
                )
                for shard, indices in groups(keys >> 32)
            ]
            return make_table(list(zip(*requests)))

        def build_responses(requests: pa.Table) -> pa.Table:
            return make_table(list(zip(*_find_duplicate_keys(requests.to_pydict()))))

        def apply_with_counts(block: DocumentBlock, responses: pa.Table) -> list:
            responses = responses.sort_by("shard").to_pydict()
            low_bits, sizes = _unpack_uint32(responses["keys"])
            duplicate_keys = (
                np.repeat(np.array(responses["shard"], np.uint64) << 32, sizes)
                | low_bits
            )
            # Keys missing from the responses resolve to index -1, so append a default count of 1.
            counts = np.append(_unpack_uint32(responses["counts"])[0], 1)
            return func(
                block,
                lambda keys: counts[
                    find_sorted(duplicate_keys, _to_sharded_keys(keys, n_shards))
                ],
            )

        requests = self._rows.groupBy("block").applyInArrow(
            build_requests, _COUNTS_SCHEMA
        )
        responses = requests.groupBy("shard").applyInArrow(
            build_responses, _COUNTS_SCHEMA
        )
        return self.receive(responses, apply_with_counts, schema)


def make_table_factory(ddl: str) -> Callable[[list], pa.Table]:
    """Return a function that builds a table with this schema, empty if given no columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return lambda columns: (
        pa.table(columns, schema=schema) if columns else schema.empty_table()
    )


def _measure_bytes(texts: DataFrame, row_hash: Column | None) -> tuple[int, int]:
    """Return the total bytes and the maximum bytes added by duplicates of one ``row_hash``."""
    size = F.length("text") + _ROW_OVERHEAD_BYTES
    if row_hash is None:
        return texts.agg(F.zeroifnull(F.sum(size))).first()[0], 0
    group_sizes = texts.groupBy(row_hash).agg(
        F.sum(size).alias("total"), F.max(size).alias("one")
    )
    return tuple(
        group_sizes.selectExpr(
            "zeroifnull(sum(total))", "zeroifnull(max(total - one))"
        ).first()
    )


def _find_duplicate_keys(requests: dict[str, list]) -> list[tuple]:
    """For each request in a shard, return the keys with a total count above 1 and their counts."""
    keys, sizes = _unpack_uint32(requests["keys"])
    # Sorting keys with their positions in the low bits is several times faster than ``argsort``.
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (sorted_keys & _LOW_32_BITS_MASK).view(np.int64)
    is_new = is_run_start(sorted_keys >> 32)
    counts = _unpack_uint32(requests["counts"])[0][order].astype(np.int64)
    totals = np.empty_like(counts)
    totals[order] = np.add.reduceat(counts, np.flatnonzero(is_new))[
        np.cumsum(is_new) - 1
    ]
    duplicate_indices = np.flatnonzero(totals > 1)
    keys, totals = keys[duplicate_indices], np.minimum(
        totals[duplicate_indices], 2**32 - 1
    )
    return [
        (
            requests["block"][i],
            requests["shard"][i],
            _pack_uint32(keys[indices]),
            _pack_uint32(totals[indices]),
        )
        for i, indices in groups(
            np.searchsorted(sizes_to_offsets(sizes), duplicate_indices, side="right")
            - 1
        )
    ]


def _to_sharded_keys(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Put the shard id in the high 32 bits. Shard size is bounded, so the low 32 bits suffice."""
    return (
        (keys >> 32) * np.uint64(n_shards)
    ) & ~_LOW_32_BITS_MASK | keys & _LOW_32_BITS_MASK


def _pack_uint32(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def _unpack_uint32(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(buffers), "<u4"), np.array(
        [len(b) // 4 for b in buffers], np.int64
    )
