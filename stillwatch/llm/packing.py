"""Bin packing of tokenized documents into as few training sequences as possible, without splits."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.arrays import sizes_to_offsets, expand_groups
from stillwatch.llm.bins import pack_best_fit_decreasing, consolidate_bins
from stillwatch.llm.tokens import SEQUENCE_TOKENS
from stillwatch.runtime import defaults, materialize_with_metrics, ship_package

PIECES_PER_SHARD = 100_000

# Token ids have few repeats but many zero bytes, so they need a codec with entropy coding.
_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a position in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` column, as produced by :func:`stillwatch.llm.tokens.tokenize`. Rows
    are hash-partitioned into shards of about ``shard_pieces``, regardless of id or length. Each
    shard is packed with best-fit decreasing and refined by local search, using only the lengths.

    Returns all rows and columns, and adds or replaces ``sequence_id`` and ``offset`` (contiguous
    from 0). Duplicate rows each get their own position, and pieces of equal length are placed in
    input order. Empty input returns no rows.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """

    def assign_positions(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    ship_package(pieces.sparkSession)
    numbered = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("serial"),
        "length",
        F.struct("*").alias("piece"),
    )
    valid_count = F.count_if(F.col("length").between(1, capacity))
    with defaults(pieces.sparkSession, _STORAGE_CONF):
        materialized, metrics = materialize_with_metrics(
            numbered, all=F.count("*"), fitting=valid_count
        )
    if metrics["fitting"] < metrics["all"]:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    n_shards = max(ceil(metrics["all"] / shard_pieces), 1)
    shard = F.pmod(F.xxhash64("serial"), F.lit(n_shards)).alias("shard")
    assignments = (
        materialized.select(shard, "serial", "length")
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(assign_positions, "serial long, sequence_id long, offset long")
    )
    return materialized.join(assignments, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``n_tokens`` and ``piece_offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        concatenated_ids.alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = consolidate_bins(
        pack_best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
    )
    slot_lengths = np.array([length for contents in bins for length in contents])
    bin_index, index_in_bin = expand_groups(
        np.array([len(contents) for contents in bins])
    )
    starts = sizes_to_offsets(slot_lengths)[:-1]
    offset = starts - starts[np.arange(len(slot_lengths)) - index_in_bin]
    length_order = np.argsort(slot_lengths, kind="stable")
    sequence_id = (shard["shard"][0].as_py() << 32) + bin_index[length_order]
    return pa.table(
        {
            "serial": shard["serial"],
            "sequence_id": sequence_id,
            "offset": offset[length_order],
        }
    )
