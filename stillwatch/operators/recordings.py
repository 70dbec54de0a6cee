"""Assign each frame its position in its camera's recording without shuffling pixel data.

Positions are computed from the keys alone and stored as a small index. The index is broadcast when
it is known to fit, so pixel data is shuffled only once, for motion detection.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.operators.columns import int_array_literal
from stillwatch.operators.deliveries import deduplicate_by_key
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    frame_block,
    running_sum,
    with_running_aggregates,
    with_sampled_blocks,
)

MAX_INLINE_DUPLICATES = 256

_NUM_CAMERA_BUCKETS = 1024


@dataclass(frozen=True)
class Recordings:
    """Valid frames annotated with their position in their camera's recording.

    ``position`` is the zero-based frame index per camera, and ``recording_length`` is the camera's
    frame count. ``recording_start`` is the recording's offset if all recordings were concatenated.

    Duplicate rows may share a position; the one with the lowest ``precedence`` is authoritative.
    The others are retained because deduplicating here would shuffle all pixel data. That shuffle
    only happens when there are enough duplicates to skew a task.

    Attributes:
        frames: The input rows with those four columns added.
        frame_count: Number of distinct frames.
        longest: Number of frames in the longest recording.
        pixel_bytes: Total size of the pixel data across all rows.
        split_count: Lower bound on the number of input partitions.
    """

    frames: DataFrame
    frame_count: int
    longest: int
    pixel_bytes: int
    split_count: int


def index_by_frame_no(deliveries: DataFrame) -> Recordings:
    """Densely rank valid deliveries by frame number. The lowest ``delivery_id`` takes precedence.

    The index has one row per 64 frame numbers, holding a bitmap of the numbers present and the
    count of preceding frames. It can be broadcast for up to about 80 million frames.
    """
    df = deliveries.withColumn("_word_no", F.shiftright("frame_no", 6))
    bitmap = F.bit_or(F.expr("shiftleft(1L, int(frame_no % 64))"))
    entries = _entries(df, ["_word_no"], F.bit_count(bitmap), bitmap.alias("_word"))
    entries = entries.withColumn("_block", frame_block("_word_no"))
    rank_in_word = F.expr("bit_count(_word & ~shiftleft(-1L, int(frame_no % 64)))")
    return _assign_positions(
        df, entries, ["_word_no"], rank_in_word, F.col("delivery_id")
    )


def index_by_columns(frames: DataFrame, order_by: Sequence[str]) -> Recordings:
    """Index valid frames by non-null sort columns. Rows that tie must be exact duplicates."""
    entries = with_sampled_blocks(
        _entries(frames, order_by, F.lit(1)), ["camera_id"], order_by
    )
    return _assign_positions(frames, entries, order_by, F.lit(0), F.lit(0))


def _entries(
    df: DataFrame, order_by: Sequence[str], frame_count: Column, *extra_aggs: Column
) -> DataFrame:
    """Build one index entry per camera and ``order_by`` value, with its distinct frame count."""
    return (
        df.withColumn("_split", F.spark_partition_id())
        .groupBy("camera_id", *order_by)
        .agg(
            frame_count.alias("_frames"),
            (F.count("*") - frame_count).alias("_repeats"),
            F.sum(F.length("frame")).alias("_bytes"),
            F.min("_split").alias("_split"),
            *extra_aggs,
        )
    )


def _assign_positions(
    df: DataFrame,
    entries: DataFrame,
    order_by: Sequence[str],
    offset: Column,
    precedence: Column,
) -> Recordings:
    """Set each row's position to ``offset`` plus the frame count of its camera's earlier entries."""
    lookup = LookupTable.of(
        entries,
        frames=F.zeroifnull(F.sum("_frames")),
        repeats=F.zeroifnull(F.max("_repeats")),
        pixel_bytes=F.zeroifnull(F.sum("_bytes")),
        splits=F.approx_count_distinct("_split"),
    )
    extents, max_length = _compute_recording_offsets(lookup.rows)
    index = with_running_aggregates(
        lookup.rows,
        ["camera_id"],
        order_by,
        F.col("_block"),
        _before=running_sum(F.col("_frames")),
    ).join(extents, "camera_id")
    frames = (
        replace(
            lookup, rows=index.drop("_frames", "_repeats", "_bytes", "_split", "_block")
        )
        .join_to(df, ["camera_id", *order_by])
        .withColumns({"position": F.col("_before") + offset, "precedence": precedence})
    )
    totals = lookup.totals
    if totals["repeats"] > MAX_INLINE_DUPLICATES:
        frames = deduplicate_by_key(frames, ["camera_id", "position"], "precedence")
    return Recordings(
        frames, totals["frames"], max_length, totals["pixel_bytes"], totals["splits"]
    )


def _compute_recording_offsets(entries: DataFrame) -> tuple[DataFrame, int]:
    """Return each camera's ``recording_length`` and ``recording_start``, and the maximum length.

    Cameras are hashed into a fixed number of buckets, and only per-bucket aggregates are collected
    to the driver.
    """
    bucket = F.pmod(F.xxhash64("camera_id"), F.lit(_NUM_CAMERA_BUCKETS))
    length = F.col("recording_length")
    lengths = entries.groupBy(bucket.alias("_shelf"), "camera_id")
    lengths = lengths.agg(F.sum("_frames").alias("recording_length"))
    bucket_stats = lengths.groupBy("_shelf").agg(F.sum(length), F.max(length)).collect()
    totals = {bucket_id: total for bucket_id, total, _ in bucket_stats}
    bucket_offsets = accumulate(
        (totals.get(bucket_id, 0) for bucket_id in range(_NUM_CAMERA_BUCKETS)),
        initial=0,
    )

    cumulative_length = F.sum(length).over(
        Window.partitionBy("_shelf").orderBy("camera_id")
    )
    start = (
        int_array_literal(bucket_offsets)[F.col("_shelf")] + cumulative_length - length
    )
    extents = lengths.select("camera_id", length, start.alias("recording_start"))
    return extents, max((max_length for *_, max_length in bucket_stats), default=0)
