"""Validate and deduplicate raw deliveries into one row per frame.

Cameras send duplicate rows, resend frames, reset their counters and deliver corrupt images. For
each camera and frame number, the valid row with the lowest ``delivery_id`` is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import validity
from stillwatch.operators.ordering import (
    frame_block,
    running_min,
    with_running_aggregates,
)

FRAME_KEY = ["camera_id", "frame_no"]


def filter_valid_frames(deliveries: DataFrame) -> DataFrame:
    """Keep rows that have a valid frame key and a complete colour image."""
    return deliveries.filter(
        validity.has_valid_frame_key() & validity.frame_validation_error().isNull()
    )


def filter_valid_captures(captures: DataFrame) -> DataFrame:
    """Keep raw captures that have a camera id, a timestamp and a complete colour image."""
    has_capture_key = F.col("camera_id").isNotNull() & F.col("ts").isNotNull()
    return captures.filter(has_capture_key & validity.frame_validation_error().isNull())


def filter_valid_masks(deliveries: DataFrame) -> DataFrame:
    """Keep rows that have a valid frame key and a complete mask."""
    has_valid_mask = validity.is_valid_mask(F.col("mask"), F.col("mask_shape"))
    return deliveries.filter(validity.has_valid_frame_key() & has_valid_mask)


def deduplicate_deliveries(valid_deliveries: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``delivery_id`` for each frame.

    Every column is shuffled, so reduce pixels or contours to what is needed first. Partial
    aggregation drops duplicates before the shuffle, so a heavily duplicated frame causes no skew.
    """
    return deduplicate_by_key(valid_deliveries, FRAME_KEY, "delivery_id")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key. Tied rows must be exact duplicates."""
    value_aggs = (
        F.min_by(name, order_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*value_aggs)


def with_late_flag(frames: DataFrame) -> DataFrame:
    """Add ``is_late`` to deduplicated frames: whether the camera sent a higher frame number first."""
    with_min_delivery = with_running_aggregates(
        frames,
        ["camera_id"],
        [F.desc("frame_no")],
        -frame_block(),
        _overtaken_at=running_min(F.col("delivery_id")),
    )
    is_late = F.coalesce(F.col("_overtaken_at") < F.col("delivery_id"), F.lit(False))
    return with_min_delivery.withColumn("is_late", is_late).drop("_overtaken_at")


def with_previous_frame_value(frames: DataFrame, column: str) -> DataFrame:
    """Add ``previous_<column>`` from the same camera's ``frame_no - 1``, or null if it is missing."""
    previous = frames.select(
        "camera_id",
        F.col("frame_no").alias("_before"),
        F.col(column).alias(f"previous_{column}"),
    )
    current = frames.withColumn("_before", F.col("frame_no") - 1)
    return current.join(previous, ["camera_id", "_before"], "left").drop("_before")
