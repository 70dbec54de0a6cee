"""Numbering, downsampling and limiting of camera captures, and replay order for spooled files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import clock, paths
from stillwatch.operators.deliveries import FRAME_KEY, filter_valid_captures
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    with_row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)

CAPTURE_ORDER = ["ts", "capture_id"]
REPLAY_ORDER = ["name_no", "path"]
FRAME_INTERVAL = timedelta(milliseconds=500)
LAST_FRAME_NO = 100


def number_captures(captures: DataFrame) -> DataFrame:
    """Return one row per valid capture, with a zero-based ``frame_no`` in capture order."""
    deduplicated = (
        filter_valid_captures(captures)
        .select("capture_id", "camera_id", "ts")
        .distinct()
    )
    return with_row_number(deduplicated, ["camera_id"], CAPTURE_ORDER, "frame_no")


def limit_frames(frames: DataFrame, last_frame_no: int = LAST_FRAME_NO) -> DataFrame:
    """Truncate each recording after ``last_frame_no``, for a bounded trial run."""
    return frames.filter(F.col("frame_no") <= last_frame_no)


def downsample_captures(
    valid_captures: DataFrame, interval: timedelta = FRAME_INTERVAL
) -> DataFrame:
    """Keep each camera's first capture in every ``interval``.

    Adds the interval's ``bucket_start`` and its count of distinct captures, ``captures_seen``.
    Every column is shuffled, so drop the pixel data first and join it back to the result.
    """
    first_capture = F.min_by(
        F.struct(*valid_captures.drop("camera_id").columns), F.struct(*CAPTURE_ORDER)
    )
    return (
        valid_captures.groupBy(
            "camera_id", clock.time_bucket_start("ts", interval).alias("bucket_start")
        )
        .agg(
            first_capture.alias("_first"),
            F.count_distinct("capture_id").alias("captures_seen"),
        )
        .select("camera_id", "bucket_start", "_first.*", "captures_seen")
    )


def select_frames_to_publish(
    captures: DataFrame,
    last_frame_no: int = LAST_FRAME_NO,
    interval: timedelta = FRAME_INTERVAL,
) -> DataFrame:
    """Downsample, number and limit raw captures, shuffling pixel data only for those selected."""
    valid_captures = filter_valid_captures(captures)
    keys = ["camera_id", *CAPTURE_ORDER]
    downsampled = downsample_captures(valid_captures.select(*keys), interval).select(
        *keys
    )
    numbered = with_row_number(downsampled, ["camera_id"], CAPTURE_ORDER, "frame_no")
    selected = LookupTable.of(
        limit_frames(numbered, last_frame_no).select("capture_id", "frame_no")
    )
    return selected.join_to(valid_captures, ["capture_id"]).dropDuplicates(FRAME_KEY)


def filter_numbered_files(files: DataFrame) -> DataFrame:
    """Keep non-hidden files whose name has a numeric prefix, and add it as ``name_no``."""
    data_files = files.filter(paths.is_data_file()).withColumn(
        "name_no", paths.name_no("path")
    )
    return data_files.filter(F.col("name_no").isNotNull())


def assign_replay_order(files: DataFrame) -> DataFrame:
    """Add ``replay_no`` and ``previous_path`` per folder, in numeric order (2 before 10)."""
    frame_files = filter_numbered_files(files).select(
        "path", paths.parent_dir("path").alias("folder"), "name_no"
    )
    ordered = with_running_aggregates(
        frame_files,
        ["folder"],
        REPLAY_ORDER,
        block=None,
        replay_no=running_sum(F.lit(1)),
        _previous=running_max(F.struct(*REPLAY_ORDER)),
    )
    return ordered.withColumn("previous_path", F.col("_previous.path")).drop(
        "_previous"
    )
