"""Motion detection across resets of a camera's frame counter.

Standard detection deduplicates by frame number, so it drops frames whose numbers are reused after
a reset. This module treats each run of the counter as an *epoch* and processes it independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.deliveries import filter_valid_frames
from stillwatch.operators.detection import detect_motion
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from stillwatch.runtime import materialize
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings

EPOCH_KEY = ["camera_id", "epoch_no"]

_CAPTURE_ORDER = ["ts", "frame_no", "delivery_id"]
_DETECTION_COLUMNS = [
    "status",
    "contours",
    "contours_len",
    "is_movement_present",
    "boxes",
]


def assign_epochs(deliveries: DataFrame) -> DataFrame:
    """Return each valid delivery's ID, camera, frame number, timestamp and ``epoch_no``.

    In capture order, a new epoch starts wherever the timestamp increases but the frame number does
    not, so a reset can be detected even if its first frames are missing. A delivery without a
    timestamp is assigned to the latest epoch delivered before it.
    """
    keys = filter_valid_frames(deliveries).select(
        "delivery_id", "camera_id", "frame_no", "ts"
    )
    keys = materialize(keys.distinct())
    has_ts = F.col("ts").isNotNull()
    previous_frame = running_max(F.struct("ts", "frame_no"))
    timestamped = with_running_aggregates(
        keys.filter(has_ts), ["camera_id"], _CAPTURE_ORDER, None, before=previous_frame
    )
    reset_flag = F.expr("if(ts > before.ts AND frame_no <= before.frame_no, 1, 0)")
    timestamped = with_running_aggregates(
        timestamped, ["camera_id"], _CAPTURE_ORDER, None, so_far=running_sum(reset_flag)
    )
    timestamped = timestamped.select(
        *keys.columns, (F.col("so_far") + reset_flag).alias("epoch_no")
    )

    combined = timestamped.unionByName(keys.filter(~has_ts), allowMissingColumns=True)
    latest_epoch = running_max(F.col("epoch_no"))
    combined = with_running_aggregates(
        combined, ["camera_id"], ["delivery_id"], None, latest=latest_epoch
    )
    return combined.select(
        *keys.columns, F.coalesce("epoch_no", "latest", F.lit(0)).alias("epoch_no")
    )


def detect_motion_by_epoch(
    deliveries: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of :func:`assign_epochs` with their motion detection results.

    Each epoch has its own background model and warm-up. Within an epoch, only the first delivery of
    each frame number is processed. The others get the status ``duplicate`` and null results.
    """
    epochs = materialize(assign_epochs(deliveries))
    first_deliveries = epochs.groupBy(*EPOCH_KEY, "frame_no").agg(
        F.min("delivery_id").alias("delivery_id")
    )
    # Treat each epoch as a separate camera, using its first delivery ID as a surrogate key.
    surrogate_keys = LookupTable.of(
        epochs.groupBy(*EPOCH_KEY).agg(F.min("delivery_id").alias("alias"))
    )
    first_deliveries = LookupTable.of(
        surrogate_keys.join_to(first_deliveries, EPOCH_KEY).select(
            "delivery_id", "alias"
        )
    )
    frames = first_deliveries.join_to(deliveries, ["delivery_id"]).withColumn(
        "camera_id", F.col("alias")
    )
    detections = detect_motion(frames, settings, ["delivery_id"]).select(
        "delivery_id", *_DETECTION_COLUMNS
    )
    return epochs.join(detections, "delivery_id", "left").fillna(
        {"status": "duplicate"}
    )
