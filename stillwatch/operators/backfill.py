"""Incrementally update a stored detections table as new and late frames arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.images import CONTOURS_TYPE
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
    with_late_flag,
)
from stillwatch.operators.detection import detect_motion, detect_motion_in_recordings
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.recordings import index_by_frame_no
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings
from stillwatch.sources.stored import KeyedTable

_DETECTIONS_SCHEMA = (
    f"camera_id bigint, frame_no bigint, ts timestamp, status string, contours {CONTOURS_TYPE},"
    " contours_len int, is_movement_present boolean"
)


def open_detections_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open or create a detections table keyed by camera and frame number."""
    return KeyedTable(spark, path, _DETECTIONS_SCHEMA, FRAME_KEY)


def drop_late_frames(deliveries: DataFrame) -> DataFrame:
    """Return valid deliveries, excluding frames that a live stream would have rejected as late."""
    valid = filter_valid_frames(deliveries)
    first_deliveries = deduplicate_deliveries(valid.select(*FRAME_KEY, "delivery_id"))
    late_keys = with_late_flag(first_deliveries).filter("is_late").select(*FRAME_KEY)
    return LookupTable.of(late_keys).join_to(valid, FRAME_KEY, "left_anti")


def store_detections(
    table: KeyedTable,
    deliveries: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> None:
    """Run motion detection on full recordings and upsert the result for every frame."""
    table.upsert(detect_motion(deliveries, settings, carry=["ts"]))


def backfill(
    table: KeyedTable,
    deliveries: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> None:
    """Insert frames missing from ``table``, and update later frames whose background they change.

    ``deliveries`` must contain each camera's full recording. A camera is reprocessed only from its
    first missing frame onwards, and only new or changed detections are upserted.
    """
    valid = filter_valid_frames(deliveries)
    stored = table.read()
    missing_keys = (
        valid.select(*FRAME_KEY).distinct().join(stored, FRAME_KEY, "left_anti")
    )
    stale_cameras = LookupTable.of(
        missing_keys.groupBy("camera_id").agg(F.min("frame_no").alias("first_missing"))
    )
    unaffected = stale_cameras.join_to(stored, ["camera_id"]).filter(
        "frame_no < first_missing"
    )
    start_offsets = (
        unaffected.select(*FRAME_KEY)
        .unionByName(stale_cameras.rows.select("camera_id"), allowMissingColumns=True)
        .groupBy("camera_id")
        .agg(F.count("frame_no").alias("start"))
    )
    recordings = index_by_frame_no(
        LookupTable.of(start_offsets).join_to(valid, ["camera_id"])
    )
    recomputed = detect_motion_in_recordings(
        recordings, settings, ["frame_no", "ts"], start=F.col("start")
    )
    table.upsert(
        recomputed.join(stored, [*FRAME_KEY, "status", "contours"], "left_anti")
    )


def diff_detections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add ``old_contours_len`` and an ``outcome`` (inserted, updated or same) to ``new``."""
    detection = F.struct("status", "contours_len")
    old_detection = F.col("_before")
    outcome = (
        F.when(old_detection.isNull(), "inserted")
        .when(old_detection != detection, "updated")
        .otherwise("same")
    )
    return new.join(
        old.select(*FRAME_KEY, detection.alias("_before")), FRAME_KEY, "left"
    ).select(
        *new.columns,
        old_detection.contours_len.alias("old_contours_len"),
        outcome.alias("outcome"),
    )
