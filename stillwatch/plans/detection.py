"""Batch motion detection jobs and their derived outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch import workflows
from stillwatch.folders import make_unique_path
from stillwatch.functions import images
from stillwatch.functions.text import sha256
from stillwatch.operators import backfill, epochs, footage, records
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.operators.detection import PICTURE_COLUMNS, detect_motion
from stillwatch.operators.screening import screen_for_motion
from stillwatch.plans.reports import (
    RECORD_COLUMNS,
    MOTION_STATUS_COLUMNS,
    format_report,
)
from stillwatch.settings import Background, DetectionSettings
from stillwatch.sources.replay import restore_spool
from stillwatch.sources.tables import read_table, write_table

_MASK_COLUMNS = ["foreground_pixels", "shadow_pixels", "mask_sha256"]


def motion_detect_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Write a result record for each frame in ``frames`` and return motion flags and bounding boxes."""
    detections_df = detect_motion(
        read_table(spark, tables, "frames"), carry=["ts", *PICTURE_COLUMNS]
    )
    written_df = write_table(
        records.flat_records(detections_df), make_unique_path(spark, "detections")
    )
    return format_report(written_df, *FRAME_KEY, "ts", *MOTION_STATUS_COLUMNS, "boxes")


def counter_restart_epochs(spark: SparkSession, tables: str) -> DataFrame:
    """Split each camera's deliveries into epochs at frame counter resets and detect motion per epoch."""
    detections_df = epochs.detect_motion_by_epoch(read_table(spark, tables, "frames"))
    return format_report(
        detections_df,
        "delivery_id",
        *epochs.EPOCH_KEY,
        "frame_no",
        "ts",
        *MOTION_STATUS_COLUMNS,
        "boxes",
    )


def frame_result_record(spark: SparkSession, tables: str) -> DataFrame:
    """Serialize each frame's result record to JSON, replacing the pixel data with its SHA-256 hash."""
    record = F.col("record").withField("frame", sha256("record.frame"))
    return _build_result_records(spark, tables).select(
        "camera_id", "record.frame_no", "status", F.to_json(record).alias("record")
    )


def result_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten each frame's result record into one column per field."""
    return format_report(
        records.flatten_records(_build_result_records(spark, tables)), *RECORD_COLUMNS
    )


def foreground_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each frame's mask, which labels pixels as background, shadow or foreground."""
    detections_df = detect_motion(read_table(spark, tables, "frames"), with_mask=True)
    return format_report(detections_df, *FRAME_KEY, "status", *_MASK_COLUMNS)


def adaptive_background_masks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute masks and motion with the long-history background model, where stopped objects fade slowly."""
    settings = DetectionSettings(background=Background.RENEWING)
    detections_df = detect_motion(
        read_table(spark, tables, "frames"), settings, with_mask=True
    )
    return format_report(
        detections_df, *FRAME_KEY, *MOTION_STATUS_COLUMNS, "boxes", *_MASK_COLUMNS
    )


def motion_screen_fast(spark: SparkSession, tables: str) -> DataFrame:
    """Screen frames for likely motion using 1/16 as many pixels as full detection."""
    return screen_for_motion(read_table(spark, tables, "frames"))


def frame_annotate(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a red bounding box around each detected region and return a summary per frame."""
    detections_df = detect_motion(
        read_table(spark, tables, "frames"), carry=PICTURE_COLUMNS
    )
    return footage.annotate_frames(detections_df).select(
        *FRAME_KEY,
        F.col("contours_len").alias("box_count"),
        "painted_pixels",
        sha256("annotated").alias("pixel_sha256"),
    )


def motion_crops(spark: SparkSession, tables: str) -> DataFrame:
    """Crop each detected region from its original image, write the crops and return their bounds."""
    detections_df = detect_motion(
        read_table(spark, tables, "frames"), carry=PICTURE_COLUMNS
    )
    written_df = write_table(
        footage.crops(detections_df), make_unique_path(spark, "crops")
    )
    height, width = images.image_dimensions("crop_shape")
    crops_df = written_df.withColumns({"crop_w": width, "crop_h": height})
    bbox_columns = ["crop_x", "crop_y", "crop_w", "crop_h"]
    return format_report(crops_df, *FRAME_KEY, "box_no", *bbox_columns, "crop_sha256")


def motion_clip_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export motion clips padded by two seconds on each side and return the clip index."""
    deliveries_df = read_table(spark, tables, "frames")
    clip_frames_df = footage.extract_clip_frames(
        deliveries_df, detect_motion(deliveries_df)
    )
    return footage.build_clip_index(
        write_table(clip_frames_df, make_unique_path(spark, "clips"))
    )


def motion_backfill_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Write detections excluding late frames, backfill those frames and return the diff."""
    deliveries_df = read_table(spark, tables, "frames")
    table = backfill.open_detections_table(spark, make_unique_path(spark, "detections"))
    backfill.store_detections(table, backfill.drop_late_frames(deliveries_df))
    initial_df = table.read()
    backfill.backfill(table, deliveries_df)
    diff_df = backfill.diff_detections(initial_df, table.read())
    return format_report(
        diff_df, *FRAME_KEY, *MOTION_STATUS_COLUMNS, "old_contours_len", "outcome"
    )


def live_motion_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frames in ``captures`` with motion, detected at the cameras' full frame rate."""
    motion_log_df = workflows.report_motion(read_table(spark, tables, "captures"))
    return format_report(
        motion_log_df, *FRAME_KEY, "capture_id", "ts", "contours_len", "message"
    )


def spool_replay_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the spool in file number order, write masks and annotated images, and return the log."""
    spool_dir = restore_spool(read_table(spark, tables, "spool_files"))
    written_df = write_table(
        workflows.detect_in_spool(spark, spool_dir), make_unique_path(spark, "replayed")
    )
    log_columns = ["replay_no", "status", "contours_len", "message"]
    return format_report(
        written_df, "path", *FRAME_KEY, *log_columns, "mask_sha256", "annotated_sha256"
    )


def _build_result_records(spark: SparkSession, tables: str) -> DataFrame:
    detections_df = detect_motion(
        read_table(spark, tables, "frames"), carry=PICTURE_COLUMNS
    )
    return records.pack_records(detections_df)
