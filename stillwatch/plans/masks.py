"""Contours, motion results and activity maps derived from ``edge_masks``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.folders import make_unique_path
from stillwatch.functions.text import boxes_text, points_text
from stillwatch.operators import masks, pixel_maps
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.sources.tables import read_table_rebalanced, write_table


def mask_contours(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the external contour of each changed region."""
    return masks.extract_mask_contours(
        read_table_rebalanced(spark, tables, "edge_masks")
    ).select(
        *FRAME_KEY,
        "contour_no",
        F.size("points").alias("point_count"),
        points_text("points").alias("points"),
    )


def mask_motion_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Detect motion in each mask and flag alarms caused by shadows."""
    return masks.detect_motion_in_masks(
        read_table_rebalanced(spark, tables, "edge_masks")
    ).select(
        *FRAME_KEY,
        "foreground_pixels",
        "shadow_pixels",
        "contours_len",
        "is_movement_present",
        boxes_text("boxes").alias("boxes"),
        "solid_contours_len",
        "shadow_alarm",
    )


def mask_activity_map(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each camera's masks per pixel, write the activity maps and return their summaries."""
    activity_maps_df = pixel_maps.activity_maps(
        read_table_rebalanced(spark, tables, "edge_masks")
    )
    return write_table(activity_maps_df, make_unique_path(spark, "activity-maps")).drop(
        "counts"
    )
