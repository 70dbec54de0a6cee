"""Areas, bounding boxes and motion flags derived from ``edge_contours``."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.functions.text import points_text
from stillwatch.operators import outlines
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.plans.shared_sql import CONTOURS_CTE
from stillwatch.sources.tables import read_table_rebalanced


def contour_area(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the polygon area of each contour."""
    return outlines.compute_contour_areas(
        read_table_rebalanced(spark, tables, "edge_contours")
    )


CONTOUR_AREA_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, contour_no, len(points)::INTEGER AS point_count, area FROM outlines
"""


def contour_bbox(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the axis-aligned bounding box of each contour."""
    return outlines.compute_bounding_boxes(
        read_table_rebalanced(spark, tables, "edge_contours")
    )


CONTOUR_BBOX_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, contour_no, x, y, w, h FROM all_boxes
"""


def contour_area_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the contours that meet the minimum area threshold for motion."""
    large_contours_df = outlines.filter_large_contours(
        read_table_rebalanced(spark, tables, "edge_contours")
    )
    return large_contours_df.withColumn("points", points_text("points"))


CONTOUR_AREA_FILTER_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, contour_no,
       (row_number() OVER same_frame - 1)::INTEGER AS kept_no, area,
       array_to_string([p.x || ',' || p.y FOR p IN points], ';') AS points
FROM outlines WHERE area >= 2000
WINDOW same_frame AS (PARTITION BY camera_id, frame_no ORDER BY contour_no)
"""


def motion_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Return each frame's total and large contour counts and its motion flag."""
    flags_df = outlines.flag_frame_motion(
        read_table_rebalanced(spark, tables, "edge_contours")
    )
    return flags_df.select(
        *FRAME_KEY, "ts", "contours_seen", "contours_len", "is_movement_present"
    )


MOTION_FLAG_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, ts, contours_seen, contours_len, is_movement_present FROM flags
"""


def motion_events(spark: SparkSession, tables: str) -> DataFrame:
    """Build the motion log for all cameras, with one row per motion frame."""
    motion_log_df = outlines.build_motion_log(
        outlines.flag_frame_motion(
            read_table_rebalanced(spark, tables, "edge_contours")
        )
    )
    return motion_log_df.select(
        *FRAME_KEY, "ts", "contours_len", "largest_area", "message"
    )


MOTION_EVENTS_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, ts, contours_len, largest_area,
       '[' || frame_no || '] Movement Noticed: ' || contours_len AS message
FROM flags WHERE is_movement_present
"""
