"""Reports on the timing and volume of motion per camera in ``edge_contours``."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators import activity
from stillwatch.operators.outlines import (
    compute_contour_areas,
    flag_delivery_motion,
    flag_frame_motion,
)
from stillwatch.plans.shared_sql import CONTOURS_CTE
from stillwatch.sources.tables import read_table_rebalanced


def frames_by_motion(spark: SparkSession, tables: str) -> DataFrame:
    """List frame numbers grouped by camera and motion flag."""
    flags_df = flag_frame_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    return activity.concat_pages(activity.frame_lists(flags_df), "frame_nos")


FRAMES_BY_MOTION_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, is_movement_present, count(*) AS frame_count,
       string_agg(frame_no, ',' ORDER BY frame_no) AS frame_nos
FROM flags GROUP BY ALL
"""


def frames_by_motion_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Paginate the ``frames_by_motion`` lists (up to 4,096 per page) to support any recording length."""
    return activity.frame_lists(
        flag_frame_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    )


FRAMES_BY_MOTION_PAGES_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, is_movement_present, frame_no // 4096 AS page, count(*) AS frame_count,
       string_agg(frame_no, ',' ORDER BY frame_no) AS frame_nos
FROM flags GROUP BY ALL
"""


def motion_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Group consecutive motion frames into episodes and report each one's peak frame by contour area."""
    return activity.episodes(
        flag_frame_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    )


MOTION_EPISODES_SQL = f"""
WITH {CONTOURS_CTE}, moving AS (
    SELECT *, frame_no - row_number() OVER (PARTITION BY camera_id ORDER BY frame_no) AS episode
    FROM flags WHERE is_movement_present
)
SELECT camera_id, min(frame_no) AS first_frame_no, max(frame_no) AS last_frame_no,
       count(*) AS frame_count, min(ts) AS start_ts, max(ts) AS end_ts,
       max(largest_area) AS peak_area,
       first(frame_no ORDER BY largest_area DESC, frame_no) AS peak_frame_no
FROM moving GROUP BY camera_id, episode
"""


def camera_hourly_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate motion statistics per camera and hour."""
    return activity.aggregate_hourly_activity(
        flag_frame_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    )


CAMERA_HOURLY_ACTIVITY_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, to_timestamp(floor(epoch(frame_time) / 3600) * 3600) AS hour_start,
       count(*) AS frame_count, count(*) FILTER (is_movement_present) AS moving_frames,
       sum(contours_len)::BIGINT AS kept_contours, moving_frames / frame_count AS motion_share,
       max(largest_area) AS largest_area
FROM flags GROUP BY camera_id, hour_start
"""


def top_motion_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five frames by motion area per camera and day, to prioritize manual review."""
    return activity.get_top_frames(
        flag_frame_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    )


TOP_MOTION_FRAMES_SQL = f"""
WITH {CONTOURS_CTE}, moving AS (
    SELECT *, timezone('UTC', frame_time)::DATE AS day, list_sum(kept) AS moving_area
    FROM flags WHERE is_movement_present
)
SELECT camera_id, day, (row_number() OVER ranking)::INTEGER AS place, frame_no, moving_area,
       contours_len
FROM moving
WINDOW ranking AS (PARTITION BY camera_id, day ORDER BY moving_area DESC, frame_no)
QUALIFY place <= 5
"""


def area_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count each camera's detections across a range of minimum area thresholds."""
    return activity.sweep_thresholds(
        read_table_rebalanced(spark, tables, "edge_contours")
    )


AREA_THRESHOLD_SWEEP_SQL = f"""
WITH {CONTOURS_CTE}, trials AS (
    SELECT camera_id, frame_no, areas, unnest([250, 500, 1000, 2000, 4000, 8000]) AS min_area
    FROM outlined_frames
), counted AS (
    SELECT *, len([area FOR area IN areas IF area >= min_area]) AS kept FROM trials
), marked AS (
    SELECT *, coalesce(lag(frame_no) OVER run = frame_no - 1 AND lag(kept) OVER run > 0, false)
              AS continues
    FROM counted WINDOW run AS (PARTITION BY camera_id, min_area ORDER BY frame_no)
)
SELECT camera_id, min_area, count(*) AS frame_count, sum(kept)::BIGINT AS kept_contours,
       count(*) FILTER (kept > 0) AS moving_frames,
       count(*) FILTER (kept > 0 AND NOT continues) AS episodes
FROM marked GROUP BY ALL
"""


def contour_area_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute contour area quantiles per camera to help separate noise from real objects."""
    return activity.compute_area_quantiles(
        compute_contour_areas(read_table_rebalanced(spark, tables, "edge_contours"))
    )


def daily_motion_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct camera and motion frame counts per day and over the trailing week."""
    return activity.estimate_daily_counts(
        flag_delivery_motion(read_table_rebalanced(spark, tables, "edge_contours"))
    )
