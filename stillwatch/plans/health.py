"""Reports on camera and connection health."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.folders import make_unique_path
from stillwatch.operators import health
from stillwatch.operators.outlines import select_per_frame
from stillwatch.plans.shared_sql import (
    GRAY_PIXELS_CTE,
    CONTOURS_CTE,
    VALID_IMAGE_PREDICATE,
    VALID_FRAMES_CTE,
)
from stillwatch.runtime import materialize
from stillwatch.sources.tables import read_table_rebalanced, read_table, write_parquet


def delivery_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count ``frames`` rows by camera and outcome, and quarantine invalid and conflicting rows."""
    deliveries_df = read_table(spark, tables, "frames")
    classified_df = materialize(health.classify_deliveries(deliveries_df))
    rejected_df = health.get_rejected_deliveries(deliveries_df, classified_df)
    write_parquet(rejected_df, make_unique_path(spark, "quarantine"))
    return health.count_delivery_outcomes(classified_df)


DELIVERY_AUDIT_SQL = f"""
WITH receipts AS (
    SELECT camera_id, delivery_id, frame_no, sha256(frame) || frame_shape::VARCHAR AS picture,
           coalesce(frame_no >= 0, false) AND {VALID_IMAGE_PREDICATE} AS is_sound, count(*) AS copies
    FROM frames GROUP BY ALL
), classified AS (
    SELECT camera_id, copies, CASE
        WHEN NOT is_sound THEN 'broken'
        WHEN row_number() OVER same_frame > 1
            THEN if(picture = first_value(picture) OVER same_frame, 'resent', 'conflicting')
        WHEN max(frame_no) OVER same_camera > frame_no THEN 'late'
        ELSE 'in_order' END AS outcome
    FROM receipts
    WINDOW same_frame AS (PARTITION BY camera_id, is_sound, frame_no ORDER BY delivery_id),
           same_camera AS (PARTITION BY camera_id, is_sound ORDER BY delivery_id)
)
SELECT camera_id, sum(copies)::BIGINT AS total_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (outcome = 'broken') AS broken_rows,
       count(*) FILTER (outcome = 'resent') AS resent_rows,
       count(*) FILTER (outcome = 'conflicting') AS conflicting_rows,
       count(*) FILTER (outcome = 'late') AS late_rows,
       count(*) FILTER (outcome = 'in_order') AS in_order_rows
FROM classified GROUP BY ALL
"""


def frame_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of frame numbers with no valid delivery in ``edge_contours``."""
    return health.find_frame_gaps(
        select_per_frame(read_table_rebalanced(spark, tables, "edge_contours"), "ts")
    )


FRAME_GAPS_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, lag(frame_no) OVER recording + 1 AS first_missing, frame_no - 1 AS last_missing,
       frame_no - first_missing AS missing_frames, lag(ts) OVER recording AS ts_before,
       ts AS ts_after
FROM outlined_frames WINDOW recording AS (PARTITION BY camera_id ORDER BY frame_no)
QUALIFY missing_frames > 0
"""


def frozen_feed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of identical images in ``frames``, which detection would mistake for a static scene."""
    return health.find_frozen_runs(read_table(spark, tables, "frames"))


FROZEN_FEED_RUNS_SQL = f"""
WITH {VALID_FRAMES_CTE}, pictures AS (
    SELECT camera_id, frame_no, frame_shape, sha256(frame) AS frame_sha256 FROM usable_frames
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY frame_no) - row_number() OVER (
        PARTITION BY camera_id, frame_shape, frame_sha256 ORDER BY frame_no) AS run
    FROM pictures
)
SELECT camera_id, min(frame_no) AS first_frame_no, max(frame_no) AS last_frame_no,
       count(*) AS frame_count, frame_sha256
FROM runs GROUP BY camera_id, frame_shape, frame_sha256, run HAVING frame_count >= 4
"""


def lighting_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """Find sudden brightness changes in ``frames``, which trigger full-frame false alarms."""
    return health.lighting_jumps(read_table_rebalanced(spark, tables, "frames"))


LIGHTING_JUMPS_SQL = f"""
WITH {GRAY_PIXELS_CTE}, sums AS (
    SELECT camera_id, frame_no, sum(gray) AS light, count(*) AS pixels FROM gray_pixels GROUP BY ALL
), pairs AS (
    SELECT *, lag(sums) OVER (PARTITION BY camera_id ORDER BY frame_no) AS earlier FROM sums
)
SELECT camera_id, frame_no, earlier.frame_no AS previous_frame_no, light / pixels AS brightness,
       earlier.light / earlier.pixels AS previous_brightness,
       if(brightness > previous_brightness, 'brighter', 'darker') AS direction
FROM pairs
WHERE abs(light * earlier.pixels - earlier.light * pixels) >= 20 * pixels * earlier.pixels
"""


def delivery_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily delivery latency quantiles for ``edge_contours`` to help tune watermark delays."""
    return health.compute_latency_quantiles(read_table(spark, tables, "edge_contours"))
