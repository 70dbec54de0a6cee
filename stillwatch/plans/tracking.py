"""Object tracking jobs over the bounding boxes of the contours in ``edge_contours``."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators import tracking
from stillwatch.operators.outlines import compute_frame_boxes
from stillwatch.plans.shared_sql import CONTOURS_CTE
from stillwatch.sources.tables import read_table_rebalanced

_BOX_LINKS_CTE = f"""{CONTOURS_CTE}, pairs AS (
    SELECT b.camera_id, b.frame_no, b.contour_no, a.contour_no AS previous_contour_no,
           greatest(least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x), 0)
           * greatest(least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y), 0) AS shared,
           shared / (a.w * a.h + b.w * b.h - shared) AS overlap,
           b.x + b.w / 2 - a.x - a.w / 2 AS dx, b.y + b.h / 2 - a.y - a.h / 2 AS dy
    FROM boxes a JOIN boxes b ON a.camera_id = b.camera_id AND a.frame_no = b.frame_no - 1
), links AS MATERIALIZED (
    SELECT * EXCLUDE shared FROM pairs WHERE shared > 0
    QUALIFY row_number() OVER (PARTITION BY camera_id, frame_no, contour_no
                               ORDER BY overlap DESC, previous_contour_no) = 1
        AND row_number() OVER (PARTITION BY camera_id, frame_no, previous_contour_no
                               ORDER BY overlap DESC, contour_no) = 1
)"""


def box_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge overlapping boxes in each frame, so that an object and its shadow share one box."""
    return tracking.merge_boxes(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


def box_links(spark: SparkSession, tables: str) -> DataFrame:
    """Match boxes across consecutive frames by IoU, which gives their direction and speed."""
    return tracking.link_boxes(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


BOX_LINKS_SQL = f"WITH {_BOX_LINKS_CTE} SELECT * FROM links"


def object_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the track of each moving object."""
    return tracking.track_objects(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


OBJECT_TRACKS_SQL = f"""
WITH RECURSIVE {_BOX_LINKS_CTE}, steps AS (
    SELECT camera_id, frame_no AS first_frame_no, contour_no AS first_contour_no, frame_no,
           contour_no, 0::DOUBLE AS dx, 0::DOUBLE AS dy
    FROM boxes ANTI JOIN links USING (camera_id, frame_no, contour_no)
    UNION ALL
    SELECT l.camera_id, first_frame_no, first_contour_no, l.frame_no, l.contour_no, l.dx, l.dy
    FROM steps s JOIN links l ON l.camera_id = s.camera_id AND l.frame_no = s.frame_no + 1
     AND l.previous_contour_no = s.contour_no
)
SELECT camera_id, first_frame_no, first_contour_no, max(frame_no) AS last_frame_no,
       arg_max(contour_no, frame_no) AS last_contour_no, count(*) AS box_count, sum(dx) AS dx,
       sum(dy) AS dy, sum(sqrt(dx * dx + dy * dy)) AS path_length
FROM steps GROUP BY camera_id, first_frame_no, first_contour_no
"""
