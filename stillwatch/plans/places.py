"""Reports on the spatial distribution of motion per camera in ``edge_contours``."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators import places
from stillwatch.operators.outlines import compute_frame_boxes
from stillwatch.plans.shared_sql import CONTOURS_CTE
from stillwatch.sources.tables import read_table_rebalanced

_CELL_HITS_CTE = f"""{CONTOURS_CTE}, hits AS (
    SELECT camera_id, (cell % 20)::INTEGER AS cell_x, (cell // 20)::INTEGER AS cell_y,
           cell::INTEGER AS cell, count(DISTINCT frame_no) AS hit_frames
    FROM boxes JOIN range(300) AS grid(cell)
      ON x < (cell % 20 + 1) * 32 AND x + w > cell % 20 * 32
     AND y < (cell // 20 + 1) * 32 AND y + h > cell // 20 * 32
    GROUP BY camera_id, cell
)"""


def motion_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the frames in which motion overlaps each grid cell, per camera."""
    return places.compute_heatmap(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


MOTION_HEATMAP_SQL = f"""
WITH {_CELL_HITS_CTE}
SELECT camera_id, cell_x, cell_y, hit_frames, hit_frames / frame_count AS hit_share
FROM hits JOIN (SELECT camera_id, count(*) AS frame_count FROM flags GROUP BY ALL) USING (camera_id)
"""


def motion_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of high-motion grid cells per camera, such as lanes or bushes."""
    return places.find_hotspots(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


MOTION_HOTSPOTS_SQL = f"""
WITH RECURSIVE {_CELL_HITS_CTE}, hot AS MATERIALIZED (
    SELECT * FROM hits QUALIFY 2 * hit_frames >= max(hit_frames) OVER (PARTITION BY camera_id)
), reached(camera_id, origin, cell_x, cell_y) AS (
    SELECT camera_id, cell, cell_x, cell_y FROM hot
    UNION
    SELECT hot.camera_id, origin, hot.cell_x, hot.cell_y
    FROM reached JOIN hot ON hot.camera_id = reached.camera_id AND hot.cell > origin
     AND abs(hot.cell_x - reached.cell_x) <= 1 AND abs(hot.cell_y - reached.cell_y) <= 1
), labels AS (
    SELECT camera_id, cell_x, cell_y, min(origin) AS first_cell FROM reached GROUP BY ALL
)
SELECT camera_id, first_cell, count(*)::INTEGER AS cell_count, sum(hit_frames)::BIGINT AS hit_sum,
       max(hit_frames) AS hit_max, min(cell_x) AS min_cell_x, min(cell_y) AS min_cell_y,
       max(cell_x) AS max_cell_x, max(cell_y) AS max_cell_y
FROM hot JOIN labels USING (camera_id, cell_x, cell_y) GROUP BY ALL
"""


def busy_cells_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Find the grid cells with the most detections (heavy hitters) across all cameras."""
    return places.find_busy_cells(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


BUSY_CELLS_ESTIMATE_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, cell_x, cell_y, count(*) AS box_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_boxes
FROM boxes GROUP BY camera_id, cell_x, cell_y QUALIFY box_estimate * 2000 >= total_boxes
"""


def unusual_motion_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each detection by how anomalous its location is given the camera's earlier detections."""
    return places.compute_surprise_scores(
        compute_frame_boxes(read_table_rebalanced(spark, tables, "edge_contours"))
    )


UNUSUAL_MOTION_SCORES_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, frame_no, contour_no, cell_x, cell_y,
       rank() OVER (PARTITION BY camera_id ORDER BY frame_no) - 1 AS earlier_boxes,
       rank() OVER (PARTITION BY camera_id, cell_x, cell_y ORDER BY frame_no) - 1
           AS earlier_in_cell,
       ln((earlier_boxes + 300) / (earlier_in_cell + 1)) AS surprise
FROM boxes
"""
