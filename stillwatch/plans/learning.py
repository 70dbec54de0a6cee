"""Evaluation and training on ``edge_contours`` with ``frame_reviews`` labels, plus unsupervised clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.folders import make_unique_path
from stillwatch.learning import classifiers, reviews
from stillwatch.learning.clusters import cluster_box_sizes
from stillwatch.learning.features import build_motion_features
from stillwatch.operators import outlines
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.plans.shared_sql import CONTOURS_CTE
from stillwatch.runtime import materialize
from stillwatch.settings import MIN_AREA
from stillwatch.sources.tables import read_table_rebalanced, read_table, write_table

_REVIEWED_FRAMES_CTE = f"""{CONTOURS_CTE}, verdicts AS (
    SELECT camera_id, frame_no, arg_max(real_motion, review_id) AS verdict
    FROM frame_reviews WHERE real_motion IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT camera_id, verdict, coalesce(list_max(areas), 0) AS size, size >= 2000 AS alarm
    FROM outlined_frames JOIN verdicts USING (camera_id, frame_no)
)"""


def detection_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each camera's confusion matrix, precision and recall against human reviews."""
    flags_df = outlines.flag_frame_motion(
        read_table_rebalanced(spark, tables, "edge_contours")
    )
    return reviews.evaluate_motion_flags(
        flags_df, read_table(spark, tables, "frame_reviews")
    )


DETECTION_ACCURACY_SQL = f"""
WITH {_REVIEWED_FRAMES_CTE}
SELECT camera_id, count(*) FILTER (alarm AND verdict) AS true_alarms,
       count(*) FILTER (alarm AND NOT verdict) AS false_alarms,
       count(*) FILTER (NOT alarm AND verdict) AS misses,
       count(*) FILTER (NOT alarm AND NOT verdict) AS true_stills,
       true_alarms / nullif(true_alarms + false_alarms, 0) AS alarm_precision,
       true_alarms / nullif(true_alarms + misses, 0) AS alarm_recall
FROM judged GROUP BY camera_id
"""


def area_threshold_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit each camera's minimum area threshold to its reviews and write a settings table."""
    max_areas_df = outlines.compute_max_contour_areas(
        read_table_rebalanced(spark, tables, "edge_contours")
    )
    thresholds_df = reviews.fit_min_areas(
        max_areas_df, read_table(spark, tables, "frame_reviews")
    )
    return write_table(thresholds_df, make_unique_path(spark, "area-settings"))


AREA_THRESHOLD_FIT_SQL = f"""
WITH {_REVIEWED_FRAMES_CTE}, candidates AS (
    SELECT camera_id, size AS min_area FROM judged WHERE size > 0
    UNION SELECT camera_id, 2000 FROM judged
)
SELECT camera_id, count(*) AS judged_frames, min_area,
       count(*) FILTER ((size >= min_area) <> verdict) AS errors,
       count(*) FILTER (alarm <> verdict) AS default_errors
FROM candidates JOIN judged USING (camera_id) GROUP BY camera_id, min_area
QUALIFY row_number() OVER (
    PARTITION BY camera_id ORDER BY errors, abs(min_area - 2000), min_area) = 1
"""


def tuned_motion_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Flag motion using each camera's fitted area threshold and mark flags that differ from the default."""
    max_areas_df = materialize(
        outlines.compute_max_contour_areas(
            read_table_rebalanced(spark, tables, "edge_contours")
        )
    )
    thresholds_df = reviews.fit_min_areas(
        max_areas_df, read_table(spark, tables, "frame_reviews")
    )
    return reviews.flag_with_min_areas(max_areas_df, thresholds_df)


TUNED_MOTION_FLAG_SQL = f"""
WITH {CONTOURS_CTE}, limits AS (
    SELECT camera_id, frame_no, coalesce(min_area, 2000) AS min_area,
           coalesce(list_max(areas), 0) AS size
    FROM outlined_frames LEFT JOIN ({AREA_THRESHOLD_FIT_SQL}) USING (camera_id)
)
SELECT camera_id, frame_no, min_area, size >= min_area AS is_movement_present,
       is_movement_present <> (size >= 2000) AS changed
FROM limits
"""


def false_alarm_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a real-motion classifier and score each motion frame so false alarms can be suppressed."""
    predictions_df = classifiers.train_and_predict(
        classifiers.MOTION_CLASSIFIER,
        build_motion_features(read_table_rebalanced(spark, tables, "edge_contours")),
        reviews.get_latest_verdicts(read_table(spark, tables, "frame_reviews")),
        make_unique_path(spark, "false-alarm-model"),
    )
    score = F.col("chances")[True].alias("real_score")
    return predictions_df.select(*FRAME_KEY, "held_out", "verdict", score)


def motion_subject_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a person/vehicle/animal classifier and predict a label for each motion frame."""
    predictions_df = classifiers.train_and_predict(
        classifiers.SUBJECT_CLASSIFIER,
        build_motion_features(read_table_rebalanced(spark, tables, "edge_contours")),
        reviews.get_latest_subject_labels(read_table(spark, tables, "frame_reviews")),
        make_unique_path(spark, "subject-model"),
    )
    return predictions_df.select(*FRAME_KEY, "held_out", "label", "predicted")


def contour_shape_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group bounding boxes from all cameras into four clusters by size and aspect ratio."""
    boxes_df = outlines.compute_bounding_boxes(
        read_table_rebalanced(spark, tables, "edge_contours"), MIN_AREA
    )
    return cluster_box_sizes(boxes_df.drop("x", "y"))
