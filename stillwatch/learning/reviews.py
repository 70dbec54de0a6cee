"""Ground-truth labels from human reviews, and evaluation of the area threshold against them.

``flags`` is a DataFrame with one row per frame, as returned by
:func:`stillwatch.operators.outlines.flag_frame_motion`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import running_sum, with_running_aggregates
from stillwatch.settings import MIN_AREA

SUBJECTS = ("person", "vehicle", "animal")

# Areas are multiples of 0.5, so a bucket holds at most twice this many distinct values.
_AREA_BUCKET_SIZE = 2048


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each frame's latest non-null ``real_motion`` value as ``verdict``."""
    answered = reviews.filter(F.col("real_motion").isNotNull())
    return answered.groupBy(*FRAME_KEY).agg(
        F.max_by("real_motion", "review_id").alias("verdict")
    )


def get_latest_subject_labels(reviews: DataFrame) -> DataFrame:
    """Return each frame's latest ``subject`` as ``label``, ignoring unknown subjects."""
    labelled = reviews.filter(F.col("subject").isin(*SUBJECTS))
    return labelled.groupBy(*FRAME_KEY).agg(
        F.max_by("subject", "review_id").alias("label")
    )


def evaluate_motion_flags(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the motion flag for each camera."""
    predicted = F.col("is_movement_present")
    actual = F.col("verdict")
    true_positives = F.count_if(predicted & actual)
    return (
        flags.join(get_latest_verdicts(reviews), FRAME_KEY)
        .groupBy("camera_id")
        .agg(
            true_positives.alias("true_alarms"),
            F.count_if(predicted & ~actual).alias("false_alarms"),
            F.count_if(~predicted & actual).alias("misses"),
            F.count_if(~predicted & ~actual).alias("true_stills"),
            F.try_divide(true_positives, F.count_if(predicted)).alias(
                "alarm_precision"
            ),
            F.try_divide(true_positives, F.count_if(actual)).alias("alarm_recall"),
        )
    )


def fit_min_areas(
    sizes: DataFrame, reviews: DataFrame, default: float = MIN_AREA
) -> DataFrame:
    """Find each camera's ``min_area`` threshold that misclassifies the fewest reviewed frames.

    The candidates are ``default`` and the positive sizes of the camera's reviewed frames; ties go
    to the one nearest ``default``, then the lower. With no threshold, every frame without real
    motion is a false positive. Raising the threshold past a frame adds an error if its motion is
    real and removes one otherwise, so a single running sum scores all candidates.

    Args:
        sizes: One row per frame with its ``size``, the area of its largest contour or 0.
        reviews: The human reviews that provide the verdicts.
        default: The current threshold, whose error count is reported as ``default_errors``.
    """
    size, verdict = F.col("size"), F.col("verdict")

    def make_candidate(area: Column, is_real: Column, is_false: Column) -> Column:
        return F.struct(
            area.alias("size"), is_real.alias("is_real"), is_false.alias("is_false")
        )

    frame_candidate = make_candidate(size, verdict, ~verdict)
    default_candidate = make_candidate(
        F.lit(float(default)), F.lit(False), F.lit(False)
    )
    candidates = (
        sizes.join(get_latest_verdicts(reviews), FRAME_KEY)
        .select("camera_id", F.inline(F.array(frame_candidate, default_candidate)))
        .groupBy("camera_id", "size")
        .agg(F.count_if("is_real").alias("real"), F.count_if("is_false").alias("false"))
    )
    error_delta = running_sum(F.col("real") - F.col("false"))
    bucket = F.floor(size / _AREA_BUCKET_SIZE)
    scored = with_running_aggregates(
        candidates, ["camera_id"], ["size"], bucket, change=error_delta
    )
    sort_key = F.struct("change", F.abs(size - default), size)
    best = F.min(F.when((size > 0) | (size == default), sort_key))
    return scored.groupBy("camera_id").agg(
        F.sum(F.col("real") + F.col("false")).alias("judged_frames"),
        best["size"].alias("min_area"),
        (F.sum("false") + best["change"]).alias("errors"),
        (F.sum("false") + F.max(F.when(size == default, F.col("change")))).alias(
            "default_errors"
        ),
    )


def flag_with_min_areas(
    sizes: DataFrame, min_areas: DataFrame, default: float = MIN_AREA
) -> DataFrame:
    """Flag motion in each frame using its camera's ``min_area``, falling back to ``default``.

    ``changed`` marks the frames whose flag differs from the result under ``default``.
    """
    size = F.col("size")
    min_area = F.coalesce("min_area", F.lit(float(default)))
    joined = LookupTable.of(min_areas.select("camera_id", "min_area")).join_to(
        sizes, ["camera_id"], "left"
    )
    return joined.select(
        *FRAME_KEY,
        min_area.alias("min_area"),
        (size >= min_area).alias("is_movement_present"),
        ((size >= min_area) != (size >= default)).alias("changed"),
    )
