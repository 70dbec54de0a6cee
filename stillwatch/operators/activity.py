"""Motion activity metrics per camera.

``flags`` is a DataFrame with one row per frame, as returned by
:func:`stillwatch.operators.outlines.flag_frame_motion`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.functions import clock
from stillwatch.operators.deliveries import with_previous_frame_value
from stillwatch.operators.ordering import frame_block, concat_ordered, merge_intervals
from stillwatch.operators.outlines import select_per_frame

SWEEP_AREAS = (250, 500, 1000, 2000, 4000, 8000)

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15
_DAYS_PER_WEEK = 7


def frame_lists(flags: DataFrame) -> DataFrame:
    """List frame numbers per camera and motion flag, in pages of bounded length."""
    return flags.groupBy(
        "camera_id", "is_movement_present", frame_block().alias("page")
    ).agg(
        F.count("*").alias("frame_count"),
        F.concat_ws(
            ",", F.sort_array(F.collect_list("frame_no")).cast("array<string>")
        ).alias("frame_nos"),
    )


def concat_pages(pages: DataFrame, list_col: str) -> DataFrame:
    """Concatenate pages into one list per camera and flag. For huge lists, read the pages instead."""
    return pages.groupBy("camera_id", "is_movement_present").agg(
        F.sum("frame_count").alias("frame_count"),
        concat_ordered(list_col, "page", ",").alias(list_col),
    )


def episodes(flags: DataFrame) -> DataFrame:
    """Return one row per run of consecutive moving frames, with the frame of its largest contour."""
    intervals = flags.filter("is_movement_present").select(
        "camera_id",
        F.col("frame_no").alias("first"),
        F.col("frame_no").alias("last"),
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.struct("largest_area", (-F.col("frame_no")).alias("earliness")).alias("peak"),
    )
    runs = merge_intervals(
        intervals, ["camera_id"], 1, {"start_ts": F.min, "end_ts": F.max, "peak": F.max}
    )
    return runs.select(
        "camera_id",
        F.col("first").alias("first_frame_no"),
        F.col("last").alias("last_frame_no"),
        (F.col("last") - F.col("first") + 1).alias("frame_count"),
        "start_ts",
        "end_ts",
        F.col("peak.largest_area").alias("peak_area"),
        (-F.col("peak.earliness")).alias("peak_frame_no"),
    )


def aggregate_hourly_activity(flags: DataFrame) -> DataFrame:
    """Aggregate frame, moving frame and contour counts per camera and UTC hour."""
    hour = clock.time_bucket_start(clock.frame_time(), timedelta(hours=1))
    moving_frames = F.count_if("is_movement_present")
    return flags.groupBy("camera_id", hour.alias("hour_start")).agg(
        F.count("*").alias("frame_count"),
        moving_frames.alias("moving_frames"),
        F.sum("contours_len").alias("kept_contours"),
        (moving_frames / F.count("*")).alias("motion_share"),
        F.max("largest_area").alias("largest_area"),
    )


def get_top_frames(flags: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` frames by moving area per camera and UTC day.

    Spark applies the limit in each task before the shuffle, so a busy day's frames are never all
    sent to one partition.
    """
    rank_window = Window.partitionBy("camera_id", "day").orderBy(
        F.desc("moving_area"), "frame_no"
    )
    return (
        flags.filter("is_movement_present")
        .withColumn("day", clock.utc_date(clock.frame_time()))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("camera_id", "day", "place", "frame_no", "moving_area", "contours_len")
    )


def sweep_thresholds(
    deliveries: DataFrame, min_areas: Sequence[int] = SWEEP_AREAS
) -> DataFrame:
    """Count contours, moving frames and episodes per camera at each minimum area threshold."""
    contour_counts = F.transform(
        F.lit(list(min_areas)),
        lambda min_area: F.size(F.filter("areas", lambda area: area >= min_area)),
    )
    frames = with_previous_frame_value(
        select_per_frame(deliveries, contour_counts.alias("kept")), "kept"
    )
    is_moving = F.col("count") > 0
    was_still = F.zeroifnull(F.col("previous_kept")[F.col("step")]) == 0
    return (
        frames.select(
            "camera_id", "previous_kept", F.posexplode("kept").alias("step", "count")
        )
        .groupBy("camera_id", F.lit(list(min_areas))[F.col("step")].alias("min_area"))
        .agg(
            F.count("*").alias("frame_count"),
            F.sum("count").alias("kept_contours"),
            F.count_if(is_moving).alias("moving_frames"),
            F.count_if(is_moving & was_still).alias("episodes"),
        )
    )


def compute_area_quantiles(contours: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``area`` per camera, with rank error ``1/accuracy``."""
    quantiles = F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy)
    return contours.groupBy("camera_id").agg(
        F.count("*").alias("contour_count"),
        F.max("area").alias("max_area"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
    )


def estimate_daily_counts(flagged_deliveries: DataFrame) -> DataFrame:
    """Estimate distinct cameras and moving frames per arrival day. The input may have duplicates.

    HyperLogLog sketches ignore duplicates without shuffling the rows. The rolling 7-day count of
    cameras with motion comes from the union of seven daily sketches.
    """
    is_moving = F.col("is_movement_present")
    frame_key = F.concat_ws("/", "camera_id", "frame_no")
    daily = flagged_deliveries.groupBy(clock.utc_date("received_at").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("camera_id", _SKETCH_BITS)).alias(
            "cameras"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(is_moving, frame_key), _SKETCH_BITS)
        ).alias("moving_frames"),
        F.hll_sketch_agg(F.when(is_moving, F.col("camera_id")), _SKETCH_BITS).alias(
            "movers"
        ),
    )
    daily_cols = ["row_count", "cameras", "moving_frames"]
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *(
                F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in daily_cols
            ),
            F.hll_sketch_estimate(F.hll_union_agg("movers")).alias("moving_cameras_7d"),
        )
        .filter(F.col("row_count").isNotNull())
    )
