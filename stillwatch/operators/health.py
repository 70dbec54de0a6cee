"""Camera and link health checks: missing, late and frozen frames, and sudden lighting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import clock, images, validity
from stillwatch.functions.text import sha256
from stillwatch.kernels.background import MATCH_THRESHOLD
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
    with_late_flag,
)
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    frame_block,
    merge_intervals,
    running_max,
    running_sum,
    with_running_aggregates,
)
from stillwatch.runtime import materialize

DELIVERY_OUTCOMES = ("broken", "resent", "conflicting", "late", "in_order")


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per ``delivery_id`` with its ``copies`` count, ``outcome`` and any ``fault``.

    A delivery is ``broken`` if it fails validation. A redelivery of a frame is ``resent`` if the
    image matches the first delivery and ``conflicting`` if it differs. A frame's first delivery is
    ``late`` if a higher frame number arrived before it, and ``in_order`` otherwise. Images are
    compared by digest.
    """
    key_error = F.when(
        validity.is_false_or_null(validity.has_valid_frame_key()), "frame_no"
    )
    metadata = deliveries.select(
        *FRAME_KEY,
        "delivery_id",
        key_error.otherwise(validity.frame_validation_error()).alias("fault"),
        F.struct(sha256("frame").alias("sha256"), "frame_shape").alias("picture"),
    )
    distinct_deliveries = materialize(
        metadata.groupBy(metadata.columns).agg(F.count("*").alias("copies"))
    )
    valid = distinct_deliveries.filter(F.col("fault").isNull())
    first_deliveries = with_late_flag(
        deduplicate_deliveries(valid.select(*FRAME_KEY, "delivery_id", "picture"))
    )
    first_struct = F.struct("delivery_id", "picture", "is_late").alias("first")

    is_redelivery = F.col("delivery_id") > F.col("first.delivery_id")
    outcome = (
        F.when(is_redelivery & (F.col("picture") == F.col("first.picture")), "resent")
        .when(is_redelivery, "conflicting")
        .when(F.col("first.is_late"), "late")
        .otherwise("in_order")
    )
    classified = valid.join(
        first_deliveries.select(*FRAME_KEY, first_struct), FRAME_KEY
    ).withColumn("outcome", outcome)
    invalid = distinct_deliveries.filter(F.col("fault").isNotNull()).withColumn(
        "outcome", F.lit("broken")
    )
    return classified.drop("first").unionByName(invalid).drop("picture")


def count_delivery_outcomes(classified: DataFrame) -> DataFrame:
    """Count each camera's total rows, duplicate rows and deliveries by outcome."""
    return classified.groupBy("camera_id").agg(
        F.sum("copies").alias("total_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"{name}_rows")
            for name in DELIVERY_OUTCOMES
        ),
    )


def get_rejected_deliveries(deliveries: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the full rows of broken and conflicting deliveries, deduplicated, with a ``reason``."""
    rejected = classified.filter(F.col("outcome").isin("broken", "conflicting"))
    reasons = rejected.select(
        "delivery_id", F.concat_ws(": ", "outcome", "fault").alias("reason")
    )
    return (
        LookupTable.of(reasons)
        .join_to(deliveries, ["delivery_id"])
        .dropDuplicates(["delivery_id"])
    )


def find_frame_gaps(frames: DataFrame) -> DataFrame:
    """Return the ranges of missing frame numbers between each camera's frames."""
    frame_no = F.col("frame_no")
    previous = F.col("previous")
    return (
        _with_previous_frame(frames, "ts")
        .filter(frame_no - previous.frame_no > 1)
        .select(
            "camera_id",
            (previous.frame_no + 1).alias("first_missing"),
            (frame_no - 1).alias("last_missing"),
            (frame_no - previous.frame_no - 1).alias("missing_frames"),
            previous.ts.alias("ts_before"),
            F.col("ts").alias("ts_after"),
        )
    )


def find_frozen_runs(deliveries: DataFrame, min_frames: int = 4) -> DataFrame:
    """Return runs of at least ``min_frames`` consecutive frames with identical images."""
    image_key = ["frame_sha256", "frame_shape"]
    digests = filter_valid_frames(deliveries).withColumn(
        "frame_sha256", sha256("frame")
    )
    frames = materialize(
        deduplicate_deliveries(digests.select(*FRAME_KEY, "delivery_id", *image_key))
    )
    indexed = with_running_aggregates(
        frames, ["camera_id"], ["frame_no"], frame_block(), first=running_sum(F.lit(1))
    )
    frame_no = F.col("frame_no")
    intervals = indexed.withColumns(
        {"last": F.col("first"), "first_frame_no": frame_no, "last_frame_no": frame_no}
    )
    bounds = {"first_frame_no": F.min, "last_frame_no": F.max}
    return (
        merge_intervals(intervals, ["camera_id", *image_key], 1, bounds)
        .withColumn("frame_count", F.col("last") - F.col("first") + 1)
        .filter(F.col("frame_count") >= min_frames)
        .select("camera_id", *bounds, "frame_count", "frame_sha256")
    )


def lighting_jumps(deliveries: DataFrame, min_jump: int = MATCH_THRESHOLD) -> DataFrame:
    """Return frames whose mean brightness differs from the previous frame's by at least ``min_jump``."""
    gray_digest = images.digest(images.grayscale(images.image_struct()))
    frame_stats = filter_valid_frames(deliveries).select(
        *FRAME_KEY,
        "delivery_id",
        gray_digest.pixel_sum.alias("light"),
        (F.col("frame_shape")[0].cast("bigint") * F.col("frame_shape")[1]).alias(
            "pixels"
        ),
    )
    pixel_sum = F.col("light")
    pixel_count = F.col("pixels")
    previous = F.col("previous")
    # Cross-multiply to compare the means exactly, so a change equal to the threshold is included.
    decimal_count = pixel_count.cast("decimal(10)")
    scaled_delta = (
        pixel_sum * previous.pixels.cast("decimal(10)") - previous.light * decimal_count
    )
    return (
        _with_previous_frame(deduplicate_deliveries(frame_stats), "light", "pixels")
        .filter(F.abs(scaled_delta) >= decimal_count * previous.pixels * min_jump)
        .select(
            *FRAME_KEY,
            previous.frame_no.alias("previous_frame_no"),
            (pixel_sum / pixel_count).alias("brightness"),
            (previous.light / previous.pixels).alias("previous_brightness"),
            F.when(scaled_delta > 0, "brighter").otherwise("darker").alias("direction"),
        )
    )


def compute_latency_quantiles(
    deliveries: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return latency percentiles per UTC arrival date, with relative rank error ``1/accuracy``."""
    latency_us = F.unix_micros("received_at") - F.unix_micros("ts")
    quantiles = F.percentile_approx(latency_us, [0.5, 0.95, 0.99], accuracy)
    return (
        deliveries.filter(F.col("ts").isNotNull())
        .select("delivery_id", "ts", "received_at")
        .distinct()
        .groupBy(clock.utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            F.max(latency_us).alias("max_delay_us"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(["p50_us", "p95_us", "p99_us"])
            ),
        )
    )


def _with_previous_frame(frames: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct with ``frame_no`` and ``columns`` of the camera's preceding frame."""
    previous = running_max(F.struct("frame_no", *columns))
    projected = frames.select(*FRAME_KEY, *columns)
    return with_running_aggregates(
        projected, ["camera_id"], ["frame_no"], frame_block(), previous=previous
    )
