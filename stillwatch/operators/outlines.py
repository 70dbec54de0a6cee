"""Motion detection from contours extracted on the cameras.

Every job computes contour metrics before the shuffle and deduplicates deliveries afterwards.
Processing a few duplicate rows is far cheaper than shuffling all contour points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import geometry
from stillwatch.functions.text import log_message
from stillwatch.functions.validity import has_valid_frame_key
from stillwatch.operators.columns import with_column_once
from stillwatch.operators.deliveries import FRAME_KEY, deduplicate_deliveries
from stillwatch.settings import MIN_AREA


def filter_valid_contours(deliveries: DataFrame) -> DataFrame:
    """Keep rows with a valid frame key and only well-formed ``contours``, and add ``areas``."""
    keyed = deliveries.filter(has_valid_frame_key() & F.col("contours").isNotNull())
    with_areas = with_column_once(
        keyed, "areas", F.transform("contours", geometry.area)
    )
    return with_areas.filter(~F.exists("areas", F.isnull))


def select_per_frame(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per frame, with ``columns`` computed from its ``contours`` and ``areas``."""
    return deduplicate_deliveries(
        filter_valid_contours(deliveries).select(*FRAME_KEY, "delivery_id", *columns)
    )


def compute_contour_areas(deliveries: DataFrame) -> DataFrame:
    """Return one row per contour, with its ``contour_no``, ``point_count`` and ``area``."""
    metrics = F.transform(
        "contours",
        lambda points, i: F.struct(
            i.alias("contour_no"),
            F.size(points).alias("point_count"),
            F.col("areas")[i].alias("area"),
        ),
    )
    return _explode_contours(deliveries, metrics)


def compute_bounding_boxes(deliveries: DataFrame, min_area: float = 0) -> DataFrame:
    """Return the ``contour_no`` and ``x, y, w, h`` of each contour of at least ``min_area``."""
    if min_area > 0:
        return _explode_contours(deliveries, large_contour_boxes(min_area))
    boxes = F.transform(
        "contours",
        lambda points, i: geometry.bounding_box(points, i.alias("contour_no")),
    )
    valid = deliveries.filter(
        has_valid_frame_key() & F.forall("contours", geometry.is_whole)
    )
    frames = deduplicate_deliveries(
        valid.select(*FRAME_KEY, "delivery_id", boxes.alias("boxes"))
    )
    return frames.select(*FRAME_KEY, F.inline("boxes"))


def filter_large_contours(
    deliveries: DataFrame, min_area: float = MIN_AREA
) -> DataFrame:
    """Return one row per contour of at least ``min_area``, with its ``area`` and ``points``.

    ``contour_no`` is its index within the frame before filtering, ``kept_no`` its index after.
    """
    large_contours = F.transform(
        large_contour_areas(min_area),
        lambda contour, i: F.struct(
            contour.contour_no.alias("contour_no"),
            i.alias("kept_no"),
            contour.area.alias("area"),
            F.col("contours")[contour.contour_no].alias("points"),
        ),
    )
    return _explode_contours(deliveries, large_contours)


def flag_delivery_motion(
    deliveries: DataFrame, min_area: float = MIN_AREA
) -> DataFrame:
    """Replace the contours of each valid delivery with motion metrics, without deduplicating.

    ``contours_seen`` counts all contours. ``contours_len``, ``largest_area`` and ``moving_area``
    are the count, maximum and sum of the areas of at least ``min_area``. Supports streaming input.
    """
    large_areas = F.col("_kept")
    return (
        filter_valid_contours(deliveries)
        .withColumn("_kept", F.filter("areas", lambda area: area >= min_area))
        .select(
            *FRAME_KEY,
            "delivery_id",
            "ts",
            "received_at",
            F.size("areas").alias("contours_seen"),
            F.size(large_areas).alias("contours_len"),
            (F.size(large_areas) > 0).alias("is_movement_present"),
            F.array_max(large_areas).alias("largest_area"),
            geometry.total(large_areas).alias("moving_area"),
        )
    )


def flag_frame_motion(deliveries: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Return one row per frame, with the columns of :func:`flag_delivery_motion`."""
    return deduplicate_deliveries(flag_delivery_motion(deliveries, min_area))


def build_motion_log(flags: DataFrame) -> DataFrame:
    """Keep the frames with motion and add a log ``message`` to each."""
    return flags.filter("is_movement_present").withColumn("message", log_message())


def compute_frame_boxes(deliveries: DataFrame, min_area: float = MIN_AREA) -> DataFrame:
    """Return every frame, even without motion, with ``boxes`` from :func:`large_contour_boxes`."""
    return select_per_frame(
        deliveries, large_contour_boxes(min_area).alias("boxes")
    ).drop("delivery_id")


def compute_max_contour_areas(deliveries: DataFrame) -> DataFrame:
    """Return each frame's largest contour area as ``size``, or 0 if it has no contours."""
    return select_per_frame(
        deliveries, F.zeroifnull(F.array_max("areas")).alias("size")
    )


def large_contour_areas(min_area: float) -> Column:
    """Return an array of ``contour_no`` and ``area`` for contours of at least ``min_area``."""
    indexed_areas = F.transform(
        "areas", lambda area, i: F.struct(i.alias("contour_no"), area.alias("area"))
    )
    return F.filter(indexed_areas, lambda contour: contour.area >= min_area)


def large_contour_boxes(min_area: float) -> Column:
    """Return an array of ``contour_no`` and ``x, y, w, h`` for contours of at least ``min_area``."""
    return F.transform(
        large_contour_areas(min_area)["contour_no"],
        lambda index: geometry.bounding_box(
            F.col("contours")[index], index.alias("contour_no")
        ),
    )


def _explode_contours(deliveries: DataFrame, entries: Column) -> DataFrame:
    return select_per_frame(deliveries, entries.alias("_entries")).select(
        *FRAME_KEY, F.inline("_entries")
    )
