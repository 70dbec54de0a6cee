"""Feature extraction from the contours of frames with motion.

Real subjects keep their shape as they move. Foliage has irregular contours and recurs in the same
location, and glare lasts only a frame or two. No feature identifies a camera or a time, so a model
generalizes to unseen cameras.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwatch.functions import geometry
from stillwatch.operators.deliveries import FRAME_KEY, deduplicate_deliveries
from stillwatch.operators.ordering import (
    FRAMES_PER_BLOCK,
    overlapping_blocks,
    frame_block,
)
from stillwatch.operators.outlines import filter_valid_contours
from stillwatch.settings import MIN_AREA

_CONTEXT_FRAMES = 4
_MISSING_VALUE = -1.0


def build_motion_features(
    deliveries: DataFrame, min_area: float = MIN_AREA
) -> DataFrame:
    """Return one row per frame with motion, with its ``features`` array.

    Windows are partitioned by camera and block of frames. Frames near a block boundary are
    replicated into the adjacent block, so that every frame's window includes all its neighbours.
    """
    frame_no = F.col("frame_no")
    blocks = overlapping_blocks(
        frame_no - _CONTEXT_FRAMES, frame_no + _CONTEXT_FRAMES, FRAMES_PER_BLOCK
    )
    values = (
        F.coalesce(value.cast("double"), F.lit(_MISSING_VALUE))
        for value in features().values()
    )
    return (
        _get_largest_contours(deliveries, min_area)
        .withColumn("block", F.explode(blocks))
        .withColumn("features", F.array(*values))
        .filter(F.col("block") == frame_block())
        .select(*FRAME_KEY, "features")
    )


def features() -> dict[str, Column]:
    """Return the feature expressions by name, in feature vector order."""
    box, area = F.col("box"), F.col("area")
    width = box.w.cast("double")
    height = box.h.cast("double")
    centre_x, centre_y = geometry.box_center(box)
    fill_ratio = area / (width * height)
    perimeter_ratio = F.col("perimeter") / (2 * (width + height))

    block_window = Window.partitionBy("camera_id", "block")
    cell_window = Window.partitionBy("camera_id", "block", "cell")
    ordered_window = block_window.orderBy("frame_no")
    rolling_window = ordered_window.rangeBetween(-_CONTEXT_FRAMES, _CONTEXT_FRAMES)

    def overlap_at(offset: int) -> Column:
        is_adjacent = (
            F.lead("frame_no", offset).over(ordered_window) - F.col("frame_no")
            == offset
        )
        return F.when(
            is_adjacent, geometry.overlap(box, F.lead(box, offset).over(ordered_window))
        )

    def rolling_range(value: Column) -> Column:
        return F.max(value).over(rolling_window) - F.min(value).over(rolling_window)

    return {
        "area": area,
        "width": width,
        "height": height,
        "aspect": width / height,
        "fill": fill_ratio,
        "raggedness": perimeter_ratio,
        "corners": F.col("corners"),
        "large_outlines": F.col("large_outlines"),
        "dominance": F.try_divide(area, "total_area"),
        "steadiness": F.greatest(overlap_at(-1), overlap_at(1)),
        "nearby_moving_frames": F.count("*").over(rolling_window),
        "nearby_area": F.avg(area).over(rolling_window),
        "nearby_aspect": F.avg(F.ln(width / height)).over(rolling_window),
        "nearby_fill": F.avg(fill_ratio).over(rolling_window),
        "nearby_raggedness": F.avg(perimeter_ratio).over(rolling_window),
        "speed_x": F.try_divide(
            rolling_range(centre_x), rolling_range(F.col("frame_no"))
        ),
        "speed_y": F.try_divide(
            rolling_range(centre_y), rolling_range(F.col("frame_no"))
        ),
        "recurrence": F.count("*").over(cell_window) / F.count("*").over(block_window),
    }


def _get_largest_contours(deliveries: DataFrame, min_area: float) -> DataFrame:
    max_area = F.array_max("areas")
    points = F.col("_largest")
    contour_stats = (
        filter_valid_contours(deliveries)
        .withColumn(
            "_largest", F.get("contours", F.array_position("areas", max_area) - 1)
        )
        .select(
            *FRAME_KEY,
            "delivery_id",
            max_area.alias("area"),
            geometry.bounding_box(points).alias("box"),
            geometry.perimeter(points).alias("perimeter"),
            F.size(points).alias("corners"),
            F.size(F.filter("areas", lambda area: area >= min_area)).alias(
                "large_outlines"
            ),
            geometry.total(F.col("areas")).alias("total_area"),
        )
    )
    motion_frames = deduplicate_deliveries(contour_stats).filter(
        F.col("area") >= min_area
    )
    return motion_frames.withColumn("cell", geometry.centre_cell(F.col("box")))
