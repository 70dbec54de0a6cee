"""Footage for human review: annotated frames, crops and clips.

Bounding boxes are detected at the working resolution and are scaled back here to each frame's
original resolution.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import images
from stillwatch.kernels import arrow
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
)
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    FRAMES_PER_BLOCK,
    merge_intervals,
    with_row_number,
)
from stillwatch.runtime import materialize
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings

BOX_COLOUR_BGR = (0, 0, 255)
BOX_THICKNESS = 2
CLIP_MARGIN_FRAMES = 4

_ANNOTATION_TYPE = "struct<annotated: binary, painted_pixels: bigint>"
_CROPS_TYPE = (
    "array<struct<crop_x: int, crop_y: int, crop: binary, crop_shape: array<int>>>"
)


def annotate_frames(
    detections: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``annotated``, a copy of ``frame`` with its ``boxes`` drawn, and ``painted_pixels``."""
    kernel = partial(_draw_boxes, settings=settings)
    annotation = images.apply_image_kernel(
        "paint", _frame_with_boxes(), kernel, _ANNOTATION_TYPE, _annotations_to_arrow
    )
    return detections.withColumn("_painted", annotation).select(
        *detections.columns, "_painted.*"
    )


def crops(
    detections: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per box with its crop of the original frame and the crop's coordinates.

    Pixels that the box only partially covers are included.
    """
    kernel = partial(_cut, settings=settings)
    frame_crops = images.apply_image_kernel(
        "cut", _frame_with_boxes(), kernel, _CROPS_TYPE, pa.array
    )
    return (
        detections.filter("is_movement_present")
        .select(*FRAME_KEY, F.posexplode(frame_crops).alias("box_no", "_crop"))
        .select(*FRAME_KEY, "box_no", "_crop.*")
    )


def extract_clip_frames(
    deliveries: DataFrame, detections: DataFrame, margin: int = CLIP_MARGIN_FRAMES
) -> DataFrame:
    """Return full frames within ``margin`` frame numbers of motion, with ``clip_no`` and motion flag.

    Motion frames whose margins overlap belong to the same clip. Clips are numbered from 0 per camera.
    """
    frame_no = F.col("frame_no")
    motion_flag = "is_movement_present"
    motion_frames = materialize(
        detections.select(*FRAME_KEY, motion_flag).filter(motion_flag)
    )
    intervals = motion_frames.select(
        "camera_id", frame_no.alias("first"), frame_no.alias("last")
    )
    merged_intervals = merge_intervals(intervals, ["camera_id"], max(2 * margin, 1), {})
    clips = with_row_number(merged_intervals, ["camera_id"], ["first"], "clip_no")

    start = F.col("first") - margin
    end = F.col("last") + margin
    page_start = F.col("_page")
    clip_frame_keys = (
        clips.withColumn(
            "_page", F.explode(F.sequence(start, end, F.lit(FRAMES_PER_BLOCK)))
        )
        .withColumn(
            "frame_no",
            F.explode(
                F.sequence(page_start, F.least(page_start + FRAMES_PER_BLOCK - 1, end))
            ),
        )
        .select(*FRAME_KEY, "clip_no")
        .join(motion_frames, FRAME_KEY, "left")
        .fillna({motion_flag: False})
    )
    return deduplicate_deliveries(
        LookupTable.of(clip_frame_keys).join_to(
            filter_valid_frames(deliveries), FRAME_KEY
        )
    )


def build_clip_index(clip_frames: DataFrame) -> DataFrame:
    """Return one row per clip from :func:`extract_clip_frames`, with its frame range and size."""
    return clip_frames.groupBy("camera_id", "clip_no").agg(
        F.min("frame_no").alias("first_frame_no"),
        F.max("frame_no").alias("last_frame_no"),
        F.count("*").alias("frame_count"),
        F.count_if("is_movement_present").alias("moving_frames"),
        F.sum(F.length("frame")).alias("pixel_bytes"),
    )


def _frame_with_boxes() -> Column:
    return images.image_struct().withField("boxes", F.col("boxes"))


def _draw_boxes(
    frame: np.ndarray, boxes: list[dict], settings: DetectionSettings
) -> tuple:
    if not boxes:
        return frame, 0
    height, width, _ = frame.shape
    border_mask = np.zeros((height, width), dtype=bool)
    for box in boxes:
        rows, border_y = _get_box_axis_span(box["y"], box["h"], height, settings.height)
        columns, border_x = _get_box_axis_span(
            box["x"], box["w"], width, settings.width
        )
        border_mask[rows, columns] |= border_y[:, None] | border_x
    annotated = frame.copy()
    annotated[border_mask] = BOX_COLOUR_BGR
    return annotated, np.count_nonzero(border_mask)


def _get_box_axis_span(
    start: int, length: int, size: int, working_size: int
) -> tuple[slice, np.ndarray]:
    """Return a scaled box's slice along one axis and a mask of the border pixels in that slice."""
    first = start * size // working_size
    last = (start + length) * size // working_size
    indices = np.arange(max(first, 0), min(last + 1, size))
    is_border = (indices < first + BOX_THICKNESS) | (indices > last - BOX_THICKNESS)
    return slice(max(first, 0), max(first, 0) + len(indices)), is_border


def _annotations_to_arrow(results: Sequence[tuple]) -> pa.Array:
    annotated_frames, pixel_counts = zip(*results)
    columns = [
        arrow.to_binary_array(annotated_frames),
        pa.array(pixel_counts, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["annotated", "painted_pixels"])


def _cut(
    frame: np.ndarray, boxes: list[dict], settings: DetectionSettings
) -> list[dict]:
    height, width, _ = frame.shape
    frame_crops = []
    for box in boxes:
        rows = _get_crop_slice(box["y"], box["h"], height, settings.height)
        columns = _get_crop_slice(box["x"], box["w"], width, settings.width)
        crop = frame[rows, columns]
        top_left = {"crop_x": columns.start, "crop_y": rows.start}
        frame_crops.append(
            {**top_left, "crop": crop.tobytes(), "crop_shape": crop.shape}
        )
    return frame_crops


def _get_crop_slice(start: int, length: int, size: int, working_size: int) -> slice:
    return slice(
        start * size // working_size, -(-(start + length) * size // working_size)
    )
