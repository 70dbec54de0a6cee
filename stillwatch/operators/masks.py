"""Motion detection from foreground masks computed on the camera.

Contours are extracted map-side, so only contours and counts are shuffled, never the masks.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import geometry, images
from stillwatch.kernels import arrow, outlines
from stillwatch.kernels.background import SHADOW
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_masks,
)
from stillwatch.settings import MIN_AREA

_MASK_RESULT_COLUMNS = [
    "contours",
    "solid_contours_len",
    "foreground_pixels",
    "shadow_pixels",
]
_MASK_RESULT_TYPE = (
    f"struct<contours: {images.CONTOURS_TYPE}, solid_contours_len: int,"
    " foreground_pixels: bigint, shadow_pixels: bigint>"
)


def mask_image() -> Column:
    """Return an image struct built from the ``mask`` and ``mask_shape`` columns."""
    return images.image_struct("mask", "mask_shape")


def extract_mask_contours(deliveries: DataFrame) -> DataFrame:
    """Return one row per external contour of each frame's mask, with ``contour_no`` and ``points``."""
    frame_contours = filter_valid_masks(deliveries).select(
        *FRAME_KEY, "delivery_id", images.trace(mask_image()).alias("contours")
    )
    return deduplicate_deliveries(frame_contours).select(
        *FRAME_KEY, F.posexplode("contours").alias("contour_no", "points")
    )


def detect_motion_in_masks(
    deliveries: DataFrame, min_area: float = MIN_AREA
) -> DataFrame:
    """Return one motion result per frame, evaluated both with and without shadows.

    ``solid_contours_len`` counts the contours that pass ``min_area`` when shadows are treated as
    background. ``shadow_alarm`` flags frames in which motion is detected only because of shadows.
    """
    kernel = partial(_analyze_mask, min_area=min_area)
    mask_result = images.apply_image_kernel(
        "examine", mask_image(), kernel, _MASK_RESULT_TYPE, _mask_results_to_arrow
    )
    has_motion = F.size("contours") > 0
    return deduplicate_deliveries(
        filter_valid_masks(deliveries)
        .select(*FRAME_KEY, "delivery_id", mask_result.alias("_findings"))
        .select(*FRAME_KEY, "delivery_id", "_findings.*")
        .withColumns(
            {
                "contours_len": F.size("contours"),
                "is_movement_present": has_motion,
                "boxes": geometry.bounding_boxes("contours"),
                "shadow_alarm": has_motion & (F.col("solid_contours_len") == 0),
            }
        )
        .drop("contours")
    )


def _analyze_mask(mask: np.ndarray, min_area: float) -> tuple:
    is_shadow = mask == SHADOW
    shadow_pixels = np.count_nonzero(is_shadow)
    contours = outlines.trace(mask, min_area)
    solid_contours = (
        outlines.trace(mask * ~is_shadow, min_area)
        if contours and shadow_pixels
        else contours
    )
    return (
        contours,
        len(solid_contours),
        np.count_nonzero(mask) - shadow_pixels,
        shadow_pixels,
    )


def _mask_results_to_arrow(findings: Sequence[tuple]) -> pa.Array:
    contours, *counts = zip(*findings)
    columns = [arrow.from_contours(contours), *map(pa.array, counts)]
    return pa.StructArray.from_arrays(columns, _MASK_RESULT_COLUMNS)
