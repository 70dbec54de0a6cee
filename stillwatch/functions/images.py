"""Pixel functions over image columns.

An image is a ``struct<pixels: binary, shape: array<int>>`` of unsigned row-major bytes, and must
have been validated. These are Arrow functions of one kind, so Spark runs a nested call such as
``digest(blur(grayscale(image)))`` in a single Python stage, and the pictures in between never
reach the JVM. Results are handed on a few rows at a time, because an upscaled batch could be a
hundred times the size of its input.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stillwatch.kernels import arrow, outlines, pixels
from stillwatch.runtime import ship_package
from stillwatch.settings import (
    BLUR_SIZE,
    DEFAULT_SETTINGS,
    VIEW_HEIGHT,
    VIEW_WIDTH,
    DetectionSettings,
    validate_blur_size,
    validate_size,
)

IMAGE_TYPE = "struct<pixels: binary, shape: array<int>>"
CONTOURS_TYPE = "array<array<struct<x: int, y: int>>>"
ROWS_PER_BATCH = 16

_DIGEST_TYPE = (
    "struct<shape: array<int>, pixel_min: int, pixel_max: int, pixel_sum: bigint,"
    " pixel_sha256: string>"
)


def image_struct(content: str = "frame", shape: str = "frame_shape") -> Column:
    """Pair a pixel column with its shape column."""
    return F.struct(F.col(content).alias("pixels"), F.col(shape).alias("shape"))


def image_dimensions(shape: str) -> tuple[Column, Column]:
    """The ``height`` and ``width`` in a shape column."""
    return F.col(shape)[0].alias("height"), F.col(shape)[1].alias("width")


def resize(image: Column, width: int = VIEW_WIDTH, height: int = VIEW_HEIGHT) -> Column:
    """Scale a colour image bilinearly, ignoring its aspect ratio."""
    validate_size(width, height)
    return apply_image_kernel(
        "resize", image, partial(pixels.resize, width=width, height=height)
    )


def grayscale(image: Column) -> Column:
    """Reduce a colour image to its brightness."""
    return apply_image_kernel("grayscale", image, pixels.gray)


def blur(image: Column, size: int = BLUR_SIZE) -> Column:
    """Smooth sensor noise out of a gray image with a ``size`` by ``size`` Gaussian."""
    validate_blur_size(size)
    return apply_image_kernel("blur", image, partial(pixels.blur, size=size))


def prepare(image: Column, settings: DetectionSettings = DEFAULT_SETTINGS) -> Column:
    """Resize, gray and blur a colour image: the form that the background model sees."""
    return apply_image_kernel("prepare", image, make_prepare_kernel(settings))


def make_prepare_kernel(
    settings: DetectionSettings,
) -> Callable[[np.ndarray], np.ndarray]:
    """The kernel of :func:`prepare`, for stages that do more with the result in the same task."""
    return partial(
        pixels.prepare,
        width=settings.width,
        height=settings.height,
        blur_size=settings.blur_size,
    )


def trace(mask: Column, min_area: float = 0) -> Column:
    """The outlines of a mask's outermost regions that enclose at least ``min_area``.

    Every nonzero pixel counts, shadows too. An outline starts at its region's first pixel, goes
    down the left side first and keeps only the points where it turns.
    """
    kernel = partial(outlines.trace, min_area=min_area)
    return apply_image_kernel("trace", mask, kernel, CONTOURS_TYPE, arrow.from_contours)


def stripes(image: Column, length: int) -> Column:
    """Cut an image's row-major bytes into an array of pieces; only the last may be shorter."""
    return apply_image_kernel(
        "stripes", image, partial(_stripes, length=length), "array<binary>", pa.array
    )


def digest(image: Column) -> Column:
    """Stand in for an image with its shape, least, greatest and summed byte, and SHA-256."""
    return apply_image_kernel("digest", image, _digest, _DIGEST_TYPE, pa.array)


def apply_image_kernel(
    name: str,
    image: Column,
    kernel: Callable,
    return_type: str = IMAGE_TYPE,
    to_arrow: Callable[[Sequence], pa.Array] = arrow.from_images,
) -> Column:
    """Apply a NumPy ``kernel`` to each image. Further struct fields become further arguments."""
    ship_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            content, shapes, *others = batch.flatten()
            arguments = (column.to_pylist() for column in others)
            results = map(kernel, arrow.to_images(content, shapes), *arguments)
            yield from map(to_arrow, batched(results, ROWS_PER_BATCH))
        arrow.release_memory()

    apply.__name__ = name
    return F.arrow_udf(apply, return_type)(image)


def _stripes(image: np.ndarray, length: int) -> list[bytes]:
    flat = image.reshape(-1)
    return [
        flat[start : start + length].tobytes() for start in range(0, flat.size, length)
    ]


def _digest(image: np.ndarray) -> dict:
    return {
        "shape": image.shape,
        "pixel_min": int(image.min()),
        "pixel_max": int(image.max()),
        "pixel_sum": int(image.sum(axis=0, dtype=np.uint32).sum()),
        "pixel_sha256": hashlib.sha256(image).hexdigest(),
    }
