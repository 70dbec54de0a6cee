"""Validate pixel data against its declared shape. These checks never raise on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_DTYPE = "|u1"
CHANNELS = 3


def image_validation_error(byte_count: Column, shape: Column, dtype: Column) -> Column:
    """Return a color image's first failed check (``dtype``, ``shape``, ``length``), or null if valid."""
    is_color = (
        (F.size(shape) == 3)
        & (F.get(shape, 2) == CHANNELS)
        & _has_positive_dimensions(shape)
    )
    expected_bytes = F.try_multiply(_pixel_count(shape), F.lit(CHANNELS))
    return (
        F.when(is_false_or_null(dtype == BYTE_DTYPE), "dtype")
        .when(is_false_or_null(is_color), "shape")
        .when(is_false_or_null(byte_count == expected_bytes), "length")
    )


def frame_validation_error() -> Column:
    """Apply :func:`image_validation_error` to ``frame``, ``frame_shape`` and ``frame_dtype``."""
    return image_validation_error(
        F.length("frame"), F.col("frame_shape"), F.col("frame_dtype")
    )


def is_valid_mask(mask: Column, shape: Column) -> Column:
    """Check whether ``mask`` has exactly one byte per pixel of a two-dimensional ``shape``."""
    return (
        (F.size(shape) == 2)
        & _has_positive_dimensions(shape)
        & (F.length(mask) == _pixel_count(shape))
    )


def has_valid_frame_key() -> Column:
    """Check whether a row has a non-null ``camera_id`` and a non-negative ``frame_no``."""
    return F.col("camera_id").isNotNull() & (F.col("frame_no") >= 0)


def is_false_or_null(condition: Column) -> Column:
    """Check whether ``condition`` is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def _has_positive_dimensions(shape: Column) -> Column:
    return (F.get(shape, 0) > 0) & (F.get(shape, 1) > 0)


def _pixel_count(shape: Column) -> Column:
    return F.try_multiply(F.get(shape, 0).cast("bigint"), F.get(shape, 1))
