"""Conversions between Arrow columns and NumPy images or contours, without per-pixel Python loops."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_images(pixels: pa.Array, shapes: pa.Array) -> Iterator[np.ndarray]:
    """Yield a read-only NumPy view of each row's bytes, reshaped to that row's shape."""
    for pixel_data, shape in zip(pixels, shapes.to_pylist()):
        yield np.frombuffer(pixel_data.as_buffer(), np.uint8).reshape(shape)


def to_binary_array(images: Sequence[np.ndarray]) -> pa.Array:
    """Build a ``binary`` column of row-major pixels, copied because Arrow never frees a memoryview."""
    return pa.array([image.tobytes() for image in images], pa.binary())


def from_images(images: Sequence[np.ndarray]) -> pa.Array:
    """Build a ``struct<pixels, shape>`` column from NumPy images."""
    shapes = pa.array([image.shape for image in images], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(
        [to_binary_array(images), shapes], ["pixels", "shape"]
    )


def from_contours(frames: Sequence[list[np.ndarray]]) -> pa.Array:
    """Build an ``array<array<struct<x, y>>>`` column from each frame's list of contours."""
    contours = [contour for frame in frames for contour in frame]
    x, y = np.concatenate([np.empty((0, 2), np.int32), *contours]).astype(np.int32).T
    points = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    return _to_list_array(_to_list_array(points, contours), frames)


def release_memory() -> None:
    """Return unused Arrow and C heap memory to the OS after processing many images.

    Python workers are reused across task types and would otherwise retain the peak memory of each.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_list_array(values: pa.Array, groups: Sequence) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, groups)], dtype=np.int32), values
    )
