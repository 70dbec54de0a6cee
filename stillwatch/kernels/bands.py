"""Lazy frame preprocessing, one band of rows at a time.

A set of bands is an integer bitmask whose lowest bit is the top band of the working image.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import ceil
from typing import Self

import numpy as np

from stillwatch.kernels import pixels
from stillwatch.settings import DetectionSettings

# At any width, a band of this height holds a whole number of background model segments.
BAND_ROWS = 32

# Frames with more bytes per working pixel are preprocessed eagerly rather than kept raw.
_RETAINED_BYTES_PER_PIXEL = 3


class LazyFrame:
    """A colour or preprocessed grayscale frame that tracks which bands are not yet written."""

    def __init__(self, frame: np.ndarray, settings: DetectionSettings):
        self._size = settings.width, settings.height, settings.blur_size
        self._all = self._missing = 2 ** ceil(settings.height / BAND_ROWS) - 1
        if frame.size > _RETAINED_BYTES_PER_PIXEL * settings.pixel_count:
            frame = pixels.prepare(frame, *self._size)
        # Copy, because a view would keep the frame's whole batch in memory.
        self._frame = frame.copy()

    def bands_apart(self, others: Sequence[Self], threshold: int) -> int:
        """Return bands whose preprocessed pixels may be ``threshold`` or more from ``others``."""
        frame = self._frame
        if frame.ndim == 2 or any(
            other._frame.shape != frame.shape for other in others
        ):
            return self._all
        is_changed = np.zeros(len(frame) + 1, bool)
        for other in others:
            difference = np.maximum(frame, other._frame)
            difference -= np.minimum(frame, other._frame)
            is_changed[1:] |= (
                difference.reshape(len(frame), -1).max(axis=1) >= threshold
            )
        start_counts, stop_counts = is_changed.cumsum()[
            _source_row_bounds(len(frame), *self._size[1:])
        ]
        return to_band_mask(stop_counts > start_counts)

    def fill(self, values: np.ndarray, bands: int) -> None:
        """Write ``bands`` into the row-major ``values``, skipping any already written."""
        frame, (width, height, blur_size) = self._frame, self._size
        for start, stop in iter_band_runs(bands & self._missing):
            rows = range(start * BAND_ROWS, min(stop * BAND_ROWS, height))
            if frame.ndim == 2:
                gray = frame[rows.start : rows.stop]
            else:
                source = frame[pixels.source_rows(len(frame), rows, height, blur_size)]
                gray = pixels.prepare_rows(source, len(frame), rows, *self._size)
            values[rows.start * width : rows.stop * width] = gray.ravel()
        self._missing &= ~bands


def to_band_mask(flags: np.ndarray) -> int:
    """Return a bitmask of the bands whose flag is nonzero."""
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def iter_band_runs(bands: int) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive stop of each run of consecutive bands."""
    while bands:
        lowest_bit = bands & -bands
        carried = bands + lowest_bit
        yield lowest_bit.bit_length() - 1, (carried & -carried).bit_length() - 1
        bands &= carried


@lru_cache(maxsize=64)
def _source_row_bounds(source_height: int, height: int, blur_size: int) -> np.ndarray:
    """Return the start and stop indices of the source rows that each band depends on."""
    bands = (
        range(height)[top : top + BAND_ROWS] for top in range(0, height, BAND_ROWS)
    )
    source_slices = (
        pixels.source_rows(source_height, rows, height, blur_size) for rows in bands
    )
    return np.array([(rows.start, rows.stop) for rows in source_slices]).T
