"""K-nearest-neighbour (KNN) background subtraction after Zivkovic and van der Heijden (2006).

A model keeps seven samples per pixel in each of a short-, medium- and long-term memory. Sampling
depends only on the frame index ``t`` within the recording, never on pixel values, and pixels are
independent of each other. A recording can therefore be partitioned by time (given a short warm-up)
or by space, and every partition produces exactly the same masks as a single sequential pass.
"""

from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Sequence
from functools import cache
from math import ceil, lcm, log

import numpy as np

from stillwatch.kernels.bands import BAND_ROWS, LazyFrame, to_band_mask, iter_band_runs
from stillwatch.settings import Background, DetectionSettings

SHADOW = 127
FOREGROUND = 255
MATCH_THRESHOLD = 20

_MIN_MATCHES = 2
_SAMPLES_PER_TIMESCALE = 7
_HISTORY_FRAMES = 500
# A frame's remaining weight as it enters and leaves the short-, medium- and long-term memories.
_DECAY_LEVELS = (1.0, 0.7, 0.4, 0.1)
_NUM_TIMESCALES = len(_DECAY_LEVELS) - 1
_RANDOM_POOL_SIZE = 65521
# A segment's flags fit in one uint32, with one bit per pixel.
_SEGMENT_PIXELS = 32
_SAMPLE_SEGMENTS_PER_BATCH = 8192


class BackgroundModel(ABC):
    """Background model for a pixel range, stored as sample rows with a ``stable`` bit per value."""

    alignment = 1

    def __init__(self, rows: int, pixel_count: int):
        num_segments = ceil(pixel_count / _SEGMENT_PIXELS)
        self._pixel_count = pixel_count
        self._labels: list[int] = []
        self._values = np.empty((rows, num_segments * _SEGMENT_PIXELS), dtype=np.uint8)
        self._values[:, pixel_count:] = 0
        self._stable = np.zeros((rows, num_segments), dtype=np.uint32)

    @abstractmethod
    def lead_in(self) -> list[int]:
        """Return the required warm-up frames as offsets back from a multiple of ``alignment``."""

    @abstractmethod
    def apply(self, t: int, pixels: np.ndarray) -> np.ndarray:
        """Return the foreground mask of frame ``t`` and update the model with the frame."""

    def save(self) -> bytes:
        """Serialize the label, values and bit-packed flags of each row in use."""
        num_rows = len(self._labels)
        rows = np.empty(num_rows, self._saved_row())
        rows["label"], rows["values"] = (
            self._labels,
            self._values[:num_rows, : self._pixel_count],
        )
        flags = _bytes(self._stable[:num_rows]).reshape(num_rows, self._values.shape[1])
        rows["stable"] = np.packbits(flags[:, : self._pixel_count], axis=1)
        return rows.tobytes()

    def restore(self, state: bytes) -> None:
        """Restore the state saved by a model of the same type and size."""
        rows = np.frombuffer(state, self._saved_row())
        self._labels = rows["label"].tolist()
        self._values[: len(rows), : self._pixel_count] = rows["values"]
        flags = np.packbits(
            np.unpackbits(rows["stable"], axis=1), axis=1, bitorder="little"
        )
        self._stable.view(np.uint8)[: len(rows), : flags.shape[1]] = flags

    def most_saved_bytes(self) -> int:
        """Return the size in bytes of the :meth:`save` output when all rows are in use."""
        return len(self._values) * self._saved_row().itemsize

    def _saved_row(self) -> np.dtype:
        size = self._pixel_count
        fields = [
            ("label", "<i8"),
            ("values", "u1", (size,)),
            ("stable", "u1", (ceil(size / 8),)),
        ]
        return np.dtype(fields)

    def _in_whole_segments(self, pixels: np.ndarray) -> np.ndarray:
        padding = self._values.shape[1] - len(pixels)
        return np.append(pixels, np.zeros(padding, np.uint8)) if padding else pixels

    def _classify(
        self, pixels: np.ndarray, rows: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask and bit-packed flags of stable pixels, which match at least two samples.

        A pixel is background if it matches two stable samples. ``rows`` lists the likeliest matches
        first: two rows resolve most of the image, and only unresolved segments check the rest.
        """
        stable = np.zeros(self._stable.shape[1], np.uint32)
        if len(rows) >= _MIN_MATCHES:
            stable = np.bitwise_and.reduce(self._stable[rows[:_MIN_MATCHES]])
            for row in rows[:_MIN_MATCHES]:
                stable &= _pack_bits(_matches_samples(self._values[row], pixels))
        return self._classify_rest(pixels, rows, stable)

    def _classify_rest(
        self, pixels: np.ndarray, rows: list[int], stable: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Finish :meth:`_classify`, reading only the segments with an unset ``stable`` bit."""
        mask = np.zeros((len(stable), _SEGMENT_PIXELS), dtype=np.uint8)
        (segments,) = (~stable != 0).nonzero()
        if len(segments):
            values = pixels.reshape(mask.shape).take(segments, 0)
            tolerance = np.full_like(values, MATCH_THRESHOLD - 1)
            below = np.minimum(values, tolerance)
            above = np.minimum(~values, tolerance)
            stable[segments], is_background = self._vote(
                rows, segments, values - below, below + above
            )
            (indices,) = (~is_background != 0).nonzero()
            if len(indices):
                segments = segments[indices]
                changed = ~is_background[indices]
                values = values.take(indices, 0)
                shadow = self._shadow(rows, segments, values) & changed
                mask_values = _bytes(changed) * FOREGROUND - _bytes(shadow) * (
                    FOREGROUND - SHADOW
                )
                mask[segments] = mask_values.reshape(values.shape)
        return mask.ravel()[: self._pixel_count], stable

    def _shadow(
        self, rows: list[int], segments: np.ndarray, pixels: np.ndarray
    ) -> np.ndarray:
        """Flag a pixel as shadow if two stable samples are one to two times as bright as it."""
        has_stable = self._stable.max(axis=1).tolist()
        rows = [row for row in rows if has_stable[row]]
        return self._vote(rows, segments, pixels, np.minimum(pixels, ~pixels))[
            1
        ] & _pack_bits(pixels > 0)

    def _vote(
        self, rows: list[int], segments: np.ndarray, low: np.ndarray, span: np.ndarray
    ) -> np.ndarray:
        """Return bitmasks of pixels with two samples, and with two stable samples, in range.

        The range is ``[low, low + span]``. A sample below ``low`` wraps around to more than
        ``span``, so one comparison checks both bounds. Rows are processed in batches that fit in
        the CPU cache, and resolved segments are pruned between batches.
        """
        values = self._values.reshape(-1, _SEGMENT_PIXELS)
        result, matched_once, matched_twice = np.zeros((3, 2, len(segments)), np.uint32)
        row_offsets = np.array(rows, np.intp)[:, None] * self._stable.shape[1]
        result_indices = np.arange(len(segments))
        while len(row_offsets) and len(segments):
            batch_size = ceil(_SAMPLE_SEGMENTS_PER_BATCH / len(segments))
            indices = row_offsets[:batch_size] + segments
            row_offsets = row_offsets[batch_size:]
            samples = values.take(indices, 0)
            samples -= low
            votes = np.empty((len(indices), *matched_once.shape), np.uint32)
            votes[:, 0] = _pack_bits(samples <= span).reshape(indices.shape)
            votes[:, 1] = votes[:, 0] & self._stable.take(indices)
            for vote in votes:
                matched_twice |= matched_once & vote
                matched_once |= vote
            if len(row_offsets) and 3 * np.count_nonzero(~matched_twice[1]) <= 2 * len(
                segments
            ):
                result[:, result_indices] = matched_twice
                (pending,) = (~matched_twice[1] != 0).nonzero()
                result_indices = result_indices[pending]
                segments = segments[pending]
                low = low.take(pending, 0)
                span = span.take(pending, 0)
                matched_once = matched_once.take(pending, 1)
                matched_twice = matched_twice.take(pending, 1)
        result[:, result_indices] = matched_twice
        return result


class StridedBackground(BackgroundModel):
    """Samples, for each stride, the last seven frames whose index is a multiple of that stride."""

    def __init__(self, pixel_count: int, strides: Sequence[int]):
        super().__init__(_SAMPLES_PER_TIMESCALE * len(strides) + 1, pixel_count)
        self.alignment = lcm(*strides)
        self._strides = strides

    def lead_in(self) -> list[int]:
        start = 2 * _SAMPLES_PER_TIMESCALE * self.alignment
        samples = self._sample_times(start)
        return sorted(
            start - t for t in samples.union(*map(self._sample_times, samples))
        )

    def apply(self, t: int, pixels: np.ndarray) -> np.ndarray:
        pixels = self._in_whole_segments(pixels)
        rows = self._advance(t)
        mask, stable = self._classify(pixels, rows)
        self._values[len(rows)], self._stable[len(rows)] = pixels, stable
        return mask

    def _advance(self, t: int) -> list[int]:
        """Return frame ``t``'s sample rows, likeliest match first, and reserve it the next row."""
        self._keep_only(self._sample_times(t))
        oldest_first = sorted(range(len(self._labels)), key=self._labels.__getitem__)
        self._labels.append(t)
        return oldest_first[-_MIN_MATCHES:] + oldest_first[:-_MIN_MATCHES]

    def _sample_times(self, t: int) -> set[int]:
        return {
            sample_time
            for stride in self._strides
            for sample_time in range((t - 1) // stride * stride, -1, -stride)[
                :_SAMPLES_PER_TIMESCALE
            ]
        }

    def _keep_only(self, times: set[int]) -> None:
        """Evict rows not in ``times``, replacing each with the last row to keep rows contiguous."""
        for row in reversed(range(len(self._labels))):
            if self._labels[row] not in times:
                last = len(self._labels) - 1
                self._values[row], self._stable[row] = (
                    self._values[last],
                    self._stable[last],
                )
                self._labels[row] = self._labels[last]
                self._labels.pop()


class LazyBackground(StridedBackground):
    """Strided background model for a full image that preprocesses frames lazily.

    Resizing, grayscale conversion and blurring are rounded means, so they never increase the
    maximum difference between two frames. Where a raw frame matches its two newest samples, the
    preprocessed pixels match too and need not be computed. A band of rows is computed when a vote
    first reads it, which may be many frames later. Masks are identical to those of :meth:`apply`.
    """

    def __init__(self, settings: DetectionSettings, with_shadows: bool = True):
        super().__init__(settings.pixel_count, settings.strides)
        self._settings = settings
        self._with_shadows = with_shadows
        self._frames: dict[int, LazyFrame] = {}

    def apply_frame(
        self, t: int, frame: np.ndarray, with_mask: bool = True
    ) -> np.ndarray | None:
        """Update the model with a colour or preprocessed gray frame. Cheaper without the mask."""
        rows = self._advance(t)
        self._frames[t] = LazyFrame(frame, self._settings)
        self._frames = {label: self._frames[label] for label in self._labels}
        current_row = len(rows)
        newest_rows = rows[:_MIN_MATCHES]
        if current_row < _MIN_MATCHES:
            self._stable[current_row] = 0
            return (
                np.full(self._pixel_count, FOREGROUND, np.uint8) if with_mask else None
            )

        segments_per_band = self._settings.width * BAND_ROWS // _SEGMENT_PIXELS
        recent_frames = [self._frames[self._labels[row]] for row in newest_rows]
        changed_bands = self._frames[t].bands_apart(recent_frames, MATCH_THRESHOLD)
        self._fill([current_row, *newest_rows], changed_bands)
        stable = ~np.zeros(self._stable.shape[1], np.uint32)
        values = self._values.reshape(len(self._values), -1, _SEGMENT_PIXELS)
        for start, stop in iter_band_runs(changed_bands):
            span = slice(start * segments_per_band, stop * segments_per_band)
            for row in newest_rows:
                stable[span] &= _pack_bits(
                    _matches_samples(values[row, span], values[current_row, span])
                )
        if with_mask:
            stable &= np.bitwise_and.reduce(self._stable[newest_rows])
        unresolved = np.bitwise_or.reduceat(
            ~stable, range(0, len(stable), segments_per_band)
        )
        self._fill([current_row, *rows], to_band_mask(unresolved))
        mask, self._stable[current_row] = self._classify_rest(
            self._values[current_row], rows, stable
        )
        return mask if with_mask else None

    def _fill(self, rows: list[int], bands: int) -> None:
        for row in rows if bands else ():
            self._frames[self._labels[row]].fill(self._values[row], bands)

    def _shadow(
        self, rows: list[int], segments: np.ndarray, pixels: np.ndarray
    ) -> np.ndarray:
        if not self._with_shadows:
            return np.zeros(len(segments), np.uint32)
        return super()._shadow(rows, segments, pixels)


class RandomUpdateBackground(BackgroundModel):
    """Updates each pixel's samples at random times, so that stopped objects fade gradually.

    Once per period, each memory replaces a pixel's oldest sample: the short-term memory with the
    current value, the others with the oldest value of the next shorter memory. Periods grow until
    the memories span a 500-frame history. Update times depend only on the seed, the period and
    the pixel's position in the image, so any task can reproduce them.
    """

    def __init__(self, pixel_count: int, seed: int, first_pixel: int = 0):
        super().__init__(_SAMPLES_PER_TIMESCALE * _NUM_TIMESCALES, pixel_count)
        self._labels = list(range(len(self._values)))
        self._values[:] = 0
        self._seed = seed % 2**64
        self._first_pixel = first_pixel
        self._drawn: dict[int, tuple[int, np.ndarray]] = {}

    def lead_in(self) -> list[int]:
        period_sum = sum(
            _period_length(memory, _HISTORY_FRAMES) for memory in range(_NUM_TIMESCALES)
        )
        max_sample_age = (_SAMPLES_PER_TIMESCALE + 1) * period_sum
        return list(range(1, 2 * max_sample_age + 1))

    def apply(self, t: int, pixels: np.ndarray) -> np.ndarray:
        pixels = self._in_whole_segments(pixels)
        periods, elapsed, update_offsets = zip(
            *(self._schedule(m, t) for m in range(_NUM_TIMESCALES))
        )
        ages = range(1, _SAMPLES_PER_TIMESCALE + 1)
        newest_first = [
            _sample_row_index(m, periods[m] - age)
            for m in range(_NUM_TIMESCALES)
            for age in ages
        ]
        mask, stable = self._classify(pixels, newest_first)

        for memory in reversed(range(_NUM_TIMESCALES)):
            row, shorter = _sample_row_index(memory, periods[memory]), memory - 1
            is_due = update_offsets[memory] == elapsed[memory]
            if memory == 0:
                self._renew(row, pixels, stable, is_due)
                continue
            oldest, second_oldest = (
                _sample_row_index(shorter, periods[shorter] + n) for n in (0, 1)
            )
            self._renew(row, self._values[oldest], self._stable[oldest], is_due)
            if elapsed[shorter]:
                is_due &= update_offsets[shorter] < elapsed[shorter]
                self._renew(
                    row,
                    self._values[second_oldest],
                    self._stable[second_oldest],
                    is_due,
                )
        return mask

    def _renew(
        self, row: int, values: np.ndarray, stable: np.ndarray, where: np.ndarray
    ) -> None:
        """Replace the samples selected by ``where`` in place, without per-pixel branching."""
        difference = self._values[row] ^ values
        difference *= where.view(np.uint8)
        self._values[row] ^= difference
        self._stable[row] ^= (self._stable[row] ^ stable) & _pack_bits(where)

    def _schedule(self, memory: int, t: int) -> tuple[int, int, np.ndarray]:
        """Return a memory's current period, frames elapsed in it and per-pixel update offsets."""
        period, start = _period_at(memory, t)
        if memory not in self._drawn or self._drawn[memory][0] != period:
            shift = np.random.default_rng([self._seed, memory, period]).integers(
                _RANDOM_POOL_SIZE
            )
            offsets = np.roll(
                _random_update_offsets(_period_length(memory, start)),
                shift - self._first_pixel,
            )
            self._drawn[memory] = period, np.resize(offsets, self._values.shape[1])
        return period, t - start, self._drawn[memory][1]


def new_model(
    settings: DetectionSettings, camera_id: int, pixel_count: int, first_pixel: int = 0
) -> BackgroundModel:
    """Create an empty model for ``pixel_count`` pixels of a camera's row-major working image."""
    if settings.background == Background.RENEWING:
        return RandomUpdateBackground(pixel_count, camera_id, first_pixel)
    return StridedBackground(pixel_count, settings.strides)


def _matches_samples(samples: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    distance = np.maximum(samples, pixels)
    distance -= np.minimum(samples, pixels)
    return distance < MATCH_THRESHOLD


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, bitorder="little").view(np.uint32)


def _bytes(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits.view(np.uint8), bitorder="little")


def _sample_row_index(memory: int, period: int) -> int:
    return memory * _SAMPLES_PER_TIMESCALE + period % _SAMPLES_PER_TIMESCALE


@cache
def _random_update_offsets(period_length: int) -> np.ndarray:
    """Return a pool of random offsets within a period. Rotating it is cheaper than resampling."""
    return np.random.default_rng(0).integers(
        period_length, size=_RANDOM_POOL_SIZE, dtype=np.uint8
    )


def _period_length(memory: int, start: int) -> int:
    learning_rate = 1 / min(2 * (start + 1), _HISTORY_FRAMES)
    num_frames = log(_DECAY_LEVELS[memory + 1] / _DECAY_LEVELS[memory]) / log(
        1 - learning_rate
    )
    return int(num_frames) // _SAMPLES_PER_TIMESCALE + 1


def _period_at(memory: int, t: int) -> tuple[int, int]:
    """Return the index and first frame of the period that contains frame ``t``."""
    starts = _warmup_period_starts(memory)
    period = bisect_right(starts, t) - 1
    extra_periods, elapsed = divmod(
        t - starts[period], _period_length(memory, starts[period])
    )
    return period + extra_periods, t - elapsed


@cache
def _warmup_period_starts(memory: int) -> list[int]:
    starts = [0]
    while starts[-1] < _HISTORY_FRAMES:
        starts.append(starts[-1] + _period_length(memory, starts[-1]))
    return starts
