"""Streaming motion detection, with each camera's background model kept in the state store.

The background model is independent per pixel, so state is keyed by camera and horizontal image
stripe. Frames are split in the tasks that read them, background subtraction runs per stripe, and
masks are reassembled and their contours traced per frame. All three stages therefore run in
parallel even for a single camera. Stripes are shuffled as either preprocessed or raw pixel rows,
whichever is smaller, and masks are shuffled as run boundaries.
"""

from collections.abc import Iterator
from enum import StrEnum
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from stillwatch.functions import images
from stillwatch.kernels import arrow, background, outlines, pixels
from stillwatch.operators import envelope
from stillwatch.operators.detection import with_motion_status
from stillwatch.operators.records import flat_records
from stillwatch.runtime import Query, batches_of_at_most, cores, defaults
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings
from stillwatch.sources.lines import text_lines
from stillwatch.sources.stored import AppendTable
from stillwatch.sources.tables import SCHEMAS
from stillwatch.sources.watch import Watch, watch_spool, watch_table
from stillwatch.streaming import sinks
from stillwatch.streaming.state import apply_row_by_row

DEFAULT_STRIPES = 8

# Each task sorts one stripe of a camera's micro-batch on local disk. This caps the spill at the
# size of this many full grayscale frames, which is 2.5 GB at the default resolution.
_FRAMES_PER_STRIPE = 8192
_MAX_STRIPES = 60
# Each stripe duplicates the blur margin and the per-frame overhead, so thin stripes are wasteful.
_CORES_PER_STRIPE = 3
# ``height`` and ``width`` are the frame's dimensions, or 0 if the pixels are already preprocessed.
_STRIPES_TYPE = "array<struct<stripe: int, height: int, width: int, pixels: binary>>"
# A stateful function's worker holds up to a few dozen input batches per key in memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20}
_MAX_BATCH_ROWS = 64
# Each row to or from that worker may carry a background model, which Spark's byte limit ignores.
_BATCH_STATE_BYTES = 64 * 2**20
# The default state store would keep the background model of every camera ever seen on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": True,
}


class SourceKind(StrEnum):
    """The input format of a watched directory."""

    FILES = "files"
    """One envelope per file, ordered by modification time, then path."""

    LINES = "lines"
    """Parquet files with ``line_id`` and a Base64 envelope in ``value``, ordered by ``line_id``."""

    TEXT = "text"
    """Text files with one Base64 envelope per line, ordered by file, then line number."""


def choose_stripe_count(spark: SparkSession) -> int:
    """Choose a stripe count for a new checkpoint so one camera can use a third of the cluster."""
    return min(ceil(cores(spark) / _CORES_PER_STRIPE), _MAX_STRIPES)


def get_max_frames_per_batch(stripes: int) -> int:
    """Return a micro-batch frame limit that is safe even if all frames come from one camera."""
    return stripes * _FRAMES_PER_STRIPE


def watch_frames(
    spark: SparkSession, kind: SourceKind, folder: str, max_files: int
) -> Watch:
    """Watch ``folder`` for frames, skipping invalid ones and adding the ``arrival`` sort key."""
    file_sort_key = F.concat(arrival_key(F.unix_micros("modification_time")), "path")
    match SourceKind(kind):
        case SourceKind.FILES:
            decoded = watch_spool(spark, folder, max_files).transform(envelope.decode)
            arrival = file_sort_key
        case SourceKind.LINES:
            schema = StructType.fromDDL(SCHEMAS["feed_lines"])
            lines = watch_table(spark, folder, schema, "line_id", max_files)
            decoded = lines.transform(envelope.decode_lines)
            arrival = arrival_key(F.col("line_id"))
        case SourceKind.TEXT:
            lines = watch_spool(spark, folder, max_files).transform(text_lines)
            decoded = lines.transform(envelope.decode_lines)
            arrival = F.concat(
                file_sort_key, F.lit("\0"), arrival_key(F.col("line_no"))
            )
    return decoded.transform(
        lambda df: envelope.filter_decoded_frames(df).withColumn("arrival", arrival)
    )


def arriving_by_number(frames: DataFrame) -> DataFrame:
    """Add the ``arrival`` sort key to frames that are known to arrive in ``frame_no`` order."""
    return frames.withColumn("arrival", arrival_key(F.col("frame_no")))


def arrival_key(number: Column) -> Column:
    """Encode the integer ``number`` as a string whose lexicographic order matches numeric order."""
    return F.lpad(F.hex(number.cast("bigint").bitwiseXOR(-(2**63))), 16, "0")


class MotionStream:
    """Detects motion in a frame stream and emits a flat record per frame, with its input columns.

    A frame whose number is not greater than all earlier ones from its camera gets the status
    ``late``, has no detections and does not update the background model.

    Attributes:
        results: The table that records are appended to, or ``None`` if there is no output table.
    """

    def __init__(
        self,
        frames: DataFrame | Watch,
        results: str | None = None,
        *,
        console: bool = True,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        stripes: int = DEFAULT_STRIPES,
    ):
        """Configure the stream without starting it.

        Args:
            frames: Valid frames with ``arrival``, a string that is unique per camera and sorts in
                arrival order; see :func:`arrival_key`.
            results: The output directory. Each record is appended exactly once.
            console: Whether to print each micro-batch's first rows and its overall counts.
            settings: Motion detection settings. The working resolution and background model
                cannot change for an existing checkpoint.
            stripes: The number of stripes, and so the parallelism, per camera. Cannot change for
                an existing checkpoint.
        """
        if results is None and not console:
            raise ValueError("name a results folder or turn the console on")
        self._frames, self._console = frames, console
        self._settings, self._stripes = settings, stripes
        self.results = None
        if results is not None:
            frames_df = frames.no_rows() if isinstance(frames, Watch) else frames
            schema = _build_result_records(
                _pieces(frames_df, settings, stripes), settings
            ).schema
            self.results = AppendTable(frames_df.sparkSession, results, schema)

    @classmethod
    def watching(
        cls,
        spark: SparkSession,
        kind: SourceKind,
        folder: str,
        results: str | None = None,
        *,
        console: bool = True,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        stripes: int = DEFAULT_STRIPES,
        max_files: int | None = None,
    ) -> Self:
        """Create a stream that detects motion in the frames arriving in ``folder``.

        ``max_files`` limits the files, or lines of a Parquet feed, per micro-batch and does not
        affect results. It defaults to :func:`get_max_frames_per_batch`, counting each text file as
        1,024 frames.
        """
        if max_files is None:
            max_files = get_max_frames_per_batch(stripes) // (
                1024 if kind == SourceKind.TEXT else 1
            )
        frames = watch_frames(spark, kind, folder, max_files)
        return cls(frames, results, console=console, settings=settings, stripes=stripes)

    def start(self, checkpoint: str) -> Query:
        """Start the query, resuming from any progress and background models in ``checkpoint``."""
        if isinstance(self._frames, Watch):
            return self._frames.start(checkpoint, self._start_on)
        return self._start_on(self._frames, checkpoint)

    def _start_on(self, frames: DataFrame, checkpoint: str) -> StreamingQuery:
        frame_parts_df = _pieces(frames, self._settings, self._stripes)
        spark = frames.sparkSession
        batch_size = _choose_arrow_batch_size(self._settings, self._stripes)
        with (
            defaults(spark, _SMALL_BATCH_SETTINGS | _ROCKSDB_STATE_SETTINGS),
            batches_of_at_most(spark, batch_size),
        ):
            return sinks.start_batches(frame_parts_df, self._deliver, checkpoint)

    def _deliver(self, frame_parts_df: DataFrame, batch_id: int) -> None:
        records_df = _build_result_records(frame_parts_df, self._settings)
        if self.results is not None:
            self.results.append(records_df, batch_id)
            records_df = self.results.read(batch_id)
        if self._console:
            sinks.print_batch(
                records_df, batch_id, moving=F.count_if("is_movement_present")
            )


def _choose_arrow_batch_size(settings: DetectionSettings, stripes: int) -> int:
    """Return the row limit per Arrow batch, allowing for each stripe being from its own camera."""
    model = background.new_model(
        settings, 0, ceil(settings.height / stripes) * settings.width
    )
    return min(max(_BATCH_STATE_BYTES // model.most_saved_bytes(), 1), _MAX_BATCH_ROWS)


def _pieces(frames: DataFrame, settings: DetectionSettings, stripes: int) -> DataFrame:
    """Union per-stripe foreground masks with the original frames, which skip the stateful step."""
    stripe_rows = ceil(settings.height / stripes)
    kernel = partial(_cut, settings=settings, stripe_rows=stripe_rows)
    stripes_col = images.apply_image_kernel(
        "stripes", images.image_struct(), kernel, _STRIPES_TYPE, pa.array
    )
    masks_df = apply_row_by_row(
        frames.select("camera_id", "arrival", "frame_no", F.inline(stripes_col)),
        ["camera_id", "stripe"],
        partial(_subtract_background, settings=settings, stripe_rows=stripe_rows),
        output_schema="arrival string, position bigint, changed binary",
        state_schema="layout string, last_frame_no long, position long, size int, samples binary",
    )
    passthrough_struct = F.struct(*frames.drop("camera_id", "arrival").columns)
    originals_df = frames.select(
        "camera_id", "arrival", passthrough_struct.alias("original")
    )
    return masks_df.unionByName(originals_df, allowMissingColumns=True)


def _build_result_records(
    frame_parts_df: DataFrame, settings: DetectionSettings
) -> DataFrame:
    reassembled_df = frame_parts_df.groupBy("camera_id", "arrival").agg(
        F.any_value("original", True).alias("original"),
        F.max("position").alias("position"),
        F.expr("listagg(changed) WITHIN GROUP (ORDER BY stripe)").alias("changed"),
    )
    runs = F.struct("changed", F.array(F.length("changed")))
    kernel = partial(_trace_contours_from_runs, settings=settings)
    contours = images.apply_image_kernel(
        "trace", runs, kernel, images.CONTOURS_TYPE, arrow.from_contours
    )
    detections_df = reassembled_df.select(
        "camera_id",
        "original.*",
        "position",
        F.when(F.col("position").isNotNull(), contours).alias("contours"),
    )
    return flat_records(with_motion_status(detections_df))


def _cut(
    frame: np.ndarray, settings: DetectionSettings, stripe_rows: int
) -> list[dict]:
    """Split a frame into stripes of raw source rows, or preprocessed rows if those are smaller."""
    (height, width, _), start_rows = frame.shape, range(0, settings.height, stripe_rows)
    row_ranges = (
        range(settings.height)[start : start + stripe_rows] for start in start_rows
    )
    parts = [
        frame[
            pixels.source_rows(height, row_range, settings.height, settings.blur_size)
        ]
        for row_range in row_ranges
    ]
    if sum(part.size for part in parts) >= settings.pixel_count:
        gray, height, width = images.make_prepare_kernel(settings)(frame), 0, 0
        parts = [gray[start : start + stripe_rows] for start in start_rows]
    return [
        {"stripe": stripe, "height": height, "width": width, "pixels": part.tobytes()}
        for stripe, part in enumerate(parts)
    ]


def _preprocess_stripe(
    height: int,
    width: int,
    pixel_bytes: bytes,
    row_range: range,
    settings: DetectionSettings,
) -> np.ndarray:
    stripe_pixels = np.frombuffer(pixel_bytes, np.uint8)
    if not height:
        return stripe_pixels
    size_args = settings.width, settings.height, settings.blur_size
    return pixels.prepare_rows(
        stripe_pixels.reshape(-1, width, 3), height, row_range, *size_args
    ).ravel()


def _subtract_background(
    key: tuple,
    frames: Iterator[tuple],
    state: GroupState,
    settings: DetectionSettings,
    stripe_rows: int,
) -> Iterator[tuple]:
    """Yield each frame's position (null if late) and run-encoded foreground mask for one stripe."""
    camera_id, stripe = map(int, key)
    row_range = range(settings.height)[stripe * stripe_rows :][:stripe_rows]
    pixels_per_stripe = stripe_rows * settings.width
    layout = f"{settings.background} {settings.width}x{settings.height} in stripes of {pixels_per_stripe}"
    saved_state = state.getOption or (layout, -1, 0, 0, b"")
    saved_layout, last_frame_no, position, uncompressed_size, samples = saved_state
    if saved_layout != layout:
        raise ValueError(
            f"the checkpoint's backgrounds are {saved_layout}, not {layout}"
        )
    model = background.new_model(
        settings, camera_id, len(row_range) * settings.width, stripe * pixels_per_stripe
    )
    if uncompressed_size:
        model.restore(pa.decompress(samples, uncompressed_size, "zstd"))

    for arrival, frame_no, *stripe_fields in frames:
        if frame_no <= last_frame_no:
            yield arrival, None, b""
            continue
        mask = model.apply(
            position, _preprocess_stripe(*stripe_fields, row_range, settings)
        ).reshape(len(row_range), -1)
        encoded_mask = b""
        if not settings.is_blanked(position):
            encoded_mask = (
                outlines.row_edges(mask, row_range.start).astype("<u4").tobytes()
            )
        yield arrival, position, encoded_mask
        last_frame_no, position = frame_no, position + 1

    samples = model.save()
    compressed_samples = pa.compress(samples, "zstd").to_pybytes()
    state.update((layout, last_frame_no, position, len(samples), compressed_samples))


def _trace_contours_from_runs(
    runs: np.ndarray, settings: DetectionSettings
) -> list[np.ndarray]:
    edges = runs.view("<u4").astype(np.int64)
    return outlines.trace_edges(edges, settings.width, settings.min_area)
