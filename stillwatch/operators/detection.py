"""Motion detection over stored recordings.

Each frame is resized, converted to grayscale and blurred. The camera's background is then
subtracted and contours are extracted from the changed regions. The background model is sequential,
but depends on a bounded history. All recordings are therefore concatenated and split into
equal-length chunks, one per task. When a chunk starts inside a recording, it also receives a
lead-in: the few earlier frames that its masks depend on. The result is identical to a single
sequential pass, however skewed the recording lengths are.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwatch.functions import geometry, images
from stillwatch.kernels import arrow, background, outlines
from stillwatch.operators.columns import int_array_literal
from stillwatch.operators.deliveries import filter_valid_frames
from stillwatch.operators.recordings import Recordings, index_by_frame_no
from stillwatch.runtime import cores, ship_package
from stillwatch.settings import (
    DEFAULT_SETTINGS,
    WARMUP_FRAMES,
    Background,
    DetectionSettings,
)

PICTURE_COLUMNS = ["frame", "frame_shape", "frame_dtype"]

# Larger chunks would barely reduce lead-in overhead and would make task retries more expensive.
_MAX_CHUNK_LEAD_INS = 16
_MIN_CHUNK_LEAD_INS = 3
# This many lead-in frames across all cores take only seconds, which is cheaper than idle cores.
_NEGLIGIBLE_FRAMES = 8192
_MASK_FIELDS = "mask binary, foreground_pixels bigint, shadow_pixels bigint"


def detect_motion(
    deliveries: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
    with_mask: bool = False,
) -> DataFrame:
    """Run motion detection on every frame in a deliveries table, ordered by frame number.

    Invalid rows are skipped and duplicate frames are processed once. The result has
    ``frame_no`` and the columns of :func:`detect_motion_in_recordings`.
    """
    recordings = index_by_frame_no(filter_valid_frames(deliveries))
    return detect_motion_in_recordings(
        recordings, settings, ["frame_no", *carry], with_mask
    )


def detect_motion_in_recordings(
    recordings: Recordings,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    carry: Sequence[str] = (),
    with_mask: bool = False,
    start: Column | None = None,
) -> DataFrame:
    """Run motion detection on every frame of already ordered recordings.

    Args:
        recordings: The frames and their positions.
        settings: Motion detection parameters.
        carry: Input columns to pass through. Pixel data is returned only if listed here.
        with_mask: Whether to add ``mask``, ``mask_shape``, ``foreground_pixels`` and
            ``shadow_pixels``. Mask bytes are 0 for background, 127 for shadow and 255 otherwise.
        start: The first position to output for each camera. Earlier frames only serve as history.

    Returns:
        One row per frame with ``camera_id``, ``position``, the pass-through columns, the
        area-filtered ``contours`` and the columns added by :func:`with_motion_status`.
    """
    spark = recordings.frames.sparkSession
    ship_package(spark)
    start = F.lit(0) if start is None else start
    model = background.new_model(settings, camera_id=0, pixel_count=1)
    chunk_frames = _choose_chunk_size(recordings, cores(spark), model)
    chunk_count = max(ceil(recordings.frame_count / chunk_frames), 1)

    passthrough_columns = ["camera_id", "position", *carry]
    input_columns = dict.fromkeys(
        [
            *passthrough_columns,
            "_chunk",
            "_is_wanted",
            "precedence",
            "frame",
            "frame_shape",
        ]
    )
    detection_ddl = f"contours {images.CONTOURS_TYPE}" + (
        f", {_MASK_FIELDS}" if with_mask else ""
    )
    schema = StructType(
        [
            *recordings.frames.select(*passthrough_columns).schema,
            *StructType.fromDDL(detection_ddl),
        ]
    )
    detections = (
        _route_to_chunks(
            _preprocess_before_shuffle(recordings, settings, carry),
            start,
            chunk_frames,
            model,
        )
        .select(*input_columns)
        .repartitionById(chunk_count, "_chunk")
        .sortWithinPartitions("_chunk", "camera_id", "position", "precedence")
        .mapInArrow(
            partial(
                _judge, settings=settings, kept=passthrough_columns, with_mask=with_mask
            ),
            schema,
        )
    )
    if with_mask:
        detections = detections.withColumn(
            "mask_shape", F.lit([settings.height, settings.width])
        )
    return with_motion_status(detections)


def with_motion_status(detections: DataFrame) -> DataFrame:
    """Add ``status``, ``contours_len``, ``is_movement_present`` and ``boxes``.

    ``status`` is ``warmup`` for a camera's first four frames, ``late`` for a frame without a
    position and ``ok`` otherwise. The other three columns are null for late frames.
    """
    position = F.col("position")
    return detections.withColumns(
        {
            "status": F.when(position.isNull(), "late")
            .when(position < WARMUP_FRAMES, "warmup")
            .otherwise("ok"),
            "contours_len": F.array_size("contours"),
            "is_movement_present": F.array_size("contours") > 0,
            "boxes": geometry.bounding_boxes("contours"),
        }
    )


def _choose_chunk_size(
    recordings: Recordings, core_count: int, model: background.BackgroundModel
) -> int:
    """Return a chunk size that gives every core the same, minimal number of chunks.

    If recordings are long enough to need full lead-ins, prefer idle cores to chunks that are
    mostly lead-in, unless the total lead-in across all cores is negligible.
    """
    lead_in_frames = len(model.lead_in())
    frames_per_core = max(recordings.frame_count, 1) / core_count
    chunk_size = frames_per_core / ceil(
        frames_per_core / (_MAX_CHUNK_LEAD_INS * lead_in_frames)
    )
    if (
        recordings.longest > max(model.lead_in())
        and core_count * lead_in_frames > _NEGLIGIBLE_FRAMES
    ):
        chunk_size = max(chunk_size, _MIN_CHUNK_LEAD_INS * lead_in_frames)
    return ceil(chunk_size / model.alignment) * model.alignment


def _preprocess_before_shuffle(
    recordings: Recordings, settings: DetectionSettings, carry: Sequence[str]
) -> DataFrame:
    """Preprocess frames before the shuffle if that reduces their size and uses all cores."""
    frames = recordings.frames
    reduces_size = (
        recordings.pixel_bytes > recordings.frame_count * settings.pixel_count
    )
    needs_original = "frame" in carry or "frame_shape" in carry
    if (
        needs_original
        or not reduces_size
        or recordings.split_count < cores(frames.sparkSession)
    ):
        return frames
    gray = images.prepare(images.image_struct(), settings)
    return frames.withColumns({"frame": gray.pixels, "frame_shape": gray.shape})


def _route_to_chunks(
    frames: DataFrame,
    start: Column,
    chunk_frames: int,
    model: background.BackgroundModel,
) -> DataFrame:
    """Emit each frame once for its own ``_chunk`` and once per later chunk that depends on it.

    A lead-in is sparse only before an aligned position, so recording offsets and start positions
    are rounded down to the model's alignment. ``distance`` is the number of positions by which a
    frame precedes the first position that a chunk processes.
    """
    lead_in = model.lead_in()
    position = F.col("position")
    chunk = F.col("_chunk")
    base_offset, aligned_start = (
        pos - pos % model.alignment for pos in (F.col("recording_start"), start)
    )

    def get_chunk_id(pos: Column) -> Column:
        return F.floor((base_offset + pos) / chunk_frames).cast("int")

    first_dependent = F.greatest(position, aligned_start)
    last_dependent = F.least(position + max(lead_in), F.col("recording_length") - 1)
    distance = (
        F.greatest(chunk.cast("bigint") * chunk_frames - base_offset, aligned_start)
        - position
    )
    return (
        frames.filter(first_dependent <= last_dependent)
        .withColumn(
            "_chunk",
            F.explode(
                F.sequence(get_chunk_id(first_dependent), get_chunk_id(last_dependent))
            ),
        )
        .filter(
            (distance <= 0) | F.array_contains(int_array_literal(lead_in), distance)
        )
        .withColumn("_is_wanted", (distance <= 0) & (position >= start))
    )


def _judge(
    batches: Iterator[pa.RecordBatch],
    settings: DetectionSettings,
    kept: list[str],
    with_mask: bool,
) -> Iterator[pa.RecordBatch]:
    """Detect motion in a sorted partition, keeping only one model and a few frames in memory."""
    subtractor = _ChunkedBackgroundSubtractor(settings, with_shadows=with_mask)
    for batch in batches:
        for offset in range(0, len(batch), images.ROWS_PER_BATCH):
            rows = batch.slice(offset, images.ROWS_PER_BATCH)
            masks = dict(subtractor.masks(rows))
            if masks:
                output_rows = rows.select(kept).take(list(masks))
                yield _append_detection_columns(
                    output_rows, list(masks.values()), settings.min_area, with_mask
                )


class _ChunkedBackgroundSubtractor:
    """Applies background subtraction to sorted rows, with a new model per camera and chunk."""

    def __init__(self, settings: DetectionSettings, with_shadows: bool):
        self._settings = settings
        self._with_shadows = with_shadows
        self._prepare = images.make_prepare_kernel(settings)
        self._chunk = self._position = self._model = None

    def masks(self, rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and mask of each distinct frame flagged ``_is_wanted``."""
        settings = self._settings
        shape = settings.height, settings.width
        key_columns = (
            rows.select(["camera_id", "_chunk", "position", "_is_wanted"])
            .to_pydict()
            .values()
        )
        frames = arrow.to_images(rows["frame"], rows["frame_shape"])
        for index, (camera_id, chunk, position, is_output, frame) in enumerate(
            zip(*key_columns, frames)
        ):
            if self._chunk != (camera_id, chunk):
                self._chunk = camera_id, chunk
                self._model = self._new_model(camera_id)
            elif self._position == position:
                continue
            self._position = position
            needs_mask = is_output and not settings.is_blanked(position)
            mask = self._apply(position, frame, needs_mask)
            if is_output:
                yield index, (
                    mask.reshape(shape) if needs_mask else np.zeros(shape, np.uint8)
                )

    def _new_model(self, camera_id: int) -> background.BackgroundModel:
        if self._settings.background == Background.STRIDED:
            return background.LazyBackground(self._settings, self._with_shadows)
        return background.new_model(
            self._settings, camera_id, self._settings.pixel_count
        )

    def _apply(
        self, position: int, frame: np.ndarray, needs_mask: bool
    ) -> np.ndarray | None:
        if isinstance(self._model, background.LazyBackground):
            return self._model.apply_frame(position, frame, needs_mask)
        gray = frame if frame.ndim == 2 else self._prepare(frame)
        return self._model.apply(position, gray.ravel())


def _append_detection_columns(
    rows: pa.RecordBatch, masks: list[np.ndarray], min_area: float, with_mask: bool
) -> pa.RecordBatch:
    columns = {
        "contours": arrow.from_contours(
            [outlines.trace(mask, min_area) for mask in masks]
        )
    }
    if with_mask:
        columns["mask"] = arrow.to_binary_array(masks)
        for name, value in ("foreground", background.FOREGROUND), (
            "shadow",
            background.SHADOW,
        ):
            columns[f"{name}_pixels"] = pa.array(
                [np.count_nonzero(m == value) for m in masks]
            )
    return pa.RecordBatch.from_pydict(
        {**dict(zip(rows.column_names, rows.columns)), **columns}
    )
