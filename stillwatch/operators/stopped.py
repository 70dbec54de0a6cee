"""Detect persistent changes, such as parked vehicles, that motion detection treats as background.

Recordings are split into chunks, and object segments are extracted from each chunk independently.
Segments that reach a chunk boundary are then merged using connected components, so no task needs
to hold a whole recording or even a whole object.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwatch.functions import images
from stillwatch.kernels import volumes
from stillwatch.operators.components import connected_components
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
)
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    frame_block,
    with_row_number,
    running_sum,
    with_running_aggregates,
)
from stillwatch.operators.pixel_maps import VIEW_KEY, compute_median_backgrounds
from stillwatch.runtime import materialize
from stillwatch.settings import MIN_AREA, VIEW_HEIGHT, VIEW_WIDTH

PIXELS_PER_CHUNK = 2**24

_CHUNK_KEY = [*VIEW_KEY, "chunk"]
_SEGMENT_FIELDS = (
    "camera_id bigint, height int, width int, chunk bigint, entering array<bigint>,"
    " leaving array<bigint>, slices array<struct<frame_no: bigint, first_pixel: bigint,"
    " pixels: bigint, left: int, top: int, right: int, bottom: int>>"
)


@dataclass(frozen=True)
class StoppedObjectCriteria:
    """Thresholds for detecting a stopped object.

    Attributes:
        min_frames: Number of consecutive frames in which a pixel must differ from the background.
        min_contrast: Minimum difference from the background, in gray levels.
        min_area: Pixel area an object must reach in some frame, normalized to a 640x480 view.
    """

    min_frames: int = 20
    min_contrast: int = 20
    min_area: float = MIN_AREA

    def is_large(
        self, pixels: Column | int, view_pixels: Column | int
    ) -> Column | bool:
        """Return whether ``pixels`` meets ``min_area`` after normalizing for the view size."""
        return pixels * (VIEW_WIDTH * VIEW_HEIGHT) >= view_pixels * float(self.min_area)


def detect_stopped_objects(
    deliveries: DataFrame,
    criteria: StoppedObjectCriteria = StoppedObjectCriteria(),
    chunk_pixels: int = PIXELS_PER_CHUNK,
) -> DataFrame:
    """Return one row per connected region that persistently differs from the median background.

    Each view (camera and frame size) is processed in frame number order, ignoring gaps. Each object
    has an ``object_no`` in order of first appearance, ``first_frame_no``, ``last_frame_no``,
    ``frame_count``, ``peak_pixels`` and the bounding box ``x, y, w, h`` of all its pixels.
    """
    schema = StructType.fromDDL(_SEGMENT_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def extract_segments(chunk: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _pieces(chunk.sort_by("frame_no"), criteria), arrow_schema
        )

    chunks = _build_chunks(deliveries, criteria.min_frames, chunk_pixels).groupBy(
        *_CHUNK_KEY
    )
    segments = chunks.applyInArrow(extract_segments, schema)
    segments = materialize(segments.withColumn("node", F.monotonically_increasing_id()))
    object_frames = (
        segments.join(
            connected_components(_link_across_chunks(segments)), "node", "left"
        )
        .select(
            *VIEW_KEY, F.coalesce("root", "node").alias("object"), F.inline("slices")
        )
        .groupBy(*VIEW_KEY, "object", "frame_no")
        .agg(
            F.sum("pixels").alias("pixels"),
            F.min("first_pixel").alias("first_pixel"),
            *_bounding_box_aggregates(),
        )
    )
    objects = object_frames.groupBy(*VIEW_KEY, "object").agg(
        F.min("frame_no").alias("first_frame_no"),
        F.min_by("first_pixel", "frame_no").alias("first_pixel"),
        F.max("frame_no").alias("last_frame_no"),
        F.count("*").alias("frame_count"),
        F.max("pixels").alias("peak_pixels"),
        *_bounding_box_aggregates(),
    )
    large_objects = objects.where(
        criteria.is_large(F.col("peak_pixels"), F.col("height") * F.col("width"))
    )
    return with_row_number(
        large_objects, VIEW_KEY, ["first_frame_no", "first_pixel"], "object_no"
    ).selectExpr(
        *VIEW_KEY,
        *["object_no", "first_frame_no", "last_frame_no", "frame_count", "peak_pixels"],
        *["left AS x", "top AS y", "right - left AS w", "bottom - top AS h"],
    )


def _build_chunks(deliveries: DataFrame, overlap: int, chunk_pixels: int) -> DataFrame:
    """Return each chunk's background and grayscale frames, plus ``overlap`` frames on each side."""
    gray = images.grayscale(images.image_struct())["pixels"].alias("pixels")
    frames = filter_valid_frames(deliveries).select(
        *FRAME_KEY, "delivery_id", *images.image_dimensions("frame_shape"), gray
    )
    frames = materialize(deduplicate_deliveries(frames))
    keys = frames.select(*VIEW_KEY, "frame_no")
    rank = running_sum(F.lit(1))
    keys = with_running_aggregates(
        keys, VIEW_KEY, ["frame_no"], frame_block(), position=rank
    )
    chunk_size = F.greatest(
        F.floor(chunk_pixels / F.col("height") / F.col("width")), F.lit(3 * overlap)
    )
    first, owner, last = (
        F.floor((F.col("position") + offset) / chunk_size)
        for offset in (-overlap, 0, overlap)
    )
    assignments = keys.withColumn("chunk", F.explode(F.sequence(first, last)))
    assignments = LookupTable.of(
        assignments.withColumn("is_own", F.col("chunk") == owner).drop("position")
    )

    chunk_keys = assignments.rows.where("is_own").select(*_CHUNK_KEY).distinct()
    backgrounds = compute_median_backgrounds(deliveries).selectExpr(
        *VIEW_KEY, "background AS pixels"
    )
    return assignments.join_to(
        frames.drop("delivery_id"), [*VIEW_KEY, "frame_no"]
    ).unionByName(
        chunk_keys.join(materialize(backgrounds).hint("merge"), VIEW_KEY),
        allowMissingColumns=True,
    )


def _pieces(chunk: pa.Table, criteria: StoppedObjectCriteria) -> list[dict]:
    """Extract the object segments in the frames that a chunk owns.

    One lookahead frame is included to determine how segments continue into the next chunk.
    """
    owned = np.flatnonzero(chunk["is_own"].fill_null(False))
    if not len(owned):
        return []
    (key,) = chunk.select(_CHUNK_KEY).slice(0, 1).to_pylist()
    shape = key["height"], key["width"]
    *gray_frames, background = (
        np.frombuffer(row.as_buffer(), np.uint8) for row in chunk["pixels"]
    )
    change_masks = [
        np.abs(gray.astype(np.int16) - background) >= criteria.min_contrast
        for gray in gray_frames
    ]
    occupied = volumes.persistent_change_mask(
        np.reshape(change_masks, (-1, *shape)), criteria.min_frames
    )
    frame_nos = chunk["frame_no"].take(owned).to_numpy()
    segments = []
    for time, y, x, run_lengths in volumes.pieces(occupied[owned[0] : owned[-1] + 2]):
        run_starts = y * key["width"] + x
        frame_offsets = np.flatnonzero(np.diff(time, prepend=-1))
        boundary_runs = {
            "entering": run_starts[time == 0],
            "leaving": run_starts[time == len(owned)],
        }
        areas = np.add.reduceat(run_lengths, frame_offsets)
        is_candidate = any(map(len, boundary_runs.values())) or criteria.is_large(
            areas.max(), background.size
        )
        if is_candidate and time[0] < len(owned):
            left, top = np.minimum.reduceat([x, y], frame_offsets, axis=1)
            right, bottom = np.maximum.reduceat(
                [x + run_lengths, y + 1], frame_offsets, axis=1
            )
            slices = zip(
                frame_nos[time[0] :],
                run_starts[frame_offsets],
                areas,
                left,
                top,
                right,
                bottom,
            )
            segments.append(key | boundary_runs | {"slices": list(slices)})
    return segments


def _link_across_chunks(segments: DataFrame) -> DataFrame:
    """Return edges between segments that share a pixel run in the later chunk's first frame."""

    def explode_boundary_runs(side: str, chunk_offset: int) -> DataFrame:
        join_columns = (F.col("chunk") + chunk_offset).alias("chunk"), F.explode(
            side
        ).alias("pixel")
        return segments.select(
            *VIEW_KEY, *join_columns, F.col("node").alias(f"{side}_node")
        )

    edges = explode_boundary_runs("leaving", 1).join(
        explode_boundary_runs("entering", 0), [*_CHUNK_KEY, "pixel"]
    )
    return edges.select("leaving_node", "entering_node")


def _bounding_box_aggregates() -> list[Column]:
    agg_by_side = {"left": F.min, "top": F.min, "right": F.max, "bottom": F.max}
    return [agg_func(side).alias(side) for side, agg_func in agg_by_side.items()]
