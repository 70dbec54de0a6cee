"""Object tracking: merge bounding boxes within a frame and link them across frames.

``frames`` is a DataFrame with one row per frame and its ``boxes``, as returned by
:func:`stillwatch.operators.outlines.compute_frame_boxes`. Boxes are compared using array
functions, so box pairs are never exploded into rows.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwatch.functions import geometry
from stillwatch.operators.deliveries import FRAME_KEY, with_previous_frame_value
from stillwatch.operators.ordering import FRAMES_PER_BLOCK, frame_block
from stillwatch.runtime import ship_package

_MERGED_BOXES_TYPE = (
    "array<struct<first_contour_no: int, box: struct<x: int, y: int, w: int, h: int>,"
    " members: int>>"
)


def merge_boxes(frames: DataFrame) -> DataFrame:
    """Merge each frame's overlapping boxes into their bounding box until none overlap."""
    merged = F.aggregate("boxes", F.array().cast(_MERGED_BOXES_TYPE), _merge_box_into)
    return frames.select(*FRAME_KEY, F.inline(merged)).select(
        *FRAME_KEY, "first_contour_no", "box.*", "members"
    )


def link_boxes(frames: DataFrame) -> DataFrame:
    """Link boxes in consecutive frames that are each other's best match by overlap.

    ``dx`` and ``dy`` are the displacement of the box center. Ties go to the lower ``contour_no``.
    """
    box, previous = F.col("box"), F.col("previous")
    return (
        _with_previous_box(frames)
        .filter(previous.isNotNull())
        .select(
            *FRAME_KEY,
            box.contour_no.alias("contour_no"),
            previous.contour_no.alias("previous_contour_no"),
            geometry.overlap(box, previous).alias("overlap"),
            *_center_displacement(previous, box),
        )
    )


def track_objects(frames: DataFrame) -> DataFrame:
    """Return one row per track, with its endpoints, net displacement and path length.

    A track is a maximal chain of linked boxes. Segments are first merged within blocks of frames.
    Only those that reach a block boundary are then merged per camera, so a track of any length
    takes two passes.
    """
    ship_package(frames.sparkSession)
    box, previous = F.col("box"), F.col("previous")
    boxes = _with_previous_box(frames).select(
        "camera_id",
        frame_block().alias("block"),
        F.col("frame_no").alias("first_frame_no"),
        F.col("frame_no").alias("last_frame_no"),
        box.alias("first_box"),
        box.alias("last_box"),
        previous.contour_no.alias("continues"),
        F.zeroifnull(F.hypot(*_center_displacement(previous, box))).alias(
            "path_length"
        ),
    )
    first = F.col("first_frame_no")
    last = F.col("last_frame_no")
    is_interior = (first % FRAMES_PER_BLOCK > 0) & (
        last % FRAMES_PER_BLOCK < FRAMES_PER_BLOCK - 1
    )
    segments = _merge_track_segments(boxes).withColumn(
        "block", F.when(is_interior, F.col("block"))
    )
    return _merge_track_segments(segments).select(
        "camera_id",
        first,
        F.col("first_box.contour_no").alias("first_contour_no"),
        last,
        F.col("last_box.contour_no").alias("last_contour_no"),
        (last - first + 1).alias("box_count"),
        *_center_displacement(F.col("first_box"), F.col("last_box")),
        "path_length",
    )


def _merge_box_into(merged: Column, box: Column) -> Column:
    """Insert a box into an array of disjoint boxes, merging any that overlap as it expands."""

    def replace_overlapping(expanded: Column) -> Column:
        overlapping = F.filter(
            merged, lambda entry: geometry.boxes_intersect(entry.box, expanded)
        )
        disjoint = F.filter(
            merged, lambda entry: ~geometry.boxes_intersect(entry.box, expanded)
        )
        first_contour_no = F.least(
            F.array_min(overlapping.first_contour_no), box.contour_no
        )
        members = F.aggregate(overlapping.members, F.lit(1), lambda acc, x: acc + x)
        return F.array_append(
            disjoint,
            F.struct(
                first_contour_no.alias("first_contour_no"),
                expanded.alias("box"),
                members.alias("members"),
            ),
        )

    return _expand_box(box.dropFields("contour_no"), merged["box"], replace_overlapping)


def _expand_box(
    box: Column, others: Column, finish: Callable[[Column], Column]
) -> Column:
    """Expand a box over the boxes it intersects until it converges, then apply ``finish``.

    Every pass except the last merges at least one box, so one pass per box is always enough.
    """

    def union_if_intersecting(acc: Column, other: Column) -> Column:
        intersects = geometry.boxes_intersect(acc, other)
        return F.when(intersects, geometry.union_box(acc, other)).otherwise(acc)

    def expand_once(state: Column, _: Column) -> Column:
        previous, current = state[0], state[1]
        expanded = F.aggregate(others, current, union_if_intersecting)
        return F.when(previous == current, state).otherwise(F.array(current, expanded))

    return F.aggregate(
        others, F.array(F.lit(None), box), expand_once, lambda state: finish(state[1])
    )


def _with_previous_box(frames: DataFrame) -> DataFrame:
    """Return one row per ``box``, with its linked ``previous`` box, or null if unmatched."""
    frame_pairs = with_previous_frame_value(frames.filter(F.size("boxes") > 0), "boxes")
    best_matches = F.transform(
        "boxes", lambda box: _best_match(box, F.col("previous_boxes"))
    )

    def link_if_mutual(box: Column, candidate: Column) -> Column:
        is_mutual = candidate.isNotNull() & (
            _best_match(candidate, F.col("boxes")) == box
        )
        return F.struct(
            box.alias("box"), F.when(is_mutual, candidate).alias("previous")
        )

    return frame_pairs.select(
        *FRAME_KEY, F.inline(F.zip_with("boxes", best_matches, link_if_mutual))
    )


def _best_match(box: Column, candidates: Column) -> Column:
    ranked = F.transform(
        F.filter(candidates, lambda other: geometry.boxes_intersect(box, other)),
        lambda other: F.struct(
            (-geometry.overlap(box, other)).alias("rank"), other.alias("box")
        ),
    )
    return F.array_min(ranked)["box"]


def _center_displacement(start: Column, end: Column) -> tuple[Column, Column]:
    (x0, y0), (x1, y1) = geometry.box_center(start), geometry.box_center(end)
    return (x1 - x0).alias("dx"), (y1 - y0).alias("dy")


def _merge_track_segments(segments: DataFrame) -> DataFrame:
    """Merge linked track segments within each camera and block."""
    partition_keys = ["camera_id", "block"]
    labeled = (
        segments.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "first_frame_no", "first_box.contour_no")
        .mapInArrow(
            _propagate_track_labels,
            StructType(segments.schema.fields.copy()).add("track", "long"),
        )
    )
    tracks = labeled.groupBy(*partition_keys, "track").agg(
        F.min("first_frame_no").alias("first_frame_no"),
        F.max("last_frame_no").alias("last_frame_no"),
        F.min_by("first_box", "first_frame_no").alias("first_box"),
        F.max_by("last_box", "last_frame_no").alias("last_box"),
        F.min_by("continues", "first_frame_no").alias("continues"),
        F.sum("path_length").alias("path_length"),
    )
    return tracks.drop("track")


def _propagate_track_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each segment its predecessor's track label, keeping state only for active tracks."""
    current_key = None
    for batch in batches:
        keys = batch.select(
            ["camera_id", "block", "first_frame_no", "last_frame_no", "continues"]
        )
        last_contours = batch["last_box"].field("contour_no").to_pylist()
        labels = []
        segments = zip(*keys.to_pydict().values(), last_contours)
        for *key, first, last, previous_contour, last_contour in segments:
            if key != current_key:
                current_key, frame_no, active_tracks, next_label = key, None, {}, 0
            if first != frame_no:
                frame_no = first
                active_tracks = {
                    end: label
                    for end, label in active_tracks.items()
                    if end[0] >= first - 1
                }
            label = active_tracks.pop((first - 1, previous_contour), next_label)
            active_tracks[last, last_contour] = label
            next_label += 1
            labels.append(label)
        yield batch.append_column("track", pa.array(labels, pa.int64()))
