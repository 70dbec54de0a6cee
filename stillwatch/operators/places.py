"""Spatial distribution of motion in each camera's view, on a grid of 32-pixel cells.

``frames`` is a DataFrame with one row per frame and its ``boxes``, as returned by
:func:`stillwatch.operators.outlines.compute_frame_boxes`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.functions import geometry
from stillwatch.functions.geometry import CELL_COLUMNS, CELL_ROWS
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.operators.ordering import (
    frame_block,
    running_sum,
    with_running_aggregates,
)

_CELL_TYPE = "struct<cell: int, cell_x: int, cell_y: int, hit_frames: bigint>"
# Sentinel cell added to every frame, so the same aggregation also counts each camera's frames.
_FULL_VIEW_CELL = -1


def compute_heatmap(frames: DataFrame) -> DataFrame:
    """Return the count and fraction of each camera's frames that hit each cell, omitting zeros."""
    cells = _aggregate_cells_by_camera(frames).select(
        "camera_id", "frame_count", F.inline("cells")
    )
    hit_share = F.col("hit_frames") / F.col("frame_count")
    return cells.select(
        "camera_id", "cell_x", "cell_y", "hit_frames", hit_share.alias("hit_share")
    )


def find_hotspots(frames: DataFrame) -> DataFrame:
    """Find connected regions of cells with at least half the camera's peak hit count."""
    hot_cells = F.filter("cells", lambda cell: 2 * cell.hit_frames >= F.col("_peak"))
    hotspot = F.col("_spot")
    return (
        _aggregate_cells_by_camera(frames)
        .withColumn("_peak", F.array_max("cells.hit_frames"))
        .select("camera_id", hot_cells.alias("_hot"))
        .select(
            "camera_id", F.explode(_group_adjacent_cells(F.col("_hot"))).alias("_spot")
        )
        .select(
            "camera_id",
            F.array_min(hotspot.cell).alias("first_cell"),
            F.size(hotspot).alias("cell_count"),
            geometry.total(hotspot.hit_frames).cast("bigint").alias("hit_sum"),
            F.array_max(hotspot.hit_frames).alias("hit_max"),
            F.array_min(hotspot.cell_x).alias("min_cell_x"),
            F.array_min(hotspot.cell_y).alias("min_cell_y"),
            F.array_max(hotspot.cell_x).alias("max_cell_x"),
            F.array_max(hotspot.cell_y).alias("max_cell_y"),
        )
    )


def find_busy_cells(frames: DataFrame, support_divisor: int = 2000) -> DataFrame:
    """Find the cells containing at least ``1/support_divisor`` of all box centers in the fleet.

    A view has only 300 cells, so an exact count costs no more than an approximate sketch.
    """
    cells = frames.select(
        "camera_id", F.inline(F.transform("boxes", geometry.centre_cell))
    )
    counts = cells.groupBy("camera_id", "cell_x", "cell_y").agg(
        F.count("*").alias("box_estimate")
    )
    total = counts.agg(F.sum("box_estimate")).scalar()
    return counts.withColumn("total_boxes", total).filter(
        F.col("box_estimate") * support_divisor >= F.col("total_boxes")
    )


def compute_surprise_scores(frames: DataFrame) -> DataFrame:
    """Score each box by how rarely its cell contained a box in the camera's earlier frames.

    ``surprise`` is the negative log of the cell's share of earlier boxes, with add-one smoothing.
    """
    box_cells = F.transform(
        "boxes",
        lambda box: F.struct(
            box.contour_no.alias("no"), geometry.centre_cell(box).alias("cell")
        ),
    )
    motion_frames = frames.filter(F.size("boxes") > 0).select(
        *FRAME_KEY, box_cells.alias("boxes")
    )
    camera_counts = _with_preceding_count(motion_frames, ["camera_id"], "earlier_boxes")
    by_cell = camera_counts.withColumn(
        "cell", F.explode(F.array_distinct("boxes.cell"))
    ).select(
        *FRAME_KEY,
        "earlier_boxes",
        "cell",
        F.filter("boxes", lambda box: box.cell == F.col("cell")).alias("boxes"),
    )
    cell_counts = _with_preceding_count(
        by_cell, ["camera_id", "cell"], "earlier_in_cell"
    )
    inverse_prob = (F.col("earlier_boxes") + CELL_COLUMNS * CELL_ROWS) / (
        F.col("earlier_in_cell") + 1
    )
    return cell_counts.select(
        *FRAME_KEY,
        F.explode("boxes.no").alias("contour_no"),
        "cell.*",
        "earlier_boxes",
        "earlier_in_cell",
        F.ln(inverse_prob).alias("surprise"),
    )


def _with_preceding_count(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    aggregates = {output_col: running_sum(F.size("boxes"))}
    return with_running_aggregates(df, keys, ["frame_no"], frame_block(), **aggregates)


def _aggregate_cells_by_camera(frames: DataFrame) -> DataFrame:
    """Return one row per camera with its ``frame_count`` and hit ``cells`` (at most 300)."""
    hit_cells = F.array_distinct(
        F.flatten(F.transform("boxes", geometry.covered_cells))
    )
    cell = F.col("cell")
    cell_stats = F.struct(
        cell,
        (cell % CELL_COLUMNS).alias("cell_x"),
        (cell / CELL_COLUMNS).cast("int").alias("cell_y"),
        "hit_frames",
    )
    return (
        frames.select(
            "camera_id",
            F.explode(F.array_append(hit_cells, _FULL_VIEW_CELL)).alias("cell"),
        )
        .groupBy("camera_id", "cell")
        .agg(F.count("*").alias("hit_frames"))
        .groupBy("camera_id")
        .agg(
            F.max("hit_frames").alias("frame_count"),
            F.collect_list(F.when(cell != _FULL_VIEW_CELL, cell_stats)).alias("cells"),
        )
    )


def _group_adjacent_cells(cells: Column) -> Column:
    """Group cells into 8-connected components by merging the groups adjacent to each cell."""

    def add_cell(groups: Column, cell: Column) -> Column:
        def is_adjacent(group: Column) -> Column:
            return F.exists(
                group,
                lambda other: (F.abs(other.cell_x - cell.cell_x) <= 1)
                & (F.abs(other.cell_y - cell.cell_y) <= 1),
            )

        merged = F.array_prepend(F.flatten(F.filter(groups, is_adjacent)), cell)
        return F.array_prepend(
            F.filter(groups, lambda group: ~is_adjacent(group)), merged
        )

    initial_groups = F.array().cast(f"array<array<{_CELL_TYPE}>>")
    return F.aggregate(F.sort_array(cells), initial_groups, add_cell)
