"""Geometry functions for contours and bounding boxes.

A contour is an ``array<struct<x, y>>`` whose last point connects to its first. A box is a struct
with ``x, y, w, h`` that covers pixel columns ``x`` to ``x + w - 1`` and rows ``y`` to ``y + h - 1``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stillwatch.settings import VIEW_HEIGHT, VIEW_WIDTH

CELL_SIZE = 32
CELL_COLUMNS = VIEW_WIDTH // CELL_SIZE
CELL_ROWS = VIEW_HEIGHT // CELL_SIZE


def is_whole(points: Column) -> Column:
    """Check whether a contour is non-empty and has no null coordinates."""
    return (F.size(points) > 0) & F.forall(
        points, lambda p: p.x.isNotNull() & p.y.isNotNull()
    )


def area(points: Column) -> Column:
    """Compute a contour's area with the shoelace formula; null if it is empty or contains a null."""
    twice_signed_area = _sum_over_edges(
        points, lambda p, q: (p.x.cast("double") + q.x) * (q.y.cast("double") - p.y)
    )
    return F.when(F.size(points) > 0, F.abs(twice_signed_area) / 2)


def perimeter(points: Column) -> Column:
    """Compute the length of a closed contour."""
    return _sum_over_edges(
        points, lambda p, q: F.hypot(q.x.cast("double") - p.x, q.y.cast("double") - p.y)
    )


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def bounding_box(points: Column, *extra_fields: Column) -> Column:
    """Return a contour's axis-aligned bounding box, with any ``extra_fields`` prepended."""

    def to_box(bounds: Column) -> Column:
        left, right, top, bottom = (bounds[index] for index in range(4))
        fields = {"x": left, "y": top, "w": right - left + 1, "h": bottom - top + 1}
        return F.struct(
            *extra_fields, *(value.alias(name) for name, value in fields.items())
        )

    # Spark does no subexpression elimination in lambdas, so bind reused values to lambda variables.
    axes = F.array(points["x"], points["y"])
    bounds = F.flatten(
        F.transform(axes, lambda axis: F.array(F.array_min(axis), F.array_max(axis)))
    )
    return F.transform(F.array(bounds), to_box)[0]


def bounding_boxes(contours: Column | str) -> Column:
    """Return the bounding box of each contour in an array."""
    return F.transform(contours, lambda points: bounding_box(points))


def box_center(box: Column) -> tuple[Column, Column]:
    """Return the x and y coordinates of a box's center."""
    return box["x"] + box["w"] / 2, box["y"] + box["h"] / 2


def centre_cell(box: Column) -> Column:
    """Return the grid cell that contains a box's center, as ``cell_x`` and ``cell_y``."""
    cell_x, cell_y = (
        F.floor(coord / CELL_SIZE).cast("int") for coord in box_center(box)
    )
    return F.struct(cell_x.alias("cell_x"), cell_y.alias("cell_y"))


def covered_cells(box: Column) -> Column:
    """Return the row-major indices of the view's grid cells that a box overlaps."""
    left, right, x_in_view = _cell_range(box["x"], box["w"], VIEW_WIDTH)
    top, bottom, y_in_view = _cell_range(box["y"], box["h"], VIEW_HEIGHT)
    row_starts = F.sequence(
        top * CELL_COLUMNS, bottom * CELL_COLUMNS, F.lit(CELL_COLUMNS)
    )
    cells = F.flatten(
        F.transform(row_starts, lambda row: F.sequence(row + left, row + right))
    )
    return F.when(x_in_view & y_in_view, cells).otherwise(F.array())


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two boxes share at least one pixel."""
    overlaps_x = (a["x"] < b["x"] + b["w"]) & (b["x"] < a["x"] + a["w"])
    return overlaps_x & (a["y"] < b["y"] + b["h"]) & (b["y"] < a["y"] + a["h"])


def overlap(a: Column, b: Column) -> Column:
    """Compute the intersection over union (IoU) of two boxes."""
    intersection = _overlap_length(a, b, "x", "w") * _overlap_length(a, b, "y", "h")
    return intersection / (_pixel_count(a) + _pixel_count(b) - intersection)


def union_box(a: Column, b: Column) -> Column:
    """Return the smallest axis-aligned box that encloses both boxes."""
    left = F.least(a["x"], b["x"])
    top = F.least(a["y"], b["y"])
    return F.struct(
        left.alias("x"),
        top.alias("y"),
        (F.greatest(a["x"] + a["w"], b["x"] + b["w"]) - left).alias("w"),
        (F.greatest(a["y"] + a["h"], b["y"] + b["h"]) - top).alias("h"),
    )


def _sum_over_edges(
    points: Column, edge_fn: Callable[[Column, Column], Column]
) -> Column:
    return total(
        F.transform(points, lambda p, i: edge_fn(p, points[(i + 1) % F.size(points)]))
    )


def _pixel_count(box: Column) -> Column:
    return box["w"].cast("bigint") * box["h"]


def _overlap_length(a: Column, b: Column, start: str, length: str) -> Column:
    end = F.least(a[start] + a[length], b[start] + b[length]).cast("bigint")
    return F.greatest(end - F.greatest(a[start], b[start]), F.lit(0))


def _cell_range(
    start: Column, length: Column, view_length: int
) -> tuple[Column, Column, Column]:
    """Return the first and last cell along one axis, and whether the range overlaps the view."""
    first = F.greatest(start, F.lit(0))
    last = F.least(start + length - 1, F.lit(view_length - 1))
    return (
        (first / CELL_SIZE).cast("int"),
        (last / CELL_SIZE).cast("int"),
        first <= last,
    )
