"""Format nested and binary values as compact strings for reports and logs. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256(content: Column | str) -> Column:
    """Return the SHA-256 hash as a lowercase hex string."""
    return F.sha2(content, 256)


def shape_text(shape: Column | str) -> Column:
    """Format a shape, e.g. ``480,640,3``."""
    return F.array_join(F.transform(shape, lambda dim: dim.cast("string")), ",")


def points_text(points: Column | str) -> Column:
    """Format a contour, e.g. ``0,0;0,9;9,9``."""
    return F.array_join(F.transform(points, lambda p: F.concat_ws(",", p.x, p.y)), ";")


def contours_text(contours: Column | str) -> Column:
    """Format contours with :func:`points_text`, joined by ``|``."""
    return F.array_join(F.transform(contours, points_text), "|")


def boxes_text(boxes: Column | str) -> Column:
    """Format boxes as ``x,y,w,h``, joined by ``;``."""
    return F.array_join(
        F.transform(boxes, lambda b: F.concat_ws(",", b.x, b.y, b.w, b.h)), ";"
    )


def log_message() -> Column:
    """Build a frame's motion log message from ``frame_no`` and ``contours_len``."""
    # The two message formats of the motion log.
    motion_fmt = "[%d] Movement Noticed: %d"
    no_motion_fmt = "[%d] No movements Noticed: %d"
    fmt = F.when(F.col("contours_len") > 0, motion_fmt).when(
        F.col("contours_len") == 0, no_motion_fmt
    )
    return F.printf(fmt, "frame_no", "contours_len")
