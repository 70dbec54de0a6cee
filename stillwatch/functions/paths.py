"""Column functions for parsing and building spool file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def name_no(path: Column | str) -> Column:
    """Parse the base name up to its first underscore as a number; null unless it is 1 to 18 digits."""
    return F.regexp_extract(base_name(path), r"^([0-9]{1,18})(?:_|\z)", 1).try_cast(
        "bigint"
    )


def is_data_file() -> Column:
    """Check that ``path`` and ``length`` describe a non-empty file that is not hidden or a lock file."""
    return (F.col("length") > 0) & ~F.substring(base_name("path"), 1, 1).isin(".", "_")


def frame_path() -> Column:
    """Build a frame's path, relative to its spool, from ``camera_id`` and ``frame_no``."""
    return F.format_string("data/%d/%d_data.frame", "camera_id", "frame_no")
