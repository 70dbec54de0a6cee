"""Helpers that format per-frame job output as flat report columns."""

from pyspark.sql import Column, DataFrame

from stillwatch.functions import text

MOTION_STATUS_COLUMNS = ["status", "contours_len", "is_movement_present"]
RECORD_COLUMNS = [
    "camera_id",
    "frame_no",
    "status",
    "frame_sha256",
    "frame_shape",
    "frame_dtype",
    "contours",
    "contours_len",
    "contours_dtype",
    "is_movement_present",
    "unknown",
]

_TEXT_FORMATTERS = {
    "frame_shape": text.shape_text,
    "contours": text.contours_text,
    "boxes": text.boxes_text,
}
_DIGEST_SUFFIX = "_sha256"


def format_report(df: DataFrame, *column_names: str) -> DataFrame:
    """Select columns, formatting shapes, contours and boxes as text and hashing ``x`` for a missing ``x_sha256``."""
    return df.select(*(_format_column(name, df.columns) for name in column_names))


def _format_column(name: str, existing_columns: list[str]) -> Column | str:
    if name.endswith(_DIGEST_SUFFIX) and name not in existing_columns:
        return text.sha256(name.removesuffix(_DIGEST_SUFFIX)).alias(name)
    return (
        _TEXT_FORMATTERS[name](name).alias(name) if name in _TEXT_FORMATTERS else name
    )
