"""Schemas, readers and writers for the camera fleet's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.runtime import (
    TABLE_SETTINGS,
    WIDE_ROW_OPTIONS,
    set_defaults,
    rebalance_scan,
)

FEED_FILES_PER_BATCH = 64
IMAGE_FIELDS = "frame binary, frame_shape array<int>, frame_dtype string"

_DELIVERY_FIELDS = "delivery_id bigint, camera_id bigint, frame_no bigint, ts timestamp, received_at timestamp"

SCHEMAS = {
    "captures": f"capture_id bigint, camera_id bigint, ts timestamp, {IMAGE_FIELDS}",
    "frames": f"{_DELIVERY_FIELDS}, {IMAGE_FIELDS}",
    "long_frames": f"{_DELIVERY_FIELDS}, {IMAGE_FIELDS}",
    "spool_files": "path string, modification_time timestamp, length bigint, content binary",
    "feed_lines": "line_id bigint, value string",
    "edge_masks": f"{_DELIVERY_FIELDS}, mask binary, mask_shape array<int>",
    "edge_contours": f"{_DELIVERY_FIELDS}, contours array<array<struct<x: int, y: int>>>",
    "frame_reviews": (
        "review_id bigint, camera_id bigint, frame_no bigint, reviewed_at timestamp,"
        " real_motion boolean, subject string"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<tables_dir>/<name>.parquet`` with its declared schema."""
    set_defaults(spark, TABLE_SETTINGS)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_table_rebalanced(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but rebalanced across all cores for CPU-heavy per-row work."""
    return rebalance_scan(read_table(spark, tables_dir, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int = FEED_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files of table ``name``, oldest first, up to ``max_files`` per micro-batch."""
    set_defaults(spark, TABLE_SETTINGS)
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": max_files,
    }
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new Parquet table whose rows may contain images. Fails if ``path`` exists."""
    df.write.options(**WIDE_ROW_OPTIONS).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with :func:`write_parquet` and return the table read back from ``path``."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
