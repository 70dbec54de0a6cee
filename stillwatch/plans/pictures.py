"""Image preprocessing steps for ``frames``, each exposed as a standalone job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.folders import make_unique_path
from stillwatch.functions import images
from stillwatch.functions.text import shape_text
from stillwatch.operators import pixel_maps, stopped
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
)
from stillwatch.plans.shared_sql import GRAY_PIXELS_CTE
from stillwatch.sources.tables import read_table_rebalanced, write_table

_CHECKSUM_COLUMNS = ["pixel_sum", "pixel_sha256"]
_GRAY_CHECKSUM_EXPRS = """sum(gray)::BIGINT AS pixel_sum,
       sha256(unhex(string_agg(printf('%02x', gray), '' ORDER BY pixel))) AS pixel_sha256"""


def frame_resize(spark: SparkSession, tables: str) -> DataFrame:
    """Resize each frame to the working resolution and return its checksums."""
    checksums_df = _compute_image_checksums(
        spark, tables, images.resize(images.image_struct())
    )
    return checksums_df.select(
        *FRAME_KEY, shape_text("shape").alias("frame_shape"), *_CHECKSUM_COLUMNS
    )


def frame_grayscale(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each frame to grayscale at its original resolution and return its checksums."""
    checksums_df = _compute_image_checksums(
        spark, tables, images.grayscale(images.image_struct())
    )
    return checksums_df.select(
        *FRAME_KEY, *images.image_dimensions("shape"), *_CHECKSUM_COLUMNS
    )


FRAME_GRAYSCALE_SQL = f"""
WITH {GRAY_PIXELS_CTE}
SELECT camera_id, frame_no, height, width, {_GRAY_CHECKSUM_EXPRS}
FROM gray_pixels GROUP BY ALL
"""


def frame_blur(spark: SparkSession, tables: str) -> DataFrame:
    """Grayscale and blur each frame at its original resolution and return its checksums."""
    checksums_df = _compute_image_checksums(
        spark, tables, images.blur(images.grayscale(images.image_struct()))
    )
    return checksums_df.select(
        *FRAME_KEY, *images.image_dimensions("shape"), *_CHECKSUM_COLUMNS
    )


def frame_preprocess(spark: SparkSession, tables: str) -> DataFrame:
    """Resize, grayscale and blur each frame for the background model and return its checksums."""
    checksums_df = _compute_image_checksums(
        spark, tables, images.prepare(images.image_struct())
    )
    shape = shape_text("shape").alias("frame_shape")
    return checksums_df.select(
        *FRAME_KEY, shape, "pixel_min", "pixel_max", *_CHECKSUM_COLUMNS
    )


def background_image(spark: SparkSession, tables: str) -> DataFrame:
    """Write each camera's median background, which removes transient objects, and return its checksums."""
    backgrounds_df = pixel_maps.compute_median_backgrounds(
        read_table_rebalanced(spark, tables, "frames")
    )
    written_df = write_table(backgrounds_df, make_unique_path(spark, "backgrounds"))
    digest = images.digest(F.struct("background", F.array("height", "width")))
    checksum_columns = (digest[name].alias(name) for name in _CHECKSUM_COLUMNS)
    return written_df.select(*pixel_maps.VIEW_KEY, "frame_count", *checksum_columns)


BACKGROUND_IMAGE_SQL = f"""
WITH {GRAY_PIXELS_CTE}, medians AS (
    SELECT camera_id, height, width, pixel, count(*) AS frame_count,
           list_sort(list(gray))[(count(*) + 1) // 2] AS gray
    FROM gray_pixels GROUP BY camera_id, height, width, pixel
)
SELECT camera_id, height, width, frame_count, {_GRAY_CHECKSUM_EXPRS}
FROM medians GROUP BY ALL
"""


def stopped_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Report the location and dwell time of stopped objects in ``long_frames``, such as parked vehicles."""
    return stopped.detect_stopped_objects(
        read_table_rebalanced(spark, tables, "long_frames")
    )


def _compute_image_checksums(
    spark: SparkSession, tables: str, image: Column
) -> DataFrame:
    """Checksum ``image`` for each valid frame, deduplicating afterwards to avoid shuffling pixel data."""
    valid_df = filter_valid_frames(read_table_rebalanced(spark, tables, "frames"))
    checksums_df = valid_df.select(
        *FRAME_KEY, "delivery_id", images.digest(image).alias("digest")
    )
    return deduplicate_deliveries(checksums_df).select(*FRAME_KEY, "digest.*")
