"""Jobs that number, downsample and limit ``captures`` and ``frames``."""

from pyspark.sql import DataFrame, SparkSession

from stillwatch.functions.text import sha256
from stillwatch.operators import sequence
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_captures,
    filter_valid_frames,
)
from stillwatch.plans.shared_sql import VALID_CAPTURES_CTE, VALID_FRAMES_CTE
from stillwatch.sources.tables import read_table


def frame_numbering(spark: SparkSession, tables: str) -> DataFrame:
    """Assign zero-based frame numbers to each camera's raw captures in capture order."""
    return sequence.number_captures(read_table(spark, tables, "captures"))


FRAME_NUMBERING_SQL = f"""
WITH {VALID_CAPTURES_CTE}
SELECT capture_id, camera_id, ts,
       row_number() OVER (PARTITION BY camera_id ORDER BY ts, capture_id) - 1 AS frame_no
FROM usable_captures
"""


def frame_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each camera's raw captures to at most two frames per second."""
    hashed_df = filter_valid_captures(read_table(spark, tables, "captures")).select(
        "camera_id", "capture_id", "ts", sha256("frame").alias("frame_sha256")
    )
    return sequence.downsample_captures(hashed_df)


FRAME_SAMPLE_SQL = f"""
WITH {VALID_CAPTURES_CTE}
SELECT camera_id, time_bucket(INTERVAL 500 MILLISECOND, ts) AS bucket_start, capture_id, ts,
       sha256(frame) AS frame_sha256,
       count(*) OVER (PARTITION BY camera_id, bucket_start) AS captures_seen
FROM usable_captures
QUALIFY row_number() OVER (PARTITION BY camera_id, bucket_start ORDER BY ts, capture_id) = 1
"""


def frame_cap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each camera's frames up to and including frame 100, for a bounded trial run."""
    limited_df = sequence.limit_frames(
        filter_valid_frames(read_table(spark, tables, "frames"))
    )
    return deduplicate_deliveries(
        limited_df.select(
            *FRAME_KEY, "delivery_id", "ts", sha256("frame").alias("frame_sha256")
        )
    )


FRAME_CAP_SQL = f"""
WITH {VALID_FRAMES_CTE}
SELECT camera_id, frame_no, delivery_id, ts, sha256(frame) AS frame_sha256
FROM usable_frames WHERE frame_no <= 100
"""
