"""Batch jobs that encode frames as files and read the files archived in ``spool_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch import workflows
from stillwatch.folders import make_unique_path
from stillwatch.functions import clock, paths
from stillwatch.functions.text import sha256
from stillwatch.operators import envelope, ingest, sequence
from stillwatch.operators.deliveries import (
    FRAME_KEY,
    deduplicate_deliveries,
    filter_valid_frames,
)
from stillwatch.plans.reports import format_report
from stillwatch.plans.shared_sql import (
    VALID_CAPTURES_CTE,
    VALID_FRAMES_CTE,
    VISIBLE_FILES_CTE,
    build_decode_subquery,
    build_encode_subquery,
)
from stillwatch.sources import lines, spool
from stillwatch.sources.replay import restore_spool, list_arrival_weeks
from stillwatch.sources.tables import read_table

_FRAME_PATH_EXPR = "'data/' || camera_id || '/' || frame_no || '_data.frame' AS path"


def frame_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each valid frame in ``frames`` and report its envelope's header, length and hash."""
    encoded_df = envelope.encode(
        filter_valid_frames(read_table(spark, tables, "frames"))
    )
    with_length_df = encoded_df.withColumn("length", F.length("content").cast("bigint"))
    report_df = format_report(
        with_length_df, *FRAME_KEY, "delivery_id", "header", "length", "content_sha256"
    )
    return deduplicate_deliveries(report_df).drop("delivery_id")


FRAME_ENCODE_SQL = f"""
WITH {VALID_FRAMES_CTE}
SELECT camera_id, frame_no, header, length, content_sha256 FROM {build_encode_subquery("usable_frames")}
"""


def frame_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each file into a frame, or report its decoding error."""
    decoded_df = envelope.decode(read_table(spark, tables, "spool_files"))
    return format_report(
        decoded_df,
        "path",
        "error",
        *FRAME_KEY,
        "ts",
        "frame_shape",
        "frame_dtype",
        "frame_sha256",
    )


FRAME_DECODE_SQL = f"""
SELECT path, error, camera_id, frame_no, ts, frame_shape, frame_dtype, frame_sha256
FROM {build_decode_subquery("spool_files")}
"""


def frame_no_from_path(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the frame number from each file name and check that it matches the header."""
    return ingest.validate_file_names(read_table(spark, tables, "spool_files"))


FRAME_NO_FROM_PATH_SQL = f"""
WITH {VISIBLE_FILES_CTE}
SELECT path, name_no, frame_no AS header_no, name_no = frame_no AS agrees
FROM {build_decode_subquery("named_files")}
"""


def frame_replay_order(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each folder's frame files by the number in their names, without decoding them."""
    return sequence.assign_replay_order(read_table(spark, tables, "spool_files"))


FRAME_REPLAY_ORDER_SQL = f"""
WITH {VISIBLE_FILES_CTE}
SELECT path, folder, name_no, row_number() OVER replay - 1 AS replay_no,
       lag(path) OVER replay AS previous_path
FROM visible_files WHERE name_no IS NOT NULL
WINDOW replay AS (PARTITION BY folder ORDER BY name_no, path)
"""


def frame_batch_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Restore the spool, scan it once and aggregate file statistics per camera folder."""
    spool_dir = restore_spool(read_table(spark, tables, "spool_files"))
    return ingest.summarize_folders(spool.read_spool(spark, spool_dir))


FRAME_BATCH_SCAN_SQL = f"""
WITH {VISIBLE_FILES_CTE}
SELECT folder, count(*) AS files, sum(octet_length(content))::BIGINT AS total_bytes,
       max(octet_length(content)) AS largest_bytes, count(DISTINCT content) AS distinct_contents,
       count(*) FILTER (content[:4] = 'FRM1'::BLOB) AS tagged_files
FROM visible_files GROUP BY ALL
"""


def frame_spool_write(spark: SparkSession, tables: str) -> DataFrame:
    """Export valid, deduplicated ``frames`` to a new spool and report the files read back."""
    spool_dir = make_unique_path(spark, "spool")
    spool.write_frames(
        deduplicate_deliveries(
            filter_valid_frames(read_table(spark, tables, "frames"))
        ),
        spool_dir,
    )
    decoded_df = envelope.decode(spool.read_spool(spark, spool_dir))
    return format_report(decoded_df, "path", *FRAME_KEY, "length", "content_sha256")


FRAME_SPOOL_WRITE_SQL = f"""
WITH {VALID_FRAMES_CTE}
SELECT {_FRAME_PATH_EXPR}, camera_id, frame_no, length, content_sha256 FROM {build_encode_subquery("usable_frames")}
"""


def frame_line_write(spark: SparkSession, tables: str) -> DataFrame:
    """Export valid, deduplicated ``frames`` as a text feed and report the frames read back."""
    feed_dir = make_unique_path(spark, "feed")
    lines.write_lines(
        deduplicate_deliveries(
            filter_valid_frames(read_table(spark, tables, "frames"))
        ),
        feed_dir,
    )
    return format_report(
        lines.read_lines(spark, feed_dir),
        *FRAME_KEY,
        "ts",
        "frame_shape",
        "frame_sha256",
    )


FRAME_LINE_WRITE_SQL = f"""
WITH {VALID_FRAMES_CTE}
SELECT camera_id, frame_no, ts, array_to_string(frame_shape, ',') AS frame_shape,
       sha256(frame) AS frame_sha256
FROM usable_frames
"""


def capture_spool_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``captures`` to a new spool and report the files read back."""
    spool_dir = make_unique_path(spark, "spool")
    workflows.publish_captures(read_table(spark, tables, "captures"), spool_dir)
    decoded_df = envelope.decode(spool.read_spool(spark, spool_dir))
    return format_report(
        decoded_df, "path", *FRAME_KEY, "ts", "length", "content_sha256"
    )


CAPTURE_SPOOL_PUBLISH_SQL = f"""
WITH {VALID_CAPTURES_CTE}, thinned AS (
    SELECT * FROM usable_captures QUALIFY row_number() OVER (
        PARTITION BY camera_id, time_bucket(INTERVAL 500 MILLISECOND, ts) ORDER BY ts, capture_id
    ) = 1
), published AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts) - 1 AS frame_no
    FROM thinned QUALIFY frame_no <= 100
)
SELECT {_FRAME_PATH_EXPR}, camera_id, frame_no, ts, length, content_sha256 FROM {build_encode_subquery("published")}
"""


def spool_ingest_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the files into a frame table in weekly batches and report the stored frames.

    The latest week is loaded twice, as a scheduler would reload a week that may have new files.
    """
    files_df = read_table(spark, tables, "spool_files").filter(paths.is_data_file())
    store = ingest.FrameStore(spark, make_unique_path(spark, "frame-store"))
    weeks = list_arrival_weeks(files_df)
    for week in [*weeks, *weeks[-1:]]:
        store.load(files_df.filter(clock.in_utc_week("modification_time", week)))
    stored_df = store.frames.read(frame_sha256=sha256("frame"))
    return format_report(
        stored_df,
        *FRAME_KEY,
        "path",
        "modification_time",
        "ts",
        "frame_shape",
        "frame_sha256",
    )


SPOOL_INGEST_MERGE_SQL = f"""
WITH {VISIBLE_FILES_CTE}
SELECT camera_id, frame_no, path, modification_time, ts, frame_shape, frame_sha256
FROM {build_decode_subquery("visible_files")} WHERE error IS NULL
QUALIFY row_number() OVER (
    PARTITION BY camera_id, frame_no ORDER BY modification_time DESC, path DESC) = 1
"""
