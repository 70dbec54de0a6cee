"""Streaming jobs that replay ``captures``, ``frames`` and ``edge_contours`` in arrival order."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.folders import make_unique_path
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.plans.reports import format_report
from stillwatch.plans.shared_sql import CONTOURS_CTE, VALID_CAPTURES_CTE
from stillwatch.runtime import cores
from stillwatch.sources.replay import Replay, replay_table
from stillwatch.sources.tables import read_table
from stillwatch.streaming import detection, incidents, monitoring, pacing
from stillwatch.streaming.deliveries import flag_new_frames
from stillwatch.streaming.state import ROWS_PER_BATCH

_WAVE_ROWS_PER_CORE = 1_000_000


def frame_throttle_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Throttle each camera to two captures per second and assign frame numbers, across a query restart."""
    captures_df = read_table(spark, tables, "captures")
    throttled_table = pacing.open_throttled_table(
        spark, make_unique_path(spark, "throttled")
    )
    with replay_table(captures_df, F.col("capture_id"), ROWS_PER_BATCH) as replay:
        start_query = partial(
            pacing.start_throttle,
            replay.rows("captures"),
            throttled_table,
            replay.checkpoint,
        )
        replay.run_with_restart(start_query)
    return format_report(
        throttled_table.read(), *FRAME_KEY, "capture_id", "ts", "frame_sha256"
    )


FRAME_THROTTLE_STREAM_SQL = f"""
WITH RECURSIVE {VALID_CAPTURES_CTE}, arrivals AS MATERIALIZED (
    SELECT camera_id, capture_id, ts, sha256(frame) AS frame_sha256 FROM usable_captures
), passed AS (
    SELECT 0::BIGINT AS frame_no, arg_min(arrivals, capture_id) AS capture
    FROM arrivals GROUP BY camera_id
    UNION ALL
    SELECT frame_no + 1, arg_min(arrivals, capture_id)
    FROM passed JOIN arrivals ON camera_id = capture.camera_id AND capture_id > capture.capture_id
     AND epoch_us(ts) - epoch_us(capture.ts) >= 500000
    GROUP BY camera_id, frame_no
)
SELECT capture.camera_id, frame_no, capture.capture_id, capture.ts, capture.frame_sha256 FROM passed
"""


def sampled_motion_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Chain throttling, detection and aggregation queries to maintain per-camera motion totals."""
    base_dir = make_unique_path(spark, "sampled-motion")
    num_stripes = detection.choose_stripe_count(spark)
    throttled_table = pacing.open_throttled_table(spark, f"{base_dir}/frames")
    frames_df = throttled_table.watch(
        "capture_id", detection.get_max_frames_per_batch(num_stripes)
    )
    frames_df = frames_df.transform(detection.arriving_by_number)
    motion_stream = detection.MotionStream(
        frames_df, f"{base_dir}/detections", console=False, stripes=num_stripes
    )
    totals_table = monitoring.open_totals_table(spark, f"{base_dir}/totals")

    captures_df = read_table(spark, tables, "captures")
    with replay_table(
        captures_df,
        F.col("capture_id"),
        detection.get_max_frames_per_batch(num_stripes),
    ) as replay:
        records_df = motion_stream.results.stream()
        checkpoint_dir = replay.checkpoint
        replay.run(
            partial(
                pacing.start_throttle,
                replay.rows("captures"),
                throttled_table,
                f"{checkpoint_dir}/throttle",
            ),
            partial(motion_stream.start, f"{checkpoint_dir}/detection"),
            partial(
                monitoring.start_motion_totals,
                records_df,
                totals_table,
                f"{checkpoint_dir}/totals",
            ),
        )
    return totals_table.read()


def frame_reorder_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Reorder out-of-order frames across a query restart and return each delivery's outcome."""
    frames_df = read_table(spark, tables, "frames")
    buffer = pacing.ReorderBuffer(spark, make_unique_path(spark, "reordered"))
    with replay_table(frames_df, F.col("delivery_id"), ROWS_PER_BATCH) as replay:
        start_query = partial(buffer.start, replay.rows("frames"), replay.checkpoint)
        replay.run(start_query)
        buffer.flush(frames_df)
        replay.run(start_query)
    return buffer.outcomes.read()


def frames_by_motion_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain frame number lists per camera and motion flag, and return them as ranges."""
    frame_lists_table = monitoring.open_frame_lists_table(
        spark, make_unique_path(spark, "frame-lists")
    )
    with _replay_motion_flags(spark, tables) as (replay, flags_df):
        replay.run(
            partial(
                monitoring.start_frame_lists,
                flags_df,
                frame_lists_table,
                replay.checkpoint,
            )
        )
    return monitoring.frame_ranges(frame_lists_table.read())


FRAMES_BY_MOTION_STREAM_SQL = f"""
WITH {CONTOURS_CTE}, numbered AS (
    SELECT *, frame_no - row_number() OVER (
        PARTITION BY camera_id, is_movement_present ORDER BY frame_no) AS run
    FROM flags
), runs AS (
    SELECT camera_id, is_movement_present, min(frame_no) AS low, max(frame_no) AS high
    FROM numbered GROUP BY camera_id, is_movement_present, run
)
SELECT camera_id, is_movement_present, sum(high - low + 1)::BIGINT AS frame_count,
       string_agg(concat_ws('-', low, nullif(high, low)), ',' ORDER BY low) AS frame_ranges
FROM runs GROUP BY ALL
"""


def camera_status_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of each camera's latest status across a query restart."""
    status_table = monitoring.open_status_table(
        spark, make_unique_path(spark, "camera-status")
    )
    with _replay_motion_flags(spark, tables) as (replay, flags_df):
        start_query = partial(
            monitoring.start_camera_status, flags_df, status_table, replay.checkpoint
        )
        replay.run_with_restart(start_query)
    return status_table.read()


CAMERA_STATUS_STREAM_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, count(*) AS frame_count, count(*) FILTER (is_movement_present) AS moving_frames,
       max(frame_no) AS last_frame_no, last(ts ORDER BY frame_no) AS last_ts,
       last(is_movement_present ORDER BY frame_no) AS is_movement_present,
       max(frame_no) FILTER (is_movement_present) AS last_motion_frame_no
FROM flags GROUP BY camera_id
"""


def motion_minute_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count frames and motion per camera and minute, excluding frames with over a minute of event-time skew."""
    minute_counts = monitoring.MinuteCounts(
        spark, make_unique_path(spark, "minute-counts")
    )
    with _replay_motion_flags(spark, tables) as (replay, flags_df):
        replay.run(partial(minute_counts.start, flags_df, replay.checkpoint))
    return minute_counts.counts.read()


MOTION_MINUTE_COUNTS_STREAM_SQL = f"""
WITH {CONTOURS_CTE}
SELECT camera_id, date_trunc('minute', ts) AS minute_start, count(*) AS frame_count,
       count(*) FILTER (is_movement_present) AS moving_frames,
       sum(contours_len)::BIGINT AS kept_contours
FROM flags WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 60000000 GROUP BY ALL
"""


def motion_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize motion frames with a five-second inactivity gap."""
    sessionizer = incidents.MotionSessionizer(
        spark, make_unique_path(spark, "sessions")
    )
    with _replay_motion_flags(spark, tables) as (replay, flags_df):
        replay.run(partial(sessionizer.start, flags_df, replay.checkpoint))
    return sessionizer.table.read()


MOTION_SESSIONS_STREAM_SQL = f"""
WITH {CONTOURS_CTE}, moving AS (
    SELECT *, epoch_us(frame_time) - lag(epoch_us(frame_time)) OVER (
        PARTITION BY camera_id ORDER BY frame_time) AS pause
    FROM flags WHERE is_movement_present
), numbered AS (
    SELECT *, count(*) FILTER (pause > 5000000) OVER (
        PARTITION BY camera_id ORDER BY frame_time) AS session_no
    FROM moving
)
SELECT camera_id, min(frame_time) AS start_ts, max(frame_time) AS end_ts,
       count(*) AS moving_frames, max(largest_area) AS peak_area
FROM numbered GROUP BY camera_id, session_no
"""


def motion_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Emit motion alerts with a 30-second cooldown per camera, across a query restart."""
    alerter = incidents.MotionAlerter(spark, make_unique_path(spark, "alerts"))
    with _replay_motion_flags(spark, tables, ROWS_PER_BATCH) as (replay, flags_df):
        replay.run_with_restart(
            partial(
                alerter.start_collecting, flags_df, f"{replay.checkpoint}/collecting"
            ),
            partial(alerter.start_raising, f"{replay.checkpoint}/raising"),
        )
    return alerter.table.read()


MOTION_ALERTS_STREAM_SQL = f"""
WITH RECURSIVE {CONTOURS_CTE}, moving AS MATERIALIZED (
    SELECT camera_id, frame_no, received_at, contours_len,
           row_number() OVER (PARTITION BY camera_id ORDER BY delivery_id) AS place
    FROM flags WHERE is_movement_present
), alerts AS (
    SELECT 0::BIGINT AS alert_no, moving AS alert, 0::BIGINT AS suppressed_before
    FROM moving WHERE place = 1
    UNION ALL
    SELECT alert_no + 1, arg_min(moving, place), min(place - alert.place - 1)
    FROM alerts JOIN moving ON camera_id = alert.camera_id AND place > alert.place
     AND epoch_us(received_at) - epoch_us(alert.received_at) >= 30000000
    GROUP BY camera_id, alert_no
)
SELECT alert.camera_id, alert_no, alert.frame_no, alert.received_at, alert.contours_len,
       suppressed_before
FROM alerts
"""


def camera_outages_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Report camera outages (no deliveries for over a minute), including ongoing ones."""
    heartbeats_df = read_table(spark, tables, "edge_contours").select(
        "camera_id", "received_at"
    )
    monitor = monitoring.OutageMonitor(spark, make_unique_path(spark, "outages"))
    with replay_table(
        heartbeats_df, F.unix_micros("received_at"), _get_rows_per_wave(spark)
    ) as replay:
        replay.run(
            partial(monitor.start, replay.rows("edge_contours"), replay.checkpoint)
        )
    return monitor.read()


CAMERA_OUTAGES_STREAM_SQL = """
WITH silences AS (
    SELECT camera_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY camera_id ORDER BY received_at) AS resumed_at,
           coalesce(resumed_at, max(received_at) OVER ()) AS silent_until,
           epoch_us(silent_until) - epoch_us(silent_from) AS micros
    FROM edge_contours
)
SELECT camera_id, silent_from, resumed_at, micros / 1e6 AS silent_seconds
FROM silences WHERE micros > 60000000
"""


def _get_rows_per_wave(spark: SparkSession) -> int:
    return _WAVE_ROWS_PER_CORE * cores(spark)


@contextmanager
def _replay_motion_flags(
    spark: SparkSession, tables: str, wave_rows: int | None = None
) -> Iterator[tuple[Replay, DataFrame]]:
    deliveries_df = read_table(spark, tables, "edge_contours")
    with replay_table(
        deliveries_df, F.col("delivery_id"), wave_rows or _get_rows_per_wave(spark)
    ) as replay:
        yield replay, flag_new_frames(replay.rows("edge_contours"))
