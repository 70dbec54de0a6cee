"""Streaming sessionization and alerting for frames with motion.

``flags_df`` is a stream with one row per frame, as returned by
:func:`stillwatch.streaming.deliveries.flag_new_frames`.
"""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwatch.functions import clock
from stillwatch.operators.ordering import overlapping_blocks, merge_intervals
from stillwatch.runtime import materialize_with_metrics
from stillwatch.sources.stored import AppendTable, KeyedTable
from stillwatch.sources.watch import WatchingQuery
from stillwatch.streaming import sinks
from stillwatch.streaming.state import ROWS_PER_BATCH, Step, apply_in_order, spaced_out

SESSION_GAP = timedelta(seconds=5)
ALERT_COOLDOWN = timedelta(seconds=30)

_GAPS_PER_BLOCK = 256
_ALERT_FIELDS = (
    "alert_no bigint, frame_no bigint, received_at {time}, contours_len int,"
    " suppressed_before bigint"
)


class MotionSessionizer:
    """Groups each camera's motion into sessions, split at pauses longer than ``gap``.

    Late frames are always included and may merge two existing sessions. ``session_window`` could
    only do that by keeping every session in state and processing each camera in a single task.
    Instead, sessions are stored in a table and each micro-batch upserts only those near its frames.

    Attributes:
        table: All sessions so far, including open ones.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        self._gap = clock.micros(gap)
        schema = (
            "camera_id bigint, start_ts timestamp, end_ts timestamp, moving_frames bigint,"
            " peak_area double"
        )
        self.table = KeyedTable(spark, folder, schema, ["camera_id", "end_ts"])

    def start(self, flags_df: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start the query that upserts sessions into the table."""
        event_time = F.unix_micros(clock.frame_time()).alias("time")
        motion_df = flags_df.where("is_movement_present").select(
            "camera_id", event_time, "largest_area"
        )
        return sinks.start_batches(motion_df, self._add, checkpoint)

    def _add(self, motion_df: DataFrame, batch_id: int) -> None:
        first = F.col("first")
        last = F.col("last")
        gap = self._gap
        new_intervals_df, metrics = materialize_with_metrics(
            motion_df.groupBy(
                "camera_id", clock.floor_div(F.col("time"), gap).alias("slot")
            )
            .agg(
                F.min("time").alias("first"),
                F.max("time").alias("last"),
                F.count("*").alias("moving_frames"),
                F.max("largest_area").alias("peak_area"),
            )
            .drop("slot"),
            earliest=F.min(first) - gap,
        )
        block_micros = gap * _GAPS_PER_BLOCK
        affected_blocks_df = new_intervals_df.withColumn(
            "block",
            F.explode(overlapping_blocks(first - gap, last + gap, block_micros)),
        )
        nearby_sessions_df = (
            self.table.read()
            .where(F.col("end_ts") >= clock.timestamp_literal(metrics["earliest"]))
            .withColumns(
                {"first": F.unix_micros("start_ts"), "last": F.unix_micros("end_ts")}
            )
            .withColumn(
                "block", F.explode(overlapping_blocks(first, last, block_micros))
            )
            .join(affected_blocks_df, ["camera_id", "block"], "left_semi")
            .drop("block")
            .distinct()
        )
        intervals_df = new_intervals_df.unionByName(
            nearby_sessions_df.select(*new_intervals_df.columns)
        )
        aggregations = {"moving_frames": F.sum, "peak_area": F.max}
        merged_df = merge_intervals(intervals_df, ["camera_id"], gap, aggregations)
        bounds = {
            "start_ts": F.timestamp_micros(first),
            "end_ts": F.timestamp_micros(last),
        }
        self.table.upsert(
            merged_df.withColumns(bounds), batch_id, replaced=nearby_sessions_df
        )


class MotionAlerter:
    """Raises an alert when a camera detects motion, then suppresses its alerts for ``cooldown``.

    This uses two queries. The first stores the frames with motion, parallelized over blocks of
    frames. The second applies the cooldown, which is sequential, to that small set of narrow rows.

    Attributes:
        table: The alerts, each with the number of motion frames suppressed before it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cooldown: timedelta = ALERT_COOLDOWN
    ):
        self._cooldown = clock.micros(cooldown)
        alert_fields = _ALERT_FIELDS.format(time="timestamp")
        self.table = AppendTable(
            spark, f"{folder}/alerts", f"camera_id bigint, {alert_fields}"
        )
        self._moving = AppendTable(
            spark,
            f"{folder}/moving_frames",
            "camera_id bigint, delivery_id bigint, frame_no bigint, received_at timestamp,"
            " contours_len int",
        )

    def start_collecting(self, flags_df: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start the query that stores frames with motion."""
        motion_df = flags_df.where("is_movement_present")
        return sinks.start_batches(motion_df, self._moving.append, checkpoint)

    def start_raising(
        self, checkpoint: str, max_rows: int = ROWS_PER_BATCH
    ) -> WatchingQuery:
        """Start raising alerts from the stored motion frames, up to ``max_rows`` per batch."""
        return self._moving.watch("delivery_id", max_rows).start(
            checkpoint, self._start_raising
        )

    def _start_raising(self, motion_df: DataFrame, checkpoint: str) -> StreamingQuery:
        alerts_df = apply_in_order(
            motion_df.withColumn("received_at", F.unix_micros("received_at")),
            ["camera_id"],
            partial(_raise_alerts, cooldown=self._cooldown),
            output_schema=_ALERT_FIELDS.format(time="bigint"),
            state_schema="last_alert bigint, raised bigint, suppressed bigint",
        ).withColumn("received_at", F.timestamp_micros("received_at"))
        return sinks.start_batches(alerts_df, self.table.append, checkpoint)


def _raise_alerts(
    _: tuple, frames: pd.DataFrame, state: tuple | None, cooldown: int
) -> Step:
    last_alert_time, alert_count, pending_suppressed = state or (None, 0, 0)
    alert_indices, last_alert_time = spaced_out(
        frames["received_at"], cooldown, last_alert_time
    )
    suppressed_counts = (
        np.diff(alert_indices, prepend=-1 - pending_suppressed, append=len(frames)) - 1
    )
    alerts = frames.take(alert_indices).assign(
        alert_no=alert_count + np.arange(len(alert_indices)),
        suppressed_before=suppressed_counts[:-1],
    )
    return alerts, (
        last_alert_time,
        alert_count + len(alert_indices),
        int(suppressed_counts[-1]),
    )
