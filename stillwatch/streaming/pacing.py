"""Throttling and reordering of camera streams.

Both operations are sequential per camera, so they run on ids and timestamps only. The image data
for the selected rows is then read from the source files in parallel across executors. Source files
must therefore be retained until their frames have been released.
"""

import heapq
import re
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwatch.functions import clock
from stillwatch.operators.deliveries import filter_valid_captures, filter_valid_frames
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.sequence import FRAME_INTERVAL
from stillwatch.sources.stored import AppendTable
from stillwatch.sources.tables import SCHEMAS
from stillwatch.streaming import sinks
from stillwatch.streaming.state import Step, apply_in_order, spaced_out

REORDER_BUFFER_CAPACITY = 8

_RELEASED_SCHEMA = f"{SCHEMAS['frames']}, release_no bigint"
_OUTCOME_SCHEMA = "delivery_id bigint, camera_id bigint, frame_no bigint, outcome string, release_no bigint"
# A flush request is encoded as a sentinel row that has no frame and sorts after every delivery.
_FLUSH_SENTINEL = (2**63 - 1, -1, "")


def open_throttled_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open or create the table of captures accepted by the throttle, with their ``frame_no``."""
    return AppendTable(spark, folder, f"{SCHEMAS['captures']}, frame_no bigint")


def start_throttle(
    feed: DataFrame,
    passed: AppendTable,
    checkpoint: str,
    interval: timedelta = FRAME_INTERVAL,
) -> StreamingQuery:
    """Throttle captures per camera, number the accepted ones and append them to ``passed``.

    A capture is accepted if it is at least ``interval`` after the camera's last accepted capture.
    ``feed`` is a Parquet file stream of captures, which arrive in ``capture_id`` order.
    """
    captures = filter_valid_captures(feed)
    event_time = F.unix_micros("ts").alias("time")
    decisions = apply_in_order(
        captures.select("camera_id", "capture_id", event_time, _source_file()),
        ["camera_id"],
        partial(_throttle_captures, interval=clock.micros(interval)),
        output_schema="capture_id bigint, frame_no bigint, file string",
        state_schema="last_time bigint, passed bigint",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        passed.append(
            _fetch_source_rows(
                _build_decision_lookup(batch), "captures", ["camera_id", "capture_id"]
            ),
            batch_id,
        )

    return sinks.start_batches(decisions, write_batch, checkpoint)


class ReorderBuffer:
    """Reorders each camera's frames by buffering up to ``capacity`` of them.

    A frame is dropped if its number is already buffered or is not greater than the camera's last
    released number. When a buffer exceeds its capacity, the lowest-numbered frame is released.

    Attributes:
        released: The full rows of released deliveries, with a zero-based ``release_no``.
        outcomes: Whether each delivery was released or dropped. Excludes those still buffered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, capacity: int = REORDER_BUFFER_CAPACITY
    ):
        self._capacity = capacity
        self.released = AppendTable(spark, f"{folder}/released", _RELEASED_SCHEMA)
        self.outcomes = AppendTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
        self._flushes = AppendTable(spark, f"{folder}/flushes", "camera_id bigint")

    def start(self, feed: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start consuming a Parquet file stream of frames that arrive in ``delivery_id`` order."""
        frames = filter_valid_frames(feed)
        arrivals = frames.select("camera_id", "delivery_id", "frame_no", _source_file())
        flushes = self._flushes.stream().select(
            "camera_id", *map(F.lit, _FLUSH_SENTINEL)
        )
        decisions = apply_in_order(
            arrivals.union(flushes),
            ["camera_id"],
            partial(_reorder_frames, capacity=self._capacity),
            output_schema=(
                "delivery_id bigint, frame_no bigint, outcome string, release_no bigint,"
                " file string"
            ),
            state_schema=(
                "last_delivery_id bigint, last_frame_no bigint, released bigint,"
                " held array<struct<frame_no: bigint, delivery_id: bigint, file: string>>"
            ),
        )
        return sinks.start_batches(decisions, self._deliver, checkpoint)

    def flush(self, cameras: DataFrame) -> None:
        """Request the release of all buffered frames for cameras whose input has ended."""
        self._flushes.append(cameras.select("camera_id").distinct())

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        decisions = _build_decision_lookup(batch)
        join_keys = ["delivery_id", "camera_id", "frame_no"]
        self.released.append(
            _fetch_source_rows(decisions, "frames", join_keys), batch_id
        )
        self.outcomes.append(decisions.rows, batch_id)


def _source_file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _build_decision_lookup(decisions: DataFrame) -> LookupTable:
    return LookupTable.of(decisions, files=F.collect_set("file"))


def _fetch_source_rows(
    decisions: LookupTable, table_name: str, join_keys: list[str]
) -> DataFrame:
    """Read the full, deduplicated source rows for the decisions with a non-null ``file``."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for uri in decisions.totals["files"]
    ]
    reader = decisions.rows.sparkSession.read.schema(SCHEMAS[table_name])
    joined = decisions.join_to(reader.parquet(*paths), join_keys)
    return joined.where(F.col("file").isNotNull()).dropDuplicates(join_keys)


def _throttle_captures(
    _: tuple, captures: pd.DataFrame, state: tuple | None, interval: int
) -> Step:
    last_time, accepted_count = state or (None, 0)
    indices, last_time = spaced_out(captures["time"], interval, last_time)
    accepted = captures.take(indices).assign(
        frame_no=accepted_count + np.arange(len(indices))
    )
    return accepted, (last_time, accepted_count + len(indices))


def _reorder_frames(
    _: tuple, arrivals: pd.DataFrame, state: tuple | None, capacity: int
) -> Step:
    last_delivery_id, last_frame_no, released_count, buffer = state or (None, -1, 0, [])
    buffer = [tuple(frame) for frame in buffer]
    decisions = []
    for arrival in arrivals.itertuples(index=False, name=None):
        delivery_id, frame_no, file = arrival
        if arrival != _FLUSH_SENTINEL and (
            last_delivery_id is None or delivery_id > last_delivery_id
        ):
            last_delivery_id = delivery_id
            if frame_no <= last_frame_no or any(
                frame_no == frame[0] for frame in buffer
            ):
                decisions.append((delivery_id, frame_no, "dropped", None, None))
            else:
                heapq.heappush(buffer, (frame_no, delivery_id, file))
        while len(buffer) > (0 if arrival == _FLUSH_SENTINEL else capacity):
            last_frame_no, released_id, released_file = heapq.heappop(buffer)
            decisions.append(
                (released_id, last_frame_no, "released", released_count, released_file)
            )
            released_count += 1
    return decisions, (last_delivery_id, last_frame_no, released_count, buffer)
