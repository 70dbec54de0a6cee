"""Tables maintained by streaming queries: camera status, counts, frame lists and outages.

``flags`` is a stream with one row per frame, as returned by
:func:`stillwatch.streaming.deliveries.flag_new_frames`. None of these jobs sets a watermark,
because whether a row is counted must not depend on which micro-batch it arrives in.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwatch.functions import clock
from stillwatch.functions.validity import is_false_or_null
from stillwatch.operators.activity import concat_pages
from stillwatch.operators.ordering import (
    frame_block,
    concat_ordered,
    merge_intervals,
    running_max,
    with_running_aggregates,
)
from stillwatch.runtime import materialize, materialize_with_metrics
from stillwatch.sources.stored import AppendTable, KeyedTable
from stillwatch.streaming import sinks

MAX_ALLOWED_DELAY = timedelta(minutes=1)
OUTAGE_THRESHOLD = timedelta(minutes=1)

_FRAME_LIST_KEY = ["camera_id", "is_movement_present"]
_COUNT_COLUMNS = ["frame_count", "moving_frames", "kept_contours"]


def open_status_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open or create the output table for :func:`start_camera_status`."""
    schema = (
        "camera_id bigint, frame_count bigint, moving_frames bigint, last_frame_no bigint,"
        " last_ts timestamp, is_movement_present boolean, last_motion_frame_no bigint"
    )
    return KeyedTable(spark, folder, schema, ["camera_id"])


def start_camera_status(
    flags: DataFrame, table: KeyedTable, checkpoint: str
) -> StreamingQuery:
    """Upsert each camera's totals and latest frame.

    The latest frame is the one with the highest ``frame_no``, so late arrivals cannot roll it back.
    """
    is_moving = F.col("is_movement_present")
    status = flags.groupBy("camera_id").agg(
        F.count("*").alias("frame_count"),
        F.count_if(is_moving).alias("moving_frames"),
        F.max("frame_no").alias("last_frame_no"),
        F.max_by("ts", "frame_no").alias("last_ts"),
        F.max_by(is_moving, "frame_no").alias("is_movement_present"),
        F.max(F.when(is_moving, F.col("frame_no"))).alias("last_motion_frame_no"),
    )
    return sinks.start_batches(status, table.upsert, checkpoint, "update")


def open_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open or create the output table for :func:`start_motion_totals`."""
    schema = (
        "camera_id bigint, frame_count bigint, warmup_frames bigint, moving_frames bigint,"
        " kept_contours bigint, first_motion_ts timestamp, last_motion_ts timestamp"
    )
    return KeyedTable(spark, folder, schema, ["camera_id"])


def start_motion_totals(
    records: DataFrame, table: KeyedTable, checkpoint: str
) -> StreamingQuery:
    """Upsert each camera's running totals from a stream of result records."""
    motion_time = F.when(F.col("is_movement_present"), F.col("ts"))
    totals = records.groupBy("camera_id").agg(
        *_count_aggregates(),
        F.count_if(F.col("status") == "warmup").alias("warmup_frames"),
        F.min(motion_time).alias("first_motion_ts"),
        F.max(motion_time).alias("last_motion_ts"),
    )
    return sinks.start_batches(totals, table.upsert, checkpoint, "update")


def open_frame_lists_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open or create the output table for :func:`start_frame_lists`."""
    schema = (
        "camera_id bigint, is_movement_present boolean, page bigint,"
        " runs array<struct<first: bigint, last: bigint>>"
    )
    return KeyedTable(spark, folder, schema, [*_FRAME_LIST_KEY, "page"])


def start_frame_lists(
    flags: DataFrame, table: KeyedTable, checkpoint: str
) -> StreamingQuery:
    """Maintain each camera's frame numbers with and without motion as consecutive ``runs``.

    The lists are stored in the table in pages. A micro-batch rewrites only the pages it affects.
    """

    def upsert_pages(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            batch.groupBy(*table.keys).agg(F.collect_list("frame_no").alias("added"))
        )
        existing = F.flatten(
            F.transform("runs", lambda run: F.sequence(run["first"], run["last"]))
        )
        frame_numbers = F.sort_array(
            F.coalesce(F.array_union("added", existing), "added")
        )
        pages = updates.join(table.read(), table.keys, "left").withColumn(
            "numbers", frame_numbers
        )
        table.upsert(
            pages.withColumn("runs", _consecutive_ranges(F.col("numbers"))), batch_id
        )

    paged_frames = flags.select(
        *_FRAME_LIST_KEY, frame_block().alias("page"), "frame_no"
    )
    return sinks.start_batches(paged_frames, upsert_pages, checkpoint)


def frame_ranges(pages: DataFrame) -> DataFrame:
    """Merge each frame list's pages into a single range string, such as ``0-4,7,9-10``."""
    first, last = F.col("first"), F.col("last")
    range_text = F.concat_ws("-", first, F.nullif(last, first))
    runs = merge_intervals(
        pages.select(*_FRAME_LIST_KEY, F.inline("runs")), _FRAME_LIST_KEY, 1, {}
    )
    formatted_pages = runs.groupBy(
        *_FRAME_LIST_KEY, frame_block("first").alias("page")
    ).agg(
        F.sum(last - first + 1).alias("frame_count"),
        concat_ordered(range_text, first, ",").alias("frame_ranges"),
    )
    return concat_pages(formatted_pages, "frame_ranges")


class MinuteCounts:
    """Frame and motion counts per camera and minute of event time.

    Attributes:
        counts: Counts of frames whose ``ts`` is within ``allowed_delay`` of ``received_at``.
        untimely: All other frames, including those with a null ``ts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = MAX_ALLOWED_DELAY,
    ):
        self._allowed_delay = allowed_delay
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "camera_id bigint, minute_start timestamp, frame_count bigint, moving_frames bigint,"
            " kept_contours bigint",
            ["camera_id", "minute_start"],
        )
        self.untimely = AppendTable(
            spark,
            f"{folder}/untimely",
            "camera_id bigint, frame_no bigint, delivery_id bigint, ts timestamp,"
            " received_at timestamp, contours_len int, is_movement_present boolean",
        )

    def start(self, flags: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start updating both tables. Past counts are kept in the table, not in streaming state."""
        minute = clock.time_bucket_start("ts", timedelta(minutes=1))
        delay = F.abs(F.unix_micros("received_at") - F.unix_micros("ts"))
        is_on_time = delay <= clock.micros(self._allowed_delay)
        frames = flags.withColumn("minute_start", F.when(is_on_time, minute))
        return sinks.start_batches(frames, self._add, checkpoint)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        minute = F.col("minute_start")
        frames, metrics = materialize_with_metrics(
            batch, earliest=F.unix_micros(F.min(minute))
        )
        self.untimely.append(frames.filter(minute.isNull()), batch_id)

        keys = self.counts.keys
        batch_counts = (
            frames.filter(minute.isNotNull()).groupBy(*keys).agg(*_count_aggregates())
        )
        recent_counts = self.counts.read().filter(
            minute >= clock.timestamp_literal(metrics["earliest"])
        )
        combined = batch_counts.unionByName(
            recent_counts.join(batch_counts, keys, "left_semi")
        )
        updated_counts = combined.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        self.counts.upsert(updated_counts, batch_id)


class OutageMonitor:
    """Tracks periods in which a camera sent no data for longer than ``tolerance``.

    The current time is the latest ``received_at`` across all cameras, never the wall clock. The
    table stores every closed outage and, for each camera, the open gap since its last delivery.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: timedelta = OUTAGE_THRESHOLD
    ):
        self._tolerance = tolerance
        self._silences = KeyedTable(
            spark,
            folder,
            "camera_id bigint, silent_from timestamp, resumed_at timestamp, silent_seconds double",
            ["camera_id", "resumed_at"],
        )

    def start(self, deliveries: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start monitoring deliveries, valid or not. They must arrive in ``received_at`` order."""
        heartbeats = deliveries.select("camera_id", "received_at")
        return sinks.start_batches(heartbeats, self._add, checkpoint)

    def read(self) -> DataFrame:
        """Return all outages so far. ``resumed_at`` is null for ongoing outages."""
        return self._silences.read().filter(self._is_outage())

    def _is_outage(self) -> Column:
        return F.col("silent_seconds") > self._tolerance.total_seconds()

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert newly closed outages and each camera's open gap.

        An outage cannot fit inside a time bucket of length ``tolerance``, so only the first and
        last timestamps of each bucket are needed.
        """
        open_gaps = self._silences.read().filter(F.col("resumed_at").isNull())
        heartbeats = batch.union(open_gaps.select("camera_id", "silent_from"))
        bucket = clock.time_bucket_index("received_at", self._tolerance).alias("slot")
        bounds = [
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        ]
        buckets, metrics = materialize_with_metrics(
            heartbeats.groupBy("camera_id", bucket).agg(*bounds),
            now=F.unix_micros(F.max("last")),
        )

        last_seen = running_max(F.col("last"))
        closed_gaps = with_running_aggregates(
            buckets, ["camera_id"], ["slot"], frame_block("slot"), silent_from=last_seen
        ).select("camera_id", "silent_from", F.col("first").alias("resumed_at"))
        current_gaps = buckets.groupBy("camera_id").agg(
            F.max("last").alias("silent_from")
        )
        gap_end = F.coalesce("resumed_at", clock.timestamp_literal(metrics["now"]))
        gaps = (
            closed_gaps.unionByName(current_gaps, allowMissingColumns=True)
            .withColumn(
                "silent_seconds",
                (F.unix_micros(gap_end) - F.unix_micros("silent_from")) / 1e6,
            )
            .filter(F.col("resumed_at").isNull() | self._is_outage())
        )
        self._silences.upsert(gaps, batch_id)


def _count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("frame_count"),
        F.count_if("is_movement_present").alias("moving_frames"),
        F.sum("contours_len").alias("kept_contours"),
    ]


def _consecutive_ranges(numbers: Column) -> Column:
    starts = F.filter(
        numbers, lambda number, i: is_false_or_null(F.get(numbers, i - 1) == number - 1)
    )
    ends = F.filter(
        numbers, lambda number, i: is_false_or_null(F.get(numbers, i + 1) - 1 == number)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )
