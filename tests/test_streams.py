"""Tests for streaming job guarantees beyond final output: restarts, replays and auxiliary tables."""

import base64
import os
import random
import re
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stillwatch import Background, DetectionSettings, folders
from stillwatch.operators.detection import detect_motion
from stillwatch.runtime import materialize, running
from stillwatch.sources import spool
from stillwatch.sources.replay import UNLIMITED_FILES
from stillwatch.sources.stored import AppendTable, KeyedTable
from stillwatch.sources.tables import stream_table
from stillwatch.streaming import incidents, monitoring, pacing, sinks
from stillwatch.streaming.deliveries import flag_new_frames
from stillwatch.streaming.detection import MotionStream, SourceKind
from tests import fleet, naive
from tests.fleet import SECOND, START_TS, envelope_of, make_file_row, to_dicts

ODD_SIZE_SETTINGS = DetectionSettings(width=13, height=9, blur_size=1, min_area=2)


class FileStreamSource:
    """A file-based streaming source for one table, which tests append to incrementally."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._name = name
        self._folder = folder / "feed [1]"
        self._folder.mkdir()
        self.rows = stream_table(spark, str(folder / "feed*"), name, UNLIMITED_FILES)
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")

    def send(self, rows, *stages):
        df = fleet.table(self._spark, self._name, rows)
        df.coalesce(1).write.mode("append").parquet(str(self._folder))
        run(self._spark, *stages)


def run(spark, *stages):
    with running(spark, *stages) as process_available:
        process_available()


def make_motion_delivery(delivery_id, frame_no, seconds, camera_id=1, delay=0):
    row = fleet.make_delivery(
        delivery_id, camera_id, frame_no, contours=[fleet.make_rectangle(0, 0, 51, 41)]
    )
    return row | {
        "ts": START_TS + seconds * SECOND,
        "received_at": START_TS + (seconds + delay) * SECOND,
    }


def to_relative_seconds(df, *columns):
    timestamps = ([row[column] for column in columns] for row in to_dicts(df))
    return {tuple(ts and (ts - START_TS) // SECOND for ts in row) for row in timestamps}


@pytest.fixture(scope="module")
def arrivals():
    rows = fleet.make_recording(fleet.make_flickering_frames(150, 9, 13, 1))
    rows += fleet.make_recording(fleet.make_flickering_frames(7, 9, 13, 2), camera_id=2)
    rng = random.Random(1)
    return sorted(
        rows + rows[::9], key=lambda row: row["frame_no"] + rng.choice([0] * 9 + [70])
    )


def assert_processed_in_order(results_df, arrivals):
    on_time, late = naive.split_late_frames(arrivals)
    expected = naive.detect(on_time, min_area=2, width=13, height=9, half=[4096])
    actual = to_dicts(results_df)
    processed = [
        r | {"contours": naive.outlines_of(r)} for r in actual if r["status"] != "late"
    ]

    def normalize(rows):
        columns = ["camera_id", "frame_no", "status", "contours", "frame"]
        return sorted([row[column] for column in columns] for row in rows)

    assert normalize(processed) == normalize(expected)
    assert len(actual) - len(processed) == len(late) > 0


@pytest.mark.parametrize("stripes, max_files", [(1, 1000), (3, 45)])
def test_detection_is_unaffected_by_batch_size_stripe_count_or_crash(
    spark, tmp_path, arrivals, crash_after, stripes, max_files
):
    files = [
        make_file_row(str(n), envelope_of(row), START_TS + n * 1000)
        for n, row in enumerate(arrivals)
    ]
    spool.write_files(fleet.table(spark, "spool_files", files), f"{tmp_path}/spool")
    options = {
        "settings": ODD_SIZE_SETTINGS,
        "stripes": stripes,
        "max_files": max_files,
    }
    stream = MotionStream.watching(
        spark, SourceKind.FILES, f"{tmp_path}/spool", f"{tmp_path}/out", **options
    )
    start = partial(stream.start, f"{tmp_path}/checkpoint")
    with crash_after(AppendTable, "append"):
        run(spark, start)
    run(spark, start)
    assert_processed_in_order(stream.results.read(), arrivals)


@pytest.mark.parametrize("kind", [SourceKind.FILES, SourceKind.LINES])
@pytest.mark.parametrize("max_files", [1000, 100, 45])
def test_equal_modification_times_give_same_rows_at_any_batch_size(
    spark, tmp_path, arrivals, kind, max_files
):
    folder = tmp_path / "feed"
    payloads = list(enumerate(map(envelope_of, arrivals)))
    folder.mkdir()
    if kind == SourceKind.FILES:
        for n, content in payloads:
            (folder / f"{n:03}").write_bytes(content)
    else:
        rows = [
            {"line_id": n, "value": base64.b64encode(data).decode()}
            for n, data in payloads
        ]
        for n in range(4):
            pq.write_table(pa.Table.from_pylist(rows[n::4][::-1]), folder / str(n), 40)
    for path in folder.iterdir():
        os.utime(path, (1, 1))
    options = {"settings": ODD_SIZE_SETTINGS, "max_files": max_files, "console": False}
    stream = MotionStream.watching(
        spark, kind, str(folder), f"{tmp_path}/out", **options
    )
    run(spark, partial(stream.start, f"{tmp_path}/checkpoint"))
    assert_processed_in_order(stream.results.read(), arrivals)
    assert stream.results.read(0).count() == min(max_files, len(arrivals))


@pytest.mark.parametrize("kind, write", [("files", spool.write_frames)])
def test_multi_partition_export_has_no_late_frames(spark, tmp_path, kind, write):
    rows = fleet.make_recording(fleet.make_flickering_frames(120, 9, 13, 1))
    write(fleet.table(spark, "frames", rows).repartition(7), f"{tmp_path}/export")
    options = {"settings": ODD_SIZE_SETTINGS, "max_files": 70, "console": False}
    stream = MotionStream.watching(
        spark, kind, f"{tmp_path}/export", f"{tmp_path}/out", **options
    )
    run(spark, partial(stream.start, f"{tmp_path}/checkpoint"))
    status_counts = dict(stream.results.read().groupBy("status").count().collect())
    assert status_counts == {"warmup": 4, "ok": 116}


def test_detects_motion_from_text_files(spark, tmp_path, arrivals):
    (tmp_path / "feed").mkdir()
    for mtime, name, rows in (1, "b", arrivals[:80]), (2, "a", arrivals[80:]):
        path = tmp_path / "feed" / name
        # The status message is synthetic test data.
        lines = [b"# link up", *(base64.b64encode(envelope_of(row)) for row in rows)]
        path.write_bytes(b"\r\n".join(lines))
        os.utime(path, (mtime, mtime))
    stream = MotionStream.watching(
        spark,
        SourceKind.TEXT,
        f"{tmp_path}/feed",
        f"{tmp_path}/out",
        settings=ODD_SIZE_SETTINGS,
    )
    run(spark, partial(stream.start, f"{tmp_path}/checkpoint"))
    assert_processed_in_order(stream.results.read(), arrivals)


def test_rejects_stream_without_sink(spark, tmp_path):
    with pytest.raises(ValueError, match="results folder"):
        MotionStream.watching(spark, SourceKind.FILES, str(tmp_path), console=False)


def test_streaming_matches_batch_with_renewing_background(spark, tmp_path):
    settings = replace(ODD_SIZE_SETTINGS, background=Background.RENEWING)
    rows = fleet.make_recording(
        fleet.make_flickering_frames(90, 9, 13, 1), camera_id=-4
    )
    files = [
        make_file_row(str(n), envelope_of(row), START_TS + n * 1000)
        for n, row in enumerate(rows)
    ]
    spool.write_files(fleet.table(spark, "spool_files", files), f"{tmp_path}/spool")
    options = {"settings": settings, "stripes": 3, "max_files": 50}
    stream = MotionStream.watching(
        spark, SourceKind.FILES, f"{tmp_path}/spool", f"{tmp_path}/out", **options
    )
    run(spark, partial(stream.start, f"{tmp_path}/checkpoint"))

    batch_df = detect_motion(fleet.table(spark, "frames", rows), settings)
    streamed_df = stream.results.read().select(batch_df.columns)
    assert sorted(streamed_df.collect()) == sorted(batch_df.collect())


def test_rejects_checkpoint_with_different_stripe_count(spark, tmp_path, arrivals):
    def write_and_process(name, stripes):
        files_df = fleet.table(
            spark, "spool_files", [make_file_row(name, envelope_of(arrivals[0]))]
        )
        spool.write_files(files_df, f"{tmp_path}/spool")
        stream = MotionStream.watching(
            spark, "files", f"{tmp_path}/spool", stripes=stripes
        )
        run(spark, partial(stream.start, f"{tmp_path}/checkpoint"))

    write_and_process("a", stripes=2)
    with pytest.raises(StreamingQueryException, match="in stripes of 153600, not"):
        write_and_process("b", stripes=1)


def test_buffered_frames_and_pixels_persist_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "frames")
    buffer = pacing.ReorderBuffer(spark, source.output, capacity=2)
    start = partial(buffer.start, source.rows, source.checkpoint)
    rows = [
        fleet.make_delivery(
            delivery_id,
            1,
            frame_no,
            **fleet.make_image_fields(np.full((1, 1), frame_no)),
        )
        for delivery_id, frame_no in enumerate([5, 3, 4, 2, 5, 7, 6])
    ]
    source.send(rows[:3], start)
    assert [row.frame_no for row in buffer.released.read().collect()] == [3]
    source.send(rows[2:], start)
    buffer.flush(fleet.table(spark, "frames", rows))
    run(spark, start)

    released = buffer.released.read().orderBy("release_no").collect()
    assert [row.frame for row in released] == [
        bytes([frame_no] * 3) for frame_no in (3, 4, 5, 6, 7)
    ]
    dropped = buffer.outcomes.read().filter("outcome = 'dropped'").collect()
    assert sorted(row.delivery_id for row in dropped) == [3, 4]


def test_late_frame_merges_two_stored_sessions_exactly_once(
    spark, tmp_path, crash_after
):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    sessionizer = incidents.MotionSessionizer(spark, source.output)
    start = partial(sessionizer.start, flag_new_frames(source.rows), source.checkpoint)
    source.send(
        [
            make_motion_delivery(0, 0, 0),
            make_motion_delivery(1, 2, 10),
            make_motion_delivery(2, 3, 16),
        ],
        start,
    )
    assert to_relative_seconds(sessionizer.table.read(), "start_ts", "end_ts") == {
        (0, 0),
        (10, 10),
        (16, 16),
    }
    with crash_after(KeyedTable, "upsert"):
        source.send(
            [make_motion_delivery(3, 1, 5, delay=9000), make_motion_delivery(4, 2, 13)],
            start,
        )
    run(spark, start)
    assert to_relative_seconds(sessionizer.table.read(), "start_ts", "end_ts") == {
        (0, 10),
        (16, 16),
    }
    assert sorted(row.moving_frames for row in sessionizer.table.read().collect()) == [
        1,
        3,
    ]


def test_minute_counts_are_idempotent_and_quarantine_untimely_frames(
    spark, tmp_path, crash_after
):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    minute_counts = monitoring.MinuteCounts(spark, source.output)
    start = partial(
        minute_counts.start, flag_new_frames(source.rows), source.checkpoint
    )
    with crash_after(KeyedTable, "upsert"):
        untimely_rows = [
            make_motion_delivery(1, 1, 2, delay=61),
            make_motion_delivery(2, 2, 3) | {"ts": None},
        ]
        source.send([make_motion_delivery(0, 0, 1), *untimely_rows], start)
    source.send(
        [make_motion_delivery(3, 0, 1), make_motion_delivery(4, 3, 4, delay=-60)], start
    )
    assert [row.frame_count for row in minute_counts.counts.read().collect()] == [2]
    assert sorted(row.frame_no for row in minute_counts.untimely.read().collect()) == [
        1,
        2,
    ]


def test_outage_stays_open_until_camera_resumes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    monitor = monitoring.OutageMonitor(spark, source.output)
    start = partial(monitor.start, source.rows, source.checkpoint)
    source.send(
        [make_motion_delivery(0, 0, 1), make_motion_delivery(1, 0, 61, camera_id=2)],
        start,
    )
    assert monitor.read().isEmpty()
    source.send([make_motion_delivery(2, 1, 62, camera_id=2)], start)
    assert to_relative_seconds(monitor.read(), "silent_from", "resumed_at") == {
        (1, None)
    }
    source.send([make_motion_delivery(3, -1, 90)], start)
    assert to_relative_seconds(monitor.read(), "silent_from", "resumed_at") == {(1, 90)}


def test_micro_batch_cleans_up_intermediate_tables(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    batch_files = []

    def process_batch(batch_df, _):
        batch_files.extend(materialize(batch_df).inputFiles())

    source.send(
        [make_motion_delivery(0, 0, 1)],
        partial(sinks.start_batches, source.rows, process_batch, source.checkpoint),
    )
    non_batch_files = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert [folders.exists(spark, path) for path in batch_files + non_batch_files] == [
        False,
        True,
    ]


def test_load_metrics_are_upserted_by_batch_id(spark, tmp_path):
    metrics_table = sinks.open_load_metrics_table(spark, str(tmp_path))
    for batch_id, file_count in (0, 1), (1, 2), (1, 3):
        files_df = fleet.table(
            spark,
            "spool_files",
            [make_file_row(str(n), b"ab") for n in range(file_count)],
        )
        sinks.record_load_metrics(metrics_table, files_df, batch_id)
    assert sorted(metrics_table.read().drop("week_start").collect()) == [
        (0, 1, 2),
        (1, 3, 6),
    ]


def test_backlog_alerts_are_emitted_exactly_once_after_crash(
    spark, tmp_path, crash_after
):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    alerter = incidents.MotionAlerter(spark, source.output)
    start_collecting = partial(
        alerter.start_collecting, flag_new_frames(source.rows), f"{source.checkpoint}/a"
    )
    start_raising = partial(alerter.start_raising, f"{source.checkpoint}/b", max_rows=3)
    rows = [
        make_motion_delivery(n, n, seconds)
        for n, seconds in enumerate([0, 29, 30, 31, 10, 59, 60])
    ]
    source.send([*rows, make_motion_delivery(7, 0, 61, camera_id=2)], start_collecting)
    with crash_after(AppendTable, "append"):
        run(spark, start_raising)
    run(spark, start_raising)
    columns = "camera_id", "alert_no", "frame_no", "suppressed_before"
    batches = [
        sorted(alerter.table.read(batch_id).select(*columns).collect())
        for batch_id in range(3)
    ]
    assert batches == [[(1, 0, 0, 0), (1, 1, 2, 1)], [], [(1, 2, 6, 3), (2, 0, 0, 0)]]
    assert alerter.table.read().count() == 4


def test_batch_replay_is_idempotent_for_camera_status_and_frame_lists(
    spark, tmp_path, crash_after
):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    status_table = monitoring.open_status_table(spark, f"{source.output}/status")
    frame_lists_table = monitoring.open_frame_lists_table(
        spark, f"{source.output}/lists"
    )
    flagged_df = flag_new_frames(source.rows)
    stages = [
        partial(
            monitoring.start_camera_status,
            flagged_df,
            status_table,
            f"{source.checkpoint}/status",
        ),
        partial(
            monitoring.start_frame_lists,
            flagged_df,
            frame_lists_table,
            f"{source.checkpoint}/lists",
        ),
    ]
    source.send(
        [
            make_motion_delivery(0, 1, 1),
            make_motion_delivery(1, 3, 2),
            make_motion_delivery(2, 7, 3) | {"contours": []},
        ]
    )
    for start in stages:
        with crash_after(KeyedTable, "upsert"):
            run(spark, start)
    source.send([make_motion_delivery(3, 2, 4), make_motion_delivery(4, 3, 5)], *stages)
    assert status_table.read().drop("last_ts").collect() == [(1, 4, 3, 7, False, 3)]
    ranges = sorted(monitoring.frame_ranges(frame_lists_table.read()).collect())
    assert ranges == [(1, False, 1, "7"), (1, True, 3, "1-3")]


@pytest.mark.parametrize("is_keyed", [False, True])
def test_table_rejects_batches_from_different_checkpoint(spark, tmp_path, is_keyed):
    source = FileStreamSource(spark, tmp_path, "edge_contours")
    table_args = (spark, source.output, "frame_no bigint")
    write_batch = (
        KeyedTable(*table_args, ["frame_no"]).upsert
        if is_keyed
        else AppendTable(*table_args).append
    )
    source.send(
        [make_motion_delivery(0, 0, 1)],
        partial(sinks.start_batches, source.rows, write_batch, source.checkpoint),
    )
    with pytest.raises(
        StreamingQueryException, match="not written from this stream's checkpoint"
    ):
        run(
            spark,
            partial(
                sinks.start_batches, source.rows, write_batch, f"{tmp_path}/another"
            ),
        )
