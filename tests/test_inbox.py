"""Tests for services that read a spool written by an external producer. All files are synthetic."""

import os
from pathlib import Path

import numpy as np
import pytest

from stillwatch import DetectionSettings
from stillwatch.runtime import running
from stillwatch.sources import spool
from stillwatch.sources.stored import AppendTable
from stillwatch.streaming.inbox import DetectionService, SpoolIngestor
from tests import fleet


@pytest.fixture
def folder(spark):
    return spool.new_spool(spark)


def write_external_file(folder, name, content):
    """Simulate an external producer writing to a store where all files get the same mtime."""
    path = Path(folder.removeprefix("file:"), name)
    path.write_bytes(content)
    os.utime(path, (1, 1))


def read_remaining_files(folder):
    return {
        path.name: path.read_bytes()
        for path in Path(folder.removeprefix("file:")).iterdir()
    }


def run(spark, service):
    with running(spark, service.start) as process_available:
        process_available()
    return service


def stored(ingestor):
    return sorted(ingestor.stored.read().select("path", "content").collect())


@pytest.mark.parametrize(
    "options, left", [({}, {"a": b"x"}), ({"remove_processed": True}, {})]
)
def test_ingestor_removes_files_only_when_enabled_and_after_commit(
    spark, folder, tmp_path, crash_after, options, left
):
    write_external_file(folder, "a", b"x")
    ingestor = SpoolIngestor(spark, folder, str(tmp_path), **options)
    with crash_after(AppendTable, "append"):
        run(spark, ingestor)
    assert (stored(ingestor), read_remaining_files(folder)) == (
        [("a", b"x")],
        {"a": b"x"},
    )
    ingestor = run(spark, SpoolIngestor(spark, folder, str(tmp_path), **options))
    assert (stored(ingestor), read_remaining_files(folder)) == ([("a", b"x")], left)


def test_reused_filename_with_new_content_is_ingested_after_crash_recovery(
    spark, folder, tmp_path, monkeypatch
):
    original_remove = spool.remove_files
    ingestor_args = (spark, folder, str(tmp_path), True)

    def remove_then_crash(*args):
        original_remove(*args)
        raise ConnectionError

    write_external_file(folder, "a", b"x")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spool, "remove_files", remove_then_crash)
        run(spark, SpoolIngestor(*ingestor_args))
    write_external_file(folder, "a", b"y")
    write_external_file(folder, "b", b"z")
    assert stored(run(spark, SpoolIngestor(*ingestor_args))) == [
        ("a", b"x"),
        ("a", b"y"),
        ("b", b"z"),
    ]
    assert read_remaining_files(folder) == {}


def test_running_ingestor_picks_up_new_files_and_retains_one_listing(
    spark, folder, tmp_path
):
    ingestor = SpoolIngestor(spark, folder, str(tmp_path))
    query = ingestor.start()
    for name in "ab":
        write_external_file(folder, name, b"x")
        assert query.awaitTermination(0.1) is False
    query.stop()
    assert query.awaitTermination() is True
    assert stored(ingestor) == [("a", b"x"), ("b", b"x")]
    assert len(list((tmp_path / "checkpoint" / "polls").iterdir())) == 1


@pytest.mark.parametrize("service", [SpoolIngestor, DetectionService])
def test_remove_processed_is_rejected_for_unmanaged_directory(spark, tmp_path, service):
    with pytest.raises(ValueError, match="only from a spool made by"):
        service(spark, f"{tmp_path}/spool", f"{tmp_path}/home", remove_processed=True)


def test_service_preserves_order_and_background_state_with_identical_mtimes(
    spark, folder, tmp_path
):
    settings = DetectionSettings(width=8, height=8, blur_size=1, min_area=2)
    options = {"settings": settings, "max_files": 5, "remove_processed": True}
    frames = fleet.make_recording(
        np.full((8, 8), 200 if no == 11 else 50) for no in range(12)
    )
    write_external_file(folder, "note 12:30", b"not a frame")
    write_external_file(folder, ".lock", b"x")
    for batch in frames[:3], frames[3:]:
        for row in batch:
            write_external_file(
                folder, f"{row['frame_no']}_data.frame", fleet.envelope_of(row)
            )
        service = run(spark, DetectionService(spark, folder, str(tmp_path), **options))

    results = service.results.read().orderBy("frame_no").collect()
    assert [row.status for row in results] == ["warmup"] * 4 + ["ok"] * 8
    assert [row.frame_no for row in results if row.is_movement_present] == [11]
    quarantined = service.quarantine.read().select("path", "content", "error").collect()
    assert (quarantined, read_remaining_files(folder)) == (
        [("note 12:30", b"not a frame", "tag")],
        {".lock": b"x"},
    )
