"""Tests for spool I/O and ingestion. All files and their adversarial names are synthetic."""

import numpy as np
import pytest
from stillwatch.operators import ingest, sequence
from stillwatch.sources import spool
from tests import fleet
from tests.fleet import SECOND, START_TS, envelope_of, make_file_row


def read_all_files(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def captures(count):
    rows = fleet.make_recording([np.full((2, 2), n) for n in range(count)])
    return [row | {"capture_id": row["delivery_id"]} for row in rows]


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["../out", "/rooted", "a//b", "_a/.b/c", "12:30", "%%41", "x._COPYING_"]
    names += ["é [1]%20*", "z.gz"]
    rows = [
        make_file_row(name, name.encode(), START_TS + n * 1000)
        for n, name in enumerate(names)
    ]
    hidden_rows = [
        make_file_row(name, b"x") for name in ["a/.x", "_metadata", "_a=b", "a/.."]
    ]
    spool_dir = tmp_path / "my spool"
    files = fleet.table(
        spark, "spool_files", [*rows, *hidden_rows, make_file_row("empty", b"")]
    )
    spool.write_files(files, str(spool_dir))

    actual = fleet.to_dicts(
        spool.read_spool(spark, str(spool_dir)).orderBy("modification_time")
    )
    assert actual == rows
    assert list(tmp_path.iterdir()) == [spool_dir]


@pytest.mark.parametrize("entries_per_task", [1000, 1])
def test_reads_all_visible_files_from_external_writer(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(spool, "ENTRIES_PER_TASK", entries_per_task)
    names = [
        "note 12:30.txt",
        "_old/1_data.frame",
        ".a/b/_c/x._COPYING_",
        "%%41",
        "k=v/[*].gz",
    ]
    for name in [*names, "_old/.lock"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "loop").symlink_to(tmp_path)
    (tmp_path / "not UTF-8 \udcff").write_text("x")
    actual = spool.read_spool(spark, str(tmp_path)).select("path", "content").collect()
    assert dict(actual) == {name: name.encode() for name in names}


def test_replay_order_is_numeric_not_lexicographic(spark):
    names = ["10_a", "2_b", "02_a", "1", "-3_a", " 4_a", "٥_a", "1" * 19]
    files = fleet.table(
        spark, "spool_files", [make_file_row(f"7_x/{name}", b"x") for name in names]
    )
    ordered = sequence.assign_replay_order(files).orderBy("replay_no").collect()
    assert [row.path for row in ordered] == ["7_x/1", "7_x/02_a", "7_x/2_b", "7_x/10_a"]


def test_load_keeps_latest_file_and_quarantines_idempotently(spark, tmp_path):
    old, new = (
        envelope_of(fleet.make_recording([np.full((1, 1), value)])[0])
        for value in (1, 2)
    )
    first_batch = [
        make_file_row("b", old, START_TS),
        make_file_row("junk", b"junk"),
        make_file_row(".hidden", b"junk"),
    ]
    second_batch = [
        make_file_row("a", new, START_TS + SECOND),
        make_file_row("cut", new[:-1]),
    ]
    store = ingest.FrameStore(spark, str(tmp_path))
    for batch in first_batch, second_batch:
        store.load(fleet.table(spark, "spool_files", batch))
    snapshot = read_all_files(tmp_path)
    for batch in second_batch, first_batch:
        store.load(fleet.table(spark, "spool_files", batch))

    assert read_all_files(tmp_path) == snapshot
    assert store.frames.read().select("path", "frame").collect() == [("a", b"\2\2\2")]
    errors = dict(store.quarantine.read().select("path", "error").collect())
    assert errors == {"junk": "tag", "cut": "length"}
