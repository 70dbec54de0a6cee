import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch import Background, DetectionSettings
from stillwatch.kernels.background import RandomUpdateBackground
from stillwatch.operators import backfill, footage, lookups, recordings
from stillwatch.operators.detection import detect_motion
from stillwatch.plans import detection as jobs
from stillwatch.runtime import cores
from tests import fleet, naive
from tests.compare import run_and_check_schema

TINY_SETTINGS = DetectionSettings(width=16, height=8, blur_size=1, min_area=2)
NAIVE_TINY_SETTINGS = {"width": 16, "height": 8, "half": [4096], "min_area": 2}


def make_scene(x=0, size=0, value=220):
    image = np.full((480, 640), 100)
    image[200 : 200 + size, x : x + size] = value
    return image


def make_long_recording(num_frames, camera_id=1):
    """Build a recording with gaps of varying size in its frame numbers."""
    rows = fleet.make_recording(
        fleet.make_flickering_frames(num_frames, 8, 16, 1), camera_id
    )
    rng, frame_no = random.Random(1), 0
    for row in rows:
        frame_no += rng.choice([1] * 40 + [2, 64, 2**20])
        row["frame_no"] = frame_no
    return rows


def get_sorted_masks(detections):
    return sorted(
        (row["frame_no"], row["position"], bytes(row["mask"])) for row in detections
    )


def test_detects_motion_in_typical_scenes(spark):
    background = [make_scene()] * 8
    scenes = {
        1: background + [make_scene()] * 6,
        2: background + [make_scene(130 * step, 100) for step in range(4)],
        3: background + [make_scene(50, 100)] * 6,
        4: background + [make_scene(50, 10)],
        5: background + [make_scene(50, 100, value=60)],
    }
    rows = [
        row
        for camera, images in scenes.items()
        for row in fleet.make_recording(images, camera)
    ]
    actual = (
        detect_motion(fleet.table(spark, "frames", rows), with_mask=True)
        .drop("mask")
        .collect()
    )
    moving = {
        (row.camera_id, row.frame_no): row for row in actual if row.is_movement_present
    }

    assert sorted(moving) == [
        *((camera, no) for camera in (2, 3) for no in range(8, 12)),
        (5, 8),
    ]
    assert {row.contours_len for row in moving.values()} == {1}
    assert moving[5, 8].foreground_pixels == 0 < moving[5, 8].shadow_pixels
    assert all((row.status == "warmup") == (row.frame_no < 4) for row in actual)


def test_warmup_suppression_can_be_disabled(spark):
    frames_df = fleet.table(
        spark, "frames", fleet.make_recording([np.full((8, 16), 9)] * 6)
    )
    settings = replace(TINY_SETTINGS, suppress_warmup=False)
    actual = detect_motion(frames_df, settings).orderBy("frame_no").collect()
    assert [row.boxes for row in actual] == [[(0, 0, 16, 8)]] * 4 + [[], []]


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_long_recording_is_partitioned_evenly_and_matches_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_long_recording(2500)
    conflicts = [
        row | {"delivery_id": 9000 + row["delivery_id"], "frame": bytes(384)}
        for row in rows[::7]
    ]
    frames_df = fleet.table(spark, "frames", conflicts + rows[::-1] + rows[::5])
    detections_df = detect_motion(frames_df, TINY_SETTINGS, with_mask=True)
    actual = detections_df.withColumn("task", F.spark_partition_id()).collect()

    assert get_sorted_masks(actual) == get_sorted_masks(
        naive.detect(rows, **NAIVE_TINY_SETTINGS)
    )
    assert max(Counter(row.task for row in actual).values()) < 2500 / cores(spark) + 64


@pytest.mark.parametrize("carry, early_stages", [([], 1), (["frame"], 0)])
def test_large_frames_are_preprocessed_before_shuffle(
    spark, capsys, carry, early_stages
):
    rows = make_long_recording(400)
    for index, row in enumerate(rows):
        row["frame_no"] = 64 * index
    frames_df = fleet.table(spark, "frames", rows).repartition(2 * cores(spark))
    detections_df = detect_motion(frames_df, TINY_SETTINGS, carry, with_mask=True)
    detections_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == early_stages
    assert get_sorted_masks(detections_df.collect()) == get_sorted_masks(
        naive.detect(rows, **NAIVE_TINY_SETTINGS)
    )


def test_hot_key_is_deduplicated_before_detection(spark):
    rows = make_long_recording(20)
    duplicates = [rows[9] | {"delivery_id": 9 + n % 2 * 100} for n in range(1000)]
    frames_df = fleet.table(spark, "frames", duplicates + rows)
    assert recordings.index_by_frame_no(frames_df).frames.count() == 20
    actual = detect_motion(frames_df, TINY_SETTINGS, with_mask=True).collect()
    assert get_sorted_masks(actual) == get_sorted_masks(
        naive.detect(rows, **NAIVE_TINY_SETTINGS)
    )


def test_partitioned_random_update_background_matches_sequential_run(spark):
    rows = make_long_recording(6000, camera_id=-7)
    model = RandomUpdateBackground(128, seed=-7)
    settings = replace(
        TINY_SETTINGS, background=Background.RENEWING, suppress_warmup=False
    )
    actual = detect_motion(
        fleet.table(spark, "frames", rows), settings, with_mask=True
    ).collect()
    expected = [
        row
        | {
            "position": t,
            "mask": model.apply(t, naive.gray(naive.picture(row)).ravel()),
        }
        for t, row in enumerate(rows)
    ]
    assert get_sorted_masks(actual) == get_sorted_masks(expected)


def test_adaptive_background_detects_stopped_object_for_longer(spark, tmp_path):
    images = [make_scene()[::20, ::20]] * 60 + [make_scene(200, 160)[::20, ::20]] * 12
    tables = fleet.write_tables(tmp_path, frames=fleet.make_recording(images))

    def get_motion_frame_numbers(job):
        rows = (
            run_and_check_schema(job, spark, tables)
            .filter("is_movement_present")
            .collect()
        )
        return sorted(row.frame_no for row in rows)

    assert get_motion_frame_numbers(jobs.motion_detect_batch) == list(range(60, 64))
    assert get_motion_frame_numbers(jobs.adaptive_background_masks) == list(
        range(60, 72)
    )


def test_backfill_writes_only_rows_affected_by_late_frames(spark, tmp_path):
    rows = make_long_recording(1600)
    unchanged_rows = fleet.make_recording(
        fleet.make_flickering_frames(9, 8, 16, 2), 2, first_id=5000
    )
    new_camera_rows = fleet.make_recording(
        fleet.make_flickering_frames(6, 8, 16, 3), 3, first_id=6000
    )
    table = backfill.open_detections_table(spark, str(tmp_path))
    on_time_df = fleet.table(
        spark, "frames", rows[:1100] + rows[1102:] + unchanged_rows
    )
    backfill.store_detections(table, on_time_df, TINY_SETTINGS)
    all_frames_df = fleet.table(
        spark, "frames", rows + unchanged_rows + new_camera_rows
    )
    backfill.backfill(table, all_frames_df, TINY_SETTINGS)
    backfill.backfill(table, all_frames_df, TINY_SETTINGS)

    def to_sorted_tuples(results, get_contours):
        return sorted(
            (r["camera_id"], r["frame_no"], r["status"], get_contours(r))
            for r in results
        )

    reference = naive.detect(
        rows + unchanged_rows + new_camera_rows, **NAIVE_TINY_SETTINGS
    )
    expected = to_sorted_tuples(reference, lambda row: row["contours"])
    assert to_sorted_tuples(fleet.to_dicts(table.read()), naive.outlines_of) == expected
    _, backfill_commit = sorted(tmp_path.glob("commit=*"))
    min_frame_df = (
        spark.read.parquet(str(backfill_commit)).groupBy("camera_id").min("frame_no")
    )
    assert dict(min_frame_df.collect()) == {1: rows[1100]["frame_no"], 3: 0}


@pytest.mark.parametrize("scale, painted", [(1, 112), (2, 232)])
def test_boxes_are_scaled_to_frame_resolution(spark, scale, painted):
    frames_df = fleet.table(
        spark, "frames", fleet.make_recording([np.zeros((480 * scale, 640 * scale))])
    )
    boxes_df = frames_df.selectExpr(
        "*", "array(struct(10 AS x, 10 AS y, 20 AS w, 10 AS h)) AS boxes"
    )
    row = footage.annotate_frames(boxes_df).first()
    red_pixels = np.argwhere(
        np.frombuffer(row.annotated, np.uint8).reshape(row.frame_shape)
    )
    assert row.painted_pixels == len(red_pixels) == painted
    assert red_pixels[0].tolist() == [10 * scale, 10 * scale, 2]
    assert red_pixels[-1].tolist() == [20 * scale, 30 * scale, 2]


@pytest.mark.parametrize("folder", ["sample_tables", "large_tables", "awkward_tables"])
def test_screening_approximates_full_detection(spark, request, folder):
    tables = request.getfixturevalue(folder)
    full_df = run_and_check_schema(jobs.motion_detect_batch, spark, tables)
    screened_df = run_and_check_schema(jobs.motion_screen_fast, spark, tables)
    rows = full_df.join(
        screened_df, ["camera_id", "frame_no", "status"], "full"
    ).collect()
    assert not any(None in (row.is_movement_present, row.likely_motion) for row in rows)
    for expected in True, False:
        predictions = [
            row.likely_motion for row in rows if row.is_movement_present == expected
        ]
        assert predictions.count(not expected) <= 0.05 * len(predictions) + 2
