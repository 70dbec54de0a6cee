"""Check jobs with no SQL equivalent against naive Python reference implementations."""

import json
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pytest

from stillwatch.operators.stopped import detect_stopped_objects
from stillwatch.plans import detection, feed_streams, masks, pictures, tracking
from stillwatch.plans.spool import frame_decode
from stillwatch.sources.tables import read_table
from tests import naive
from tests.compare import assert_rows_equal, run_and_check_schema, sha256
from tests.fleet import SECOND, to_dicts, read_rows

DETECTION_COLUMNS = ["contours", "contours_len", "is_movement_present", "boxes"]
LATE_FIELDS = {"status": "late"} | dict.fromkeys(DETECTION_COLUMNS)


@pytest.fixture(scope="session")
def frames(tables):
    return naive.deduplicate_deliveries(read_rows(tables, "frames"), naive.has_image)


@pytest.fixture(scope="session")
def detections(frames):
    return naive.detect(frames)


@pytest.fixture(scope="session")
def captures(tables):
    return naive.deduplicate_captures(read_rows(tables, "captures"))


@pytest.fixture(scope="session")
def streamed_files(tables):
    return expected_stream_output(
        naive.parse_spool_files(read_rows(tables, "spool_files"))
    )


@pytest.fixture(scope="session")
def uploaded_masks(tables):
    rows = naive.deduplicate_deliveries(read_rows(tables, "edge_masks"), naive.has_mask)
    return [
        r | {"mask": np.frombuffer(r["mask"], np.uint8).reshape(r["mask_shape"])}
        for r in rows
    ]


def expected_stream_output(arrivals):
    on_time, late = naive.split_late_frames(arrivals)
    return naive.detect(on_time) + [row | LATE_FIELDS for row in late]


def as_record(row):
    dtype = None if row["contours"] is None else "<i4" if row["contours"] else "uint8"
    return row | {"contours_dtype": dtype, "unknown": ""}


def add_message(row):
    label = "Movement Noticed" if row["contours_len"] else "No movements Noticed"
    return row | {"message": f"[{row['frame_no']}] {label}: {row['contours_len']}"}


def sort_captures(captures):
    return sorted(captures, key=lambda row: (row["ts"], row["capture_id"]))


@pytest.mark.parametrize(
    "job, compute",
    [
        (pictures.frame_resize, lambda image: naive.resize(image, 640, 480)),
        (pictures.frame_blur, lambda image: naive.blur(naive.gray(image))),
        (pictures.frame_preprocess, naive.prepare),
    ],
)
def test_image_preprocessing(spark, tables, frames, job, compute):
    def expected_row(row):
        image = compute(naive.picture(row))
        size = {
            "frame_shape": image.shape,
            "height": image.shape[0],
            "width": image.shape[1],
        }
        stats = {
            "pixel_min": image.min(),
            "pixel_max": image.max(),
            "pixel_sum": image.sum(),
        }
        return row | size | stats | {"pixel_sha256": sha256(image)}

    assert_rows_equal(
        run_and_check_schema(job, spark, tables), map(expected_row, frames)
    )


def test_batch_detection(spark, tables, detections):
    assert_rows_equal(
        run_and_check_schema(detection.motion_detect_batch, spark, tables), detections
    )


def test_detection_across_counter_restarts(spark, tables):
    valid_rows = naive.filter_valid_rows(read_rows(tables, "frames"), naive.has_image)
    expected = {}
    for rows in naive.group_by_camera(
        {row["delivery_id"]: row for row in valid_rows}.values()
    ).values():
        rows = list(naive.assign_epochs(rows))
        expected |= {
            row["delivery_id"]: row | LATE_FIELDS | {"status": "duplicate"}
            for row in rows
        }
        for epoch_no in {row["epoch_no"] for row in rows}:
            epoch_rows = [row for row in rows if row["epoch_no"] == epoch_no]
            epoch_detections = naive.detect(
                naive.deduplicate_deliveries(epoch_rows, naive.has_image)
            )
            expected |= {row["delivery_id"]: row for row in epoch_detections}
    assert_rows_equal(
        run_and_check_schema(detection.counter_restart_epochs, spark, tables),
        expected.values(),
    )


def test_stopped_objects_are_independent_of_chunk_size(spark, tables):
    rows_by_view, expected = defaultdict(list), []
    for row in naive.deduplicate_deliveries(
        read_rows(tables, "long_frames"), naive.has_image
    ):
        rows_by_view[row["camera_id"], *row["frame_shape"][:2]].append(row)
    for (camera_id, height, width), rows in rows_by_view.items():
        view_offset = len(expected)
        for voxels in naive.find_stopped_objects(
            [naive.gray(naive.picture(row)) for row in rows]
        ):
            pixel_counts = Counter(
                rows[frame_index]["frame_no"] for frame_index, _, _ in voxels
            )
            if max(pixel_counts.values()) * 307200 >= 2000 * height * width:
                expected.append(
                    {"camera_id": camera_id, "height": height, "width": width}
                    | {
                        "object_no": len(expected) - view_offset,
                        "frame_count": len(pixel_counts),
                    }
                    | {
                        "first_frame_no": min(pixel_counts),
                        "last_frame_no": max(pixel_counts),
                    }
                    | {"peak_pixels": max(pixel_counts.values())}
                    | dict(zip("xywh", naive.box([(x, y) for _, y, x in voxels])))
                )
    assert_rows_equal(
        run_and_check_schema(pictures.stopped_objects, spark, tables), expected
    )
    assert_rows_equal(
        detect_stopped_objects(
            read_table(spark, tables, "long_frames"), chunk_pixels=1
        ),
        expected,
    )


def test_flat_records(spark, tables, detections):
    assert_rows_equal(
        run_and_check_schema(detection.result_flatten, spark, tables),
        map(as_record, detections),
    )


def test_nested_records(spark, tables, detections):
    rows = to_dicts(run_and_check_schema(detection.frame_result_record, spark, tables))
    records_by_key = {
        (row["camera_id"], row["frame_no"]): json.loads(row["record"]) for row in rows
    }
    assert len(rows) == len(detections)
    for row in map(as_record, detections):
        record = records_by_key[row["camera_id"], row["frame_no"]]
        assert record | {"contours": naive.outlines_of(record)} == {
            **{name: row[name] for name in record},
            "frame": sha256(row["frame"]),
        }
        assert len(record) == 9


def test_foreground_masks(spark, tables, detections):
    def with_counts(row):
        mask = row["mask"]
        foreground = (mask == 255).sum()
        shadow = (mask == 127).sum()
        return row | {"foreground_pixels": foreground, "shadow_pixels": shadow}

    assert_rows_equal(
        run_and_check_schema(detection.foreground_mask, spark, tables),
        map(with_counts, detections),
    )


def test_annotation(spark, tables, detections):
    def expected_row(row):
        image, painted_pixels = naive.annotate(naive.picture(row), row["boxes"])
        return row | {
            "box_count": len(row["boxes"]),
            "painted_pixels": painted_pixels,
            "pixel": image,
        }

    assert_rows_equal(
        run_and_check_schema(detection.frame_annotate, spark, tables),
        map(expected_row, detections),
    )


def test_crops(spark, tables, detections):
    expected = []
    for row in detections:
        scale_y = Fraction(row["frame_shape"][0], 480)
        scale_x = Fraction(row["frame_shape"][1], 640)
        for box_no, (x, y, w, h) in enumerate(row["boxes"]):
            left, top = floor(x * scale_x), floor(y * scale_y)
            crop = naive.picture(row)[
                top : ceil((y + h) * scale_y), left : ceil((x + w) * scale_x)
            ]
            bounds = {
                "crop_x": left,
                "crop_y": top,
                "crop_w": crop.shape[1],
                "crop_h": len(crop),
            }
            expected.append(row | bounds | {"box_no": box_no, "crop": crop})
    assert_rows_equal(
        run_and_check_schema(detection.motion_crops, spark, tables), expected
    )


def test_clips(spark, tables, detections):
    expected = []
    for camera_id, rows in naive.group_by_camera(detections).items():
        intervals = []
        for frame_no in (row["frame_no"] for row in rows if row["is_movement_present"]):
            if not intervals or frame_no - intervals[-1][1] > 8:
                intervals.append([frame_no, frame_no])
            intervals[-1][1] = frame_no
        for clip_no, (first, last) in enumerate(intervals):
            clip = [row for row in rows if first - 4 <= row["frame_no"] <= last + 4]
            expected.append(
                {
                    "camera_id": camera_id,
                    "clip_no": clip_no,
                    "first_frame_no": clip[0]["frame_no"],
                    "last_frame_no": clip[-1]["frame_no"],
                    "frame_count": len(clip),
                    "moving_frames": sum(row["is_movement_present"] for row in clip),
                    "pixel_bytes": sum(len(row["frame"]) for row in clip),
                }
            )
    assert_rows_equal(
        run_and_check_schema(detection.motion_clip_export, spark, tables), expected
    )


def test_backfill(spark, tables, frames, detections):
    on_time, late = naive.split_late_frames(
        sorted(frames, key=lambda row: row["delivery_id"])
    )
    initial_detections = {row["delivery_id"]: row for row in naive.detect(on_time)}

    def expected_row(row):
        old_row = initial_detections.get(row["delivery_id"])
        if old_row is None:
            return row | {"old_contours_len": None, "outcome": "inserted"}
        is_unchanged = all(
            old_row[name] == row[name] for name in ("status", "contours_len")
        )
        outcome = "same" if is_unchanged else "updated"
        return row | {"old_contours_len": old_row["contours_len"], "outcome": outcome}

    assert late
    result = run_and_check_schema(detection.motion_backfill_upsert, spark, tables)
    assert_rows_equal(result, map(expected_row, detections))


def test_live_report(spark, tables, captures):
    capture_detections = naive.detect(
        naive.assign_frame_numbers(sort_captures(captures))
    )
    expected = [
        add_message(row) for row in capture_detections if row["is_movement_present"]
    ]
    assert_rows_equal(
        run_and_check_schema(detection.live_motion_report, spark, tables), expected
    )


def test_spool_replay(spark, tables):
    files = [
        row | {"name_no": int(match[1])}
        for row in naive.parse_spool_files(read_rows(tables, "spool_files"))
        if (match := re.match("([0-9]{1,18})(_|$)", row["path"].rpartition("/")[2]))
    ]
    files.sort(key=lambda row: (row["name_no"], row["path"].encode()))

    def expected_row(row):
        annotated, _ = naive.annotate(naive.picture(row), row["boxes"])
        return add_message(row) | {"replay_no": row["position"], "annotated": annotated}

    result = run_and_check_schema(detection.spool_replay_detect, spark, tables)
    assert_rows_equal(result, map(expected_row, naive.detect(files)))


def test_throttled_capture_totals(spark, tables, captures):
    last_sampled_ts, sampled_rows = {}, []
    for row in captures:
        if row["ts"] >= last_sampled_ts.get(row["camera_id"], -np.inf) + SECOND // 2:
            last_sampled_ts[row["camera_id"]] = row["ts"]
            sampled_rows.append(row)

    expected = []
    for camera_id, rows in naive.group_by_camera(naive.detect(sampled_rows)).items():
        motion_timestamps = [row["ts"] for row in rows if row["is_movement_present"]]
        expected.append(
            {
                "camera_id": camera_id,
                "frame_count": len(rows),
                "warmup_frames": min(len(rows), 4),
                "moving_frames": len(motion_timestamps),
                "kept_contours": sum(row["contours_len"] for row in rows),
                "first_motion_ts": min(motion_timestamps, default=None),
                "last_motion_ts": max(motion_timestamps, default=None),
            }
        )
    assert_rows_equal(
        run_and_check_schema(feed_streams.sampled_motion_stream, spark, tables),
        expected,
    )


def test_reordering(spark, tables):
    valid_rows = naive.filter_valid_rows(read_rows(tables, "frames"), naive.has_image)
    arrivals = {row["delivery_id"]: row for row in valid_rows}
    expected = []
    for rows in naive.group_by_camera(
        arrivals[key] for key in sorted(arrivals)
    ).values():
        buffer, released = {}, []
        for row in rows:
            if row["frame_no"] in buffer or any(
                r["frame_no"] >= row["frame_no"] for r in released
            ):
                expected.append(row | {"outcome": "dropped", "release_no": None})
                continue
            buffer[row["frame_no"]] = row
            if len(buffer) > 8:
                released.append(buffer.pop(min(buffer)))
        released += [buffer[frame_no] for frame_no in sorted(buffer)]
        expected += [
            r | {"outcome": "released", "release_no": n} for n, r in enumerate(released)
        ]
    assert_rows_equal(
        run_and_check_schema(feed_streams.frame_reorder_stream, spark, tables), expected
    )


def test_mask_contours(spark, tables, uploaded_masks):
    expected = [
        row | {"contour_no": contour_no, "point_count": len(points), "points": points}
        for row in uploaded_masks
        for contour_no, points in enumerate(naive.trace(row["mask"]))
    ]
    assert_rows_equal(
        run_and_check_schema(masks.mask_contours, spark, tables), expected
    )


def test_mask_motion(spark, tables, uploaded_masks):
    def expected_row(row):
        solid_mask = np.where(row["mask"] == 127, 0, row["mask"])
        contours = naive.find_contours_by_min_area(row["mask"])
        solid_contours = naive.find_contours_by_min_area(solid_mask)
        return row | {
            "foreground_pixels": (solid_mask > 0).sum(),
            "shadow_pixels": (row["mask"] == 127).sum(),
            "contours_len": len(contours),
            "is_movement_present": bool(contours),
            "boxes": [naive.box(points) for points in contours],
            "solid_contours_len": len(solid_contours),
            "shadow_alarm": bool(contours) and not solid_contours,
        }

    assert_rows_equal(
        run_and_check_schema(masks.mask_motion_detect, spark, tables),
        map(expected_row, uploaded_masks),
    )


def test_activity_maps(spark, tables, uploaded_masks):
    masks_by_view = defaultdict(list)
    for row in uploaded_masks:
        masks_by_view[row["camera_id"], *row["mask_shape"]].append(row["mask"] > 0)
    expected = []
    for (camera_id, height, width), stack in masks_by_view.items():
        counts = np.sum(stack, axis=0)
        peak_y, peak_x = np.argwhere(counts == counts.max())[0]
        expected.append(
            {
                "camera_id": camera_id,
                "height": height,
                "width": width,
                "mask_count": len(stack),
            }
            | {"count_sum": counts.sum(), "active_pixels": (counts > 0).sum()}
            | {"restless_pixels": (counts > len(stack) / 2).sum()}
            | {"peak_count": counts.max(), "peak_x": peak_x, "peak_y": peak_y}
        )
    assert_rows_equal(
        run_and_check_schema(masks.mask_activity_map, spark, tables), expected
    )


def test_box_merging(spark, tables):
    expected = []
    for row in naive.deduplicate_deliveries(
        read_rows(tables, "edge_contours"), naive.has_outlines
    ):
        contours = enumerate(naive.outlines_of(row))
        boxes = [
            (contour_no, *naive.box(p), 1)
            for contour_no, p in contours
            if naive.area(p) >= 2000
        ]
        columns = ["first_contour_no", "x", "y", "w", "h", "members"]
        expected += [
            row | dict(zip(columns, merged)) for merged in naive.merge_boxes(boxes)
        ]
    assert_rows_equal(run_and_check_schema(tracking.box_merge, spark, tables), expected)
