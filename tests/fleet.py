"""Builders for small test tables. All cameras, images, reviews and corrupt files are synthetic.

Timestamps are epoch microseconds in both input and output rows.
"""

import base64
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SECOND = 1_000_000
# Sunday 2 November 2025, 03:59 UTC, in the hour that repeats when DST ends in the test time zone.
START_TS = 1_762_055_940 * SECOND

_TIMESTAMP = pa.timestamp("us", "UTC")
_ID, _SHAPE = pa.int64(), pa.list_(pa.int32())
_FRAME_KEY_FIELDS = {"camera_id": _ID, "frame_no": _ID}
_DELIVERY_FIELDS = {
    "delivery_id": _ID,
    **_FRAME_KEY_FIELDS,
    "ts": _TIMESTAMP,
    "received_at": _TIMESTAMP,
}
_IMAGE_FIELDS = {
    "frame": pa.binary(),
    "frame_shape": _SHAPE,
    "frame_dtype": pa.string(),
}
_POINT = pa.struct({"x": pa.int32(), "y": pa.int32()})
SCHEMAS = {
    "captures": {
        "capture_id": _ID,
        "camera_id": _ID,
        "ts": _TIMESTAMP,
        **_IMAGE_FIELDS,
    },
    "frames": {**_DELIVERY_FIELDS, **_IMAGE_FIELDS},
    "long_frames": {**_DELIVERY_FIELDS, **_IMAGE_FIELDS},
    "spool_files": {
        "path": pa.string(),
        "modification_time": _TIMESTAMP,
        "length": _ID,
        "content": pa.binary(),
    },
    "feed_lines": {"line_id": _ID, "value": pa.string()},
    "edge_masks": {**_DELIVERY_FIELDS, "mask": pa.binary(), "mask_shape": _SHAPE},
    "edge_contours": {**_DELIVERY_FIELDS, "contours": pa.list_(pa.list_(_POINT))},
    "frame_reviews": {
        "review_id": _ID,
        "camera_id": _ID,
        "frame_no": _ID,
        "reviewed_at": _TIMESTAMP,
        "real_motion": pa.bool_(),
        "subject": pa.string(),
    },
}

# Covers ids that lose precision as doubles and frame numbers near block boundaries.
_FIRST_FRAME_NO_BY_CAMERA = {-3: 0, 0: 95, 2**60 + 1: 4090, 8: 2**31 - 6, 5: 2**62 - 7}
_FIRST_ID = 2**55 + 1


def write_tables(folder, **rows):
    """Write every table as Parquet, empty if no rows are given for it, and return the folder."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def table(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows))


def read_rows(tables, name):
    return to_dicts(pq.read_table(f"{tables}/{name}.parquet"))


def to_dicts(result):
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    arrow = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in arrow.columns
    ]
    return pa.table(columns, arrow.column_names).to_pylist()


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def make_image_fields(image):
    image = np.asarray(image, np.uint8)
    image = image if image.ndim == 3 else np.stack([image] * 3, axis=-1)
    return {
        "frame": image.tobytes(),
        "frame_shape": list(image.shape),
        "frame_dtype": "|u1",
    }


def make_delivery(delivery_id, camera_id, frame_no, **fields):
    time = START_TS + delivery_id * SECOND // 2
    keys = {"delivery_id": delivery_id, "camera_id": camera_id, "frame_no": frame_no}
    return {**keys, "ts": time, "received_at": time, **fields}


def make_recording(images, camera_id=1, first_id=0):
    """Build one delivery per image, in order, with frame numbers starting at 0."""
    return [
        make_delivery(
            first_id + frame_no, camera_id, frame_no, **make_image_fields(image)
        )
        for frame_no, image in enumerate(images)
    ]


def make_rectangle(x, y, w, h):
    corners = [(x, y), (x, y + h - 1), (x + w - 1, y + h - 1), (x + w - 1, y)]
    return [{"x": x, "y": y} for x, y in corners]


def make_flickering_frames(count, height, width, seed):
    """Yield grayscale frames where all of the background model's history affects some pixels."""
    rng = np.random.default_rng(seed)
    frame = np.zeros((height, width), np.uint8)
    for _ in range(count):
        new_pixels = rng.choice(
            np.uint8([0, 19, 20, 39, 60, 120, 128, 240, 255]), frame.shape
        )
        frame = np.where(rng.random(frame.shape) < 0.4, new_pixels, frame)
        yield frame


def make_payload(header, pixels=b"", tag=b"FRM1"):
    header_bytes = (
        header
        if isinstance(header, bytes)
        else json.dumps(header, ensure_ascii=False).encode()
    )
    return tag + len(header_bytes).to_bytes(4) + header_bytes + pixels


def envelope_of(row):
    header = {name: row[name] for name in ("camera_id", "frame_no", "ts")}
    header |= {
        "note": "Süd 北",
        "shape": row["frame_shape"],
        "dtype": row["frame_dtype"],
    }
    return make_payload(header, row["frame"] or b"")


def make_file_row(path, content, time=START_TS):
    return {
        "path": path,
        "modification_time": time,
        "length": len(content),
        "content": content,
    }


def make_edge_case_rows(seed):
    """Build rows for every table, covering as many edge cases as fit in a few hundred rows."""
    rng = random.Random(seed)
    contours = _make_deliveries(rng, 90, _make_contours, _INVALID_CONTOURS)
    return {
        "captures": _make_captures(rng),
        "frames": _make_deliveries(rng, 16, _make_motion_frame, _INVALID_IMAGES),
        "spool_files": _make_spool_files(rng),
        "feed_lines": _make_feed_lines(rng),
        "edge_masks": _make_deliveries(rng, 8, _make_mask, _INVALID_MASKS),
        "edge_contours": contours,
        "frame_reviews": _make_reviews(rng, contours),
        "long_frames": _make_deliveries(
            rng, 160, _make_stopped_object_frame, _INVALID_IMAGES
        ),
    }


_INVALID_IMAGES = [
    {"frame": None},
    {"frame": b""},
    {"frame": b"cut"},
    {"frame_shape": None},
    {"frame_shape": []},
    {"frame_shape": [12, None, 3]},
    {"frame_shape": [-1, -1, 3], "frame": b"abc"},
    {"frame_shape": [2**31 - 1, 2**31 - 1, 3]},
    {"frame_dtype": None},
    {"frame_dtype": "<u2"},
]
_INVALID_MASKS = [
    {"mask": None},
    {"mask": b""},
    {"mask_shape": None},
    {"mask_shape": [0, None]},
]
_INVALID_CONTOURS = [
    {"contours": None},
    {"contours": [None]},
    {"contours": [make_rectangle(0, 0, 99, 99), []]},
    {"contours": [[None]]},
    {"contours": [[{"x": 1, "y": None}]]},
]


def _make_deliveries(dice, count, make_content, faults):
    """Build each camera's deliveries: some missing, late, duplicated, resent, conflicting or invalid."""
    deliveries = []
    for camera_id, first_frame_no in _FIRST_FRAME_NO_BY_CAMERA.items():
        time = START_TS if camera_id >= 0 else -20 * SECOND
        for step in range(count):
            time += dice.choice(
                [SECOND // 2] * 8 + [0, 5 * SECOND, 5 * SECOND + 1, 60 * SECOND]
            )
            time += 5 * 86_400 * SECOND * (dice.random() < 0.03)
            ts = None if dice.random() < 0.08 else time
            row = {"camera_id": camera_id, "frame_no": first_frame_no + step, "ts": ts}
            row |= make_content(dice, step)
            versions = dice.choice(
                [[row]] * 9 + [[], [row, row], [row, row | make_content(dice, 99)]]
            )
            for version in versions:
                delay = dice.choice(
                    [0] * 14 + [3 * SECOND, 60 * SECOND, 60 * SECOND + 1]
                )
                deliveries.append(version | {"received_at": time + delay})
    deliveries += [
        dice.choice(deliveries) | fault
        for fault in [*faults, {"frame_no": None}, {"frame_no": -1}]
    ]
    deliveries.sort(
        key=lambda row: row["received_at"] + dice.randrange(SECOND * 6 // 10)
    )
    rows = [
        row | {"delivery_id": _FIRST_ID + 3 * index}
        for index, row in enumerate(deliveries)
    ]
    rows += dice.choices(rows, k=8)
    return dice.sample(rows, len(rows))


def _make_motion_frame(dice, step):
    """Build one frame of a scene that starts static and then shows a moving block or shadow.

    The sequence also includes a lighting change and a few frames of different sizes.
    """
    image = np.full((12, 16, 3), (90, 100, 110), np.uint8)
    if step >= 12:
        image += 20
    if step >= 5 and step not in (11, 12):
        x, y = dice.randrange(14), dice.randrange(10)
        image[y : y + 3, x : x + 3] = dice.choice([(255, 240, 200), (60, 60, 60)])
        image[dice.randrange(12), dice.randrange(16)] = 255
    cropped_by_step = {9: image[:1, :1], 14: image[:11, :7], 15: image[:1]}
    return make_image_fields(cropped_by_step.get(step, image))


def _make_stopped_object_frame(dice, step):
    """Build one frame of a scene with patches that persist for about twenty frames.

    Patches can be adjacent in space and time, and the frame is occasionally cropped.
    """
    layout_rng = random.Random(1)
    image = np.full((21, 20), 100, np.uint8)
    for _ in range(45):
        x, y, size, first_step = (
            layout_rng.randrange(limit) for limit in (20, 21, 4, 150)
        )
        duration = layout_rng.choice([19, 23, 26, 70])
        value = layout_rng.choice([80, 81, 120, 255])
        if 0 <= step - first_step < duration:
            image[y : y + size + 1, x : x + size + 1] = value
    return make_image_fields(image[:5] if dice.random() < 0.02 else image)


def _make_mask(dice, step):
    pixel_rng = np.random.default_rng(dice.randrange(2**32))
    shape = dice.choice([(70, 90), (70, 90), (1, 1), (1, 9)])
    values = dice.choice([[0], [255], [0, 127], [0, 0, 1, 127, 255], [0, 0, 0, 255]])
    return {
        "mask": pixel_rng.choice(np.uint8(values), shape).tobytes(),
        "mask_shape": list(shape),
    }


def _make_contours(dice, step):
    """Build contours for one steadily moving object plus random edge cases.

    These include duplicates, touching or out-of-bounds boxes, tiny contours and irregular polygons.
    """
    column = dice.randrange(-2, 12)
    row = dice.randrange(-2, 9)
    tile = make_rectangle(60 * column, 60 * row, 60, dice.choice([60, 61]))
    random_boxes = [
        make_rectangle(
            dice.randrange(400), dice.randrange(300), *dice.sample([25, 140], 2)
        )
        for _ in range(9)
    ]
    polygon = [{"x": dice.randrange(640), "y": dice.randrange(480)} for _ in range(7)]
    boundary_cases = [
        make_rectangle(300, 300, 51, 41),
        make_rectangle(400, 300, 50, 41),
        [{"x": 5, "y": 5}],
    ]
    others = dice.choice(
        [
            [],
            [tile],
            [tile, tile],
            random_boxes,
            [polygon],
            boundary_cases,
            boundary_cases * 2,
        ]
    )
    moving_object = (
        [make_rectangle(5 * step, 3 * step, 80, 50)] if step % 40 < 25 else []
    )
    return {
        "contours": dice.sample(moving_object + others, len(moving_object + others))
    }


def _make_captures(dice):
    rows = []
    for camera_id in _FIRST_FRAME_NO_BY_CAMERA:
        time = START_TS if camera_id >= 0 else -2 * SECOND
        for step in range(20):
            time += dice.choice([0, 500_000, 500_000, 499_999, 1_000_000, -250_000])
            rows.append(
                {
                    "camera_id": camera_id,
                    "ts": time,
                    "step": step,
                    **_make_motion_frame(dice, step),
                }
            )
    rows += [dice.choice(rows) | fault for fault in [*_INVALID_IMAGES, {"ts": None}]]
    rows.sort(key=lambda row: row["step"])
    rows = [row | {"capture_id": _FIRST_ID + index} for index, row in enumerate(rows)]
    return rows + dice.choices(rows, k=8)


def _make_payloads(dice):
    rows = {
        row["delivery_id"]: row
        for row in _make_deliveries(dice, 12, _make_motion_frame, _INVALID_IMAGES)
    }
    return [rows[key] | {"content": envelope_of(rows[key])} for key in sorted(rows)]


def _make_spool_files(dice):
    name_templates = ["{}_data.frame"] * 6 + [
        "00{}_data [a] (1)%20é.frame",
        "{}",
        "x{}",
        ".{}",
        "_{}=1",
    ]
    name_templates += ["{}_12:30.frame", "{}_a._COPYING_", "{}_{{*,?}}+#.gz"]
    dir_templates = ["data/{}/"] * 6 + [
        "",
        "_old/.{}/",
        "../{}//",
        "camera={}/",
        "%%41/{}/",
    ]
    files = {
        "data/empty": make_file_row("data/empty", b""),
        "notes.txt": make_file_row("notes.txt", b"FRM"),
    }
    for row in _make_payloads(dice):
        file_no = abs(row["frame_no"] or 0) % 10**18
        path = dice.choice(dir_templates).format(row["camera_id"]) + dice.choice(
            name_templates
        ).format(file_no)
        time = max(row["received_at"], START_TS) // (2 * SECOND) * 2 * SECOND
        files[path] = make_file_row(path, row["content"], time)
    return list(files.values())


def _make_feed_lines(dice):
    lines = [base64.b64encode(row["content"]).decode() for row in _make_payloads(dice)]
    lines = [
        dice.choice(
            [line] * 9 + [f" \t{line}\r\n", line[:-1], f"{line[:8]}    {line[8:]}"]
        )
        for line in lines
    ]
    lines += [None, "", "====", "# link down…", "RlJNMQ==", "QUJD"]
    return [{"line_id": index - 5, "value": line} for index, line in enumerate(lines)]


def _make_reviews(dice, deliveries):
    frames = [row for row in deliveries if row["frame_no"] is not None]
    return [
        {
            "review_id": review_id,
            "camera_id": row["camera_id"],
            "frame_no": row["frame_no"] + dice.choice([0] * 9 + [1000]),
            "reviewed_at": START_TS,
            "real_motion": dice.choice([True, True, False, False, None]),
            "subject": dice.choice(["person", "vehicle", "animal", "Person", "", None]),
        }
        for review_id, row in enumerate(dice.choices(frames, k=300))
    ]
