"""Simple, unoptimized reference implementations, in integer arithmetic, to test the library."""

import base64
import json
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np

BLUR_21_HALF_KERNEL = [8, 17, 34, 63, 108, 169, 244, 324, 398, 449, 468]
# (dx, dy) offsets of the 8-connected neighbours, counterclockwise from the left (y points down).
NEIGHBOURS = [(-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1)]


def resize(image, width, height):
    result = image.astype(np.int64)
    for axis, target in (1, width), (0, height):
        source = result.shape[axis]
        position = np.maximum(0, (2 * np.arange(target) + 1) * source - target)
        low = position // (2 * target)
        weight = position % (2 * target)
        weight = weight.reshape([-1 if dim == axis else 1 for dim in range(3)])
        high = np.minimum(low + 1, source - 1)
        result = (
            result.take(low, axis) * (2 * target - weight)
            + result.take(high, axis) * weight
        )
    return ((result + 2 * width * height) // (4 * width * height)).astype(np.uint8)


def gray(image):
    blue, green, red = image.astype(np.int32).transpose(2, 0, 1)
    return ((114 * blue + 587 * green + 299 * red + 500) // 1000).astype(np.uint8)


def blur(image, half=BLUR_21_HALF_KERNEL):
    weights = [*half, *half[-2::-1]]
    radius = len(half) - 1
    result = image.astype(np.uint32)
    for _ in range(2):
        size = len(result)
        padded = result[
            [_reflect_index(index, size) for index in range(-radius, size + radius)]
        ]
        result = sum(
            int(w) * padded[tap : tap + size] for tap, w in enumerate(weights)
        ).T
    return ((result + 2**23) // 2**24).astype(np.uint8)


def _reflect_index(index, size):
    while size > 1 and not 0 <= index < size:
        index = -index if index < 0 else 2 * (size - 1) - index
    return index if size > 1 else 0


def prepare(image, width=640, height=480, half=BLUR_21_HALF_KERNEL):
    return _prepare(image.tobytes(), image.shape, width, height, tuple(half))


@lru_cache(maxsize=1024)
def _prepare(content, shape, width, height, half):
    return blur(
        gray(resize(np.frombuffer(content, np.uint8).reshape(shape), width, height)),
        half,
    )


def masks(gray_frames):
    """Yield a foreground mask for each preprocessed frame of one camera, zeroed during warm-up."""
    history = []
    for t, frame in enumerate(gray_frames):
        pixels = frame.astype(np.int16)
        near, background, shadow = (np.zeros(pixels.shape, np.int8) for _ in range(3))
        for u in range(max(0, t - 448), t):
            if any(u % stride == 0 and u >= t - 7 * stride for stride in (1, 8, 64)):
                sample, stable = history[u]
                is_near = np.abs(pixels - sample) < 20
                near += is_near
                background += is_near & stable
                shadow += (
                    stable & (sample > 0) & (pixels <= sample) & (sample <= 2 * pixels)
                )
        history.append((pixels, near >= 2))
        mask = np.where(background >= 2, 0, np.where(shadow >= 2, 127, 255))
        yield mask.astype(np.uint8) * (t >= 4)


def trace(mask):
    """Return the external contours of a mask, traced pixel by pixel."""
    foreground = np.pad(mask != 0, 1)
    outside = _flood_fill_background(foreground)
    visited, contours = set(), []
    for y, x in np.argwhere(foreground & np.roll(outside, 1, axis=1)).tolist():
        if (x, y) not in visited:
            steps = _trace_contour(foreground, x, y)
            visited.update(point for point, _ in steps)
            vertices = [
                p for i, (p, d) in enumerate(steps) if i == 0 or d != steps[i - 1][1]
            ]
            contours.append([(x - 1, y - 1) for x, y in vertices])
    return contours


def _flood_fill_background(foreground):
    """Flood-fill the background from the border, alternating row and column passes."""
    outside = np.zeros_like(foreground)
    outside[0] = True
    size = 0
    while size != (size := outside.sum()):
        for _ in range(2):
            run_ids = np.cumsum(foreground).reshape(foreground.shape)
            reached = np.zeros(run_ids.max() + 1, bool)
            reached[run_ids[outside]] = True
            outside = (reached[run_ids] & ~foreground).T
            foreground = foreground.T
    return outside


def _trace_contour(mask, x, y):
    steps, search_start = [], 0
    while True:
        dirs = [(search_start + offset) % 8 for offset in range(8)]
        direction = next(
            (d for d in dirs if mask[y + NEIGHBOURS[d][1], x + NEIGHBOURS[d][0]]), None
        )
        if steps and steps[0] == ((x, y), direction):
            return steps
        steps.append(((x, y), direction))
        if direction is not None:
            x, y, search_start = (
                x + NEIGHBOURS[direction][0],
                y + NEIGHBOURS[direction][1],
                direction + 5,
            )


def area(points):
    next_points = [*points[1:], points[0]]
    return (
        abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(points, next_points)))
        / 2
    )


def box(points):
    xs, ys = zip(*points)
    return min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1


def find_contours_by_min_area(mask, min_area=2000):
    return (
        [points for points in trace(mask) if area(points) >= min_area]
        if mask.any()
        else []
    )


def picture(row):
    return np.frombuffer(row["frame"], np.uint8).reshape(row["frame_shape"])


def detect(frames, min_area=2000, **size):
    """Add motion detection results to each frame. Frames must be sorted within each camera."""
    results = []
    for recording in group_by_camera(frames).values():
        gray_frames = (prepare(picture(row), **size) for row in recording)
        for position, (row, mask) in enumerate(zip(recording, masks(gray_frames))):
            contours = find_contours_by_min_area(mask, min_area)
            detection = {
                "position": position,
                "status": "warmup" if position < 4 else "ok",
                "mask": mask,
                "contours": contours,
                "contours_len": len(contours),
                "is_movement_present": bool(contours),
                "boxes": [box(points) for points in contours],
            }
            results.append(row | detection)
    return results


def annotate(image, boxes):
    height, width, _ = image.shape
    y, x = np.mgrid[:height, :width]
    painted = np.zeros((height, width), bool)
    for left, top, w, h in boxes:
        x0 = left * width // 640
        x1 = (left + w) * width // 640
        y0 = top * height // 480
        y1 = (top + h) * height // 480
        edge_distance = np.minimum(
            np.minimum(x - x0, x1 - x), np.minimum(y - y0, y1 - y)
        )
        painted |= (edge_distance == 0) | (edge_distance == 1)
    return np.where(painted[..., None], np.uint8([0, 0, 255]), image), int(
        painted.sum()
    )


def merge_boxes(boxes):
    """Merge ``(contour_no, x, y, w, h, members)`` boxes pairwise until none overlap."""
    for i, (a_no, ax, ay, aw, ah, a_count) in enumerate(boxes):
        for j, (b_no, bx, by, bw, bh, b_count) in enumerate(boxes[:i]):
            if ax < bx + bw and bx < ax + aw and ay < by + bh and by < ay + ah:
                corners = [(ax, ay), (ax + aw - 1, ay + ah - 1)]
                corners += [(bx, by), (bx + bw - 1, by + bh - 1)]
                others = [entry for k, entry in enumerate(boxes) if k not in (i, j)]
                return merge_boxes(
                    [*others, (min(a_no, b_no), *box(corners), a_count + b_count)]
                )
    return boxes


def find_stopped_objects(gray_frames):
    """Yield each stopped object in one view's grayscale frames as sorted ``(time, y, x)`` tuples."""
    stack = np.array(gray_frames, dtype=int)
    foreground = np.abs(stack - np.sort(stack, axis=0)[(len(stack) - 1) // 2]) >= 20
    occupied = np.zeros_like(foreground)
    for time in range(len(stack) - 19):
        occupied[time : time + 20] |= foreground[time : time + 20].all(axis=0)
    offsets = [(-1, 0, 0), (1, 0, 0), *((0, y, x) for x, y in NEIGHBOURS)]
    unvisited = set(map(tuple, np.argwhere(occupied).tolist()))
    for start in sorted(unvisited):
        if start in unvisited:
            unvisited.remove(start)
            component = [start]
            for time, y, x in component:
                adjacent = unvisited.intersection(
                    (time + dt, y + dy, x + dx) for dt, dy, dx in offsets
                )
                unvisited -= adjacent
                component += adjacent
            yield sorted(component)


def assign_epochs(rows):
    """Add ``epoch_no`` to one camera's valid, deduplicated deliveries."""
    ordered = sorted(
        (r for r in rows if r["ts"] is not None), key=lambda r: (r["ts"], r["frame_no"])
    )
    epochs, epoch = {}, 0
    for previous, row in zip(ordered[:1] + ordered, ordered):
        epoch += row["ts"] > previous["ts"] and row["frame_no"] <= previous["frame_no"]
        epochs[row["delivery_id"]] = epoch
    for row in rows:
        prior_epochs = (
            epoch for key, epoch in epochs.items() if key < row["delivery_id"]
        )
        yield row | {
            "epoch_no": epochs.get(row["delivery_id"], max(prior_epochs, default=0))
        }


def group_by_camera(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["camera_id"]].append(row)
    return groups


def has_valid_pixels(content, shape, ndim):
    has_shape = shape is not None and len(shape) == ndim and None not in shape
    return (
        has_shape
        and min(shape) > 0
        and len(content or b"") == np.prod(shape, dtype=object)
    )


def has_image(row):
    shape = row["frame_shape"]
    return (
        row["frame_dtype"] == "|u1"
        and has_valid_pixels(row["frame"], shape, 3)
        and shape[2] == 3
    )


def has_mask(row):
    return has_valid_pixels(row["mask"], row["mask_shape"], 2)


def has_outlines(row):
    contours = row["contours"]
    return contours is not None and all(
        points and all(p and None not in p.values() for p in points)
        for points in contours
    )


def outlines_of(row):
    return [[(p["x"], p["y"]) for p in points] for points in row["contours"]]


def filter_valid_rows(rows, is_valid):
    return [
        r
        for r in rows
        if r["frame_no"] is not None and r["frame_no"] >= 0 and is_valid(r)
    ]


def deduplicate_deliveries(rows, is_valid):
    latest_first = sorted(
        filter_valid_rows(rows, is_valid), key=lambda row: -row["delivery_id"]
    )
    earliest_by_key = {(row["camera_id"], row["frame_no"]): row for row in latest_first}
    return [earliest_by_key[key] for key in sorted(earliest_by_key)]


def deduplicate_captures(rows):
    """Return valid captures, deduplicated by ``capture_id``, in arrival order."""
    by_id = {
        row["capture_id"]: row
        for row in rows
        if row["ts"] is not None and has_image(row)
    }
    return [by_id[key] for key in sorted(by_id)]


def assign_frame_numbers(rows):
    recordings = group_by_camera(rows).values()
    return [
        row | {"frame_no": no} for rows in recordings for no, row in enumerate(rows)
    ]


def split_late_frames(rows):
    """Split frames into ``(on_time, late)``.

    A frame is on time if its number exceeds that of every earlier arrival from the same camera.
    """
    max_frame_no = defaultdict(lambda: -1)
    on_time = []
    late = []
    for row in rows:
        (on_time if row["frame_no"] > max_frame_no[row["camera_id"]] else late).append(
            row
        )
        max_frame_no[row["camera_id"]] = max(
            max_frame_no[row["camera_id"]], row["frame_no"]
        )
    return on_time, late


def decode(content):
    """Decode an envelope into a frame, or return None if it is invalid."""
    header_end = 8 + int.from_bytes(content[4:8])
    try:
        header = json.loads(content[8:header_end].decode())
        frame = {
            "camera_id": 0 if header.get("camera_id") is None else header["camera_id"],
            "frame_no": header["frame_no"],
            "ts": header.get("ts"),
            "frame": content[header_end:],
            "frame_shape": header["shape"],
            "frame_dtype": header["dtype"],
        }
        int_fields = [frame["camera_id"], frame["frame_no"], *frame["frame_shape"]]
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    int_fields += [] if frame["ts"] is None else [frame["ts"]]
    is_well_formed = content[:4] == b"FRM1" and all(
        type(value) is int for value in int_fields
    )
    return (
        frame
        if is_well_formed and frame["frame_no"] >= 0 and has_image(frame)
        else None
    )


def decode_base64_line(value):
    """Decode a line of padded standard Base64, or return None if it is invalid."""
    line = (value or "").strip(" \t\r\n")
    is_base64 = len(line) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]+={0,2}", line)
    return base64.b64decode(line) if is_base64 else None


def parse_spool_files(files):
    """Return the valid frames decoded from non-hidden files, in arrival order."""
    visible = [
        row for row in files if row["path"].rpartition("/")[2][:1] not in (".", "_")
    ]
    visible.sort(key=lambda row: (row["modification_time"], row["path"].encode()))
    return [row | frame for row in visible if (frame := decode(row["content"]))]
