"""External contour tracing for the regions in a mask.

The cost is proportional to the number of row runs, not pixels. Every run has a left and a right
edge. Traversal keeps the region on its left, going down left edges and up right edges, so each
edge has exactly one successor and the edges form closed loops: one around each region and one
inside each hole.
"""

import numpy as np

# At this edge count or above, it is faster to drop tiny regions and holes before traversing loops.
_MANY_EDGES = 2048
# That prefilter uses pointer doubling to measure loops of up to 2**_DOUBLINGS edges.
_DOUBLINGS = 5


def run_edges(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each nonzero run in the flattened mask."""
    is_nonzero = np.zeros(mask.size + 2, dtype=bool)
    np.not_equal(mask.ravel(), 0, out=is_nonzero[1:-1])
    return np.flatnonzero(is_nonzero[1:] != is_nonzero[:-1])


def trace(mask: np.ndarray, min_area: float = 0) -> list[np.ndarray]:
    """Return the (x, y) corner points of each outermost 8-connected region, in row-major order.

    Contours with an area below ``min_area`` are dropped, so noise is filtered within the task.
    """
    return trace_edges(row_edges(mask), mask.shape[1], min_area)


def row_edges(mask: np.ndarray, top: int = 0) -> np.ndarray:
    """Return the :func:`run_edges` of a mask padded with an empty column, so no run spans rows.

    For a stripe that starts at row ``top``, the indices are relative to the full mask.
    """
    (rows,) = mask.max(axis=1).nonzero()
    if not len(rows):
        return rows
    stride = mask.shape[1] + 1
    padded = np.zeros((rows[-1] + 1 - rows[0], stride), dtype=mask.dtype)
    padded[:, :-1] = mask[rows[0] : rows[-1] + 1]
    return run_edges(padded) + (top + rows[0]) * stride


def trace_edges(edges: np.ndarray, width: int, min_area: float = 0) -> list[np.ndarray]:
    """Like :func:`trace`, but take the :func:`row_edges` of a mask of the given ``width``."""
    if not len(edges):
        return []
    stride = width + 1
    successor = _find_successors(edges, stride)
    if min_area and len(edges) >= _MANY_EDGES:
        edges = edges[~_is_on_small_loop(edges, successor, min_area)]
        if not len(edges):
            return []
        successor = _find_successors(edges, stride)
    y = edges // stride
    x = edges - y * stride
    path, lengths = _outermost_loops(successor, y)
    is_large = (
        np.add.reduceat(_signed_edges(x)[path], np.cumsum(lengths) - lengths)
        >= min_area
    )
    if not is_large.any():
        return []
    path = path[np.repeat(is_large, lengths)]
    lengths = lengths[is_large]
    points = _border_pixels(x[path], y[path], path % 2, x[successor[path]])
    points, starts = _find_corners(points, 3 * lengths)

    next_points = points[_next_point_indices(starts, len(points))]
    doubled_areas = np.add.reduceat(
        points[:, 0] * next_points[:, 1] - next_points[:, 0] * points[:, 1], starts
    )
    stops = np.append(starts[1:], len(points))
    meets_min_area = np.abs(doubled_areas) >= 2 * min_area
    return [
        points[start:stop]
        for start, stop in zip(starts[meets_min_area], stops[meets_min_area])
    ]


def _find_successors(edges: np.ndarray, stride: int) -> np.ndarray:
    """Link the n-th incoming edge to the n-th outgoing edge along each boundary between rows.

    Left edges sort before right edges in the same column, which joins diagonally adjacent runs.
    """
    left, right = 2 * edges[::2], 2 * edges[1::2] + 1
    index = np.arange(len(edges)).reshape(-1, 2).T.ravel()
    # Each half is already sorted, so a stable sort only has to merge the two.
    incoming = np.concatenate([left + 2 * stride, right]).argsort(kind="stable")
    outgoing = np.concatenate([left, right + 2 * stride]).argsort(kind="stable")
    successor = np.empty_like(edges)
    successor[index[incoming]] = index[outgoing]
    return successor


def _signed_edges(edges: np.ndarray) -> np.ndarray:
    """Negate left edges, so a loop sums to its pixel count, an upper bound on its contour area."""
    signed = edges.copy()
    signed[::2] *= -1
    return signed


def _is_on_small_loop(
    edges: np.ndarray, successor: np.ndarray, min_area: float
) -> np.ndarray:
    """Flag the edges of short loops that enclose fewer than ``min_area`` pixels.

    Such loops are safe to drop, as nothing inside them can reach ``min_area``. Each edge is
    labelled with the minimum index of the next few edges; only in a short loop do all labels agree.
    """
    label = np.minimum(np.arange(len(edges)), successor).astype(np.int32)
    jump = successor
    for _ in range(_DOUBLINGS - 1):
        jump = jump.take(jump)
        np.minimum(label, label.take(jump), out=label)
    is_small = np.abs(np.bincount(label, _signed_edges(edges))) < min_area
    is_small[label.compress(label != label.take(successor))] = False
    return is_small.take(label)


def _outermost_loops(
    following: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated edges of all external loops, and the length of each loop.

    An external loop starts at a run with no neighbour above it. That run's left edge is external
    if it is the first in its row or the preceding edge is external.
    """
    candidate_starts = 2 * np.flatnonzero(
        following[1::2] == np.arange(0, len(following), 2)
    )
    successor = memoryview(following)
    row = memoryview(y)
    is_external = bytearray(len(following))
    path, lengths = [], []
    for start in candidate_starts.tolist():
        if is_external[start] or (
            start and row[start - 1] == row[start] and not is_external[start - 1]
        ):
            continue
        edge, loop_offset = start, len(path)
        while not is_external[edge]:
            is_external[edge] = True
            path.append(edge)
            edge = successor[edge]
        lengths.append(len(path) - loop_offset)
    return np.array(path), np.array(lengths)


def _border_pixels(
    x: np.ndarray, y: np.ndarray, is_right: np.ndarray, next_x: np.ndarray
) -> np.ndarray:
    """Return each edge's pixel and both endpoints of the horizontal segment to the next edge."""
    leftward = next_x < x
    segment_y = y - is_right + leftward
    pixels = np.stack(
        [x - is_right, y, x - leftward, segment_y, next_x - 1 + leftward, segment_y],
        axis=1,
    )
    pixels = pixels.reshape(-1, 3, 2)
    is_vertical = next_x == x
    pixels[is_vertical] = pixels[is_vertical, :1]
    return pixels.reshape(-1, 2)


def _find_corners(
    points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Simplify closed paths to their corner points; also return each path's start index."""
    starts = np.cumsum(lengths) - lengths
    step = np.sign(points[_next_point_indices(starts, len(points))] - points)
    direction = 3 * step[:, 0] + step[:, 1]
    is_move = direction != 0
    is_move[starts[~np.logical_or.reduceat(is_move, starts)]] = True
    loop_ids = np.repeat(np.arange(len(lengths)), lengths)[is_move]
    is_corner = np.diff(9 * loop_ids + direction[is_move], prepend=-9) != 0
    return points[is_move][is_corner], np.flatnonzero(
        np.diff(loop_ids[is_corner], prepend=-1)
    )


def _next_point_indices(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the index of each point's successor, wrapping around at the end of each loop."""
    next_indices = np.arange(1, total + 1)
    next_indices[np.append(starts[1:], total) - 1] = starts
    return next_indices
