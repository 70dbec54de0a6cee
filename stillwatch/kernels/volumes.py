"""Persistent changes in a short stack of frames, and their spatiotemporal connected components."""

from collections.abc import Iterator

import numpy as np

from stillwatch.kernels.graphs import label_connected_components
from stillwatch.kernels.outlines import run_edges


def persistent_change_mask(changed: np.ndarray, min_frames: int) -> np.ndarray:
    """Flag the pixels of a stack that stay changed for ``min_frames`` or more frames in a row."""
    occupied = np.empty_like(changed)
    run_length = np.zeros(changed.shape[1:], dtype=np.int32)
    for time, frame in enumerate(changed):
        run_length = (run_length + 1) * frame
        occupied[time] = run_length >= min_frames
    for time in reversed(range(len(changed) - 1)):
        occupied[time] |= occupied[time + 1] & changed[time]
    return occupied


def pieces(occupied: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each connected component's sorted row runs as a 4 x N array of time, y, x and length.

    Pixels are 8-connected within a frame, and connect to the same position in adjacent frames.
    """
    padded = np.pad(occupied, [(0, 0), (0, 1), (0, 1)])
    starts, ends = run_edges(padded).reshape(-1, 2).T
    if not len(starts):
        return
    edges = []
    for offset, margin in (padded.shape[2], 1), (padded[0].size, 0):
        first_neighbour = np.searchsorted(ends, starts + offset - margin, side="right")
        counts = np.searchsorted(starts, ends + offset + margin) - first_neighbour
        run_ids = np.repeat(np.arange(len(starts)), counts)
        edges.append(
            [
                run_ids,
                np.arange(len(run_ids))
                + (first_neighbour + counts - np.cumsum(counts))[run_ids],
            ]
        )
    labels = label_connected_components(len(starts), np.concatenate(edges, axis=1))
    order = np.argsort(labels, kind="stable")
    runs = np.array([*np.unravel_index(starts, padded.shape), ends - starts])[:, order]
    yield from np.split(runs, np.flatnonzero(np.diff(labels[order])) + 1, axis=1)
