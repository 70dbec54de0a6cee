import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillwatch.kernels import outlines
from tests import naive


def trace(mask, min_area=0):
    contours = outlines.trace(np.asarray(mask, np.uint8), min_area)
    return [[tuple(point) for point in points.tolist()] for points in contours]


def parse_ascii_mask(*rows):
    return [[char == "#" for char in row] for row in rows]


@pytest.mark.parametrize(
    "mask, expected",
    [
        (parse_ascii_mask("..", ".."), []),
        (parse_ascii_mask("..", ".#"), [[(1, 1)]]),
        (parse_ascii_mask("####"), [[(0, 0), (3, 0)]]),
        (parse_ascii_mask("###", "###"), [[(0, 0), (0, 1), (2, 1), (2, 0)]]),
        (parse_ascii_mask(".#.", "###", ".#."), [[(1, 0), (0, 1), (1, 2), (2, 1)]]),
        (parse_ascii_mask(".#.", "#.#"), [[(1, 0), (0, 1), (1, 0), (2, 1)]]),
        (parse_ascii_mask("..#", "#.."), [[(2, 0)], [(0, 1)]]),
        (
            parse_ascii_mask("#####", "#...#", "#.#.#", "#...#", "#####"),
            [[(0, 0), (0, 4), (4, 4), (4, 0)]],
        ),
    ],
)
def test_known_shapes(mask, expected):
    assert trace(mask) == expected


def test_region_inside_open_concavity_has_external_contour():
    assert trace(parse_ascii_mask("#####", "#...#", "#.#.#", "#...#", "##.##"))[1] == [
        (2, 2)
    ]


def test_diagonally_adjacent_blocks_form_one_component():
    (points,) = trace(np.kron(np.eye(2), np.ones((10, 10))))
    assert naive.area(points) == 162


@pytest.mark.parametrize("width, kept", [(51, 1), (50, 0)])
def test_min_area_is_inclusive_and_uses_polygon_area(width, kept):
    assert len(trace(np.full((41, width), 127), 2000)) == kept


def test_all_3x4_masks_match_reference():
    for bits in itertools.product([0, 255], repeat=12):
        mask = np.reshape(bits, (3, 4))
        assert trace(mask) == naive.trace(mask)


@given(st.integers(0), st.floats(0.1, 0.9), st.integers(1, 40), st.integers(1, 40))
@settings(deadline=None, max_examples=300)
def test_random_masks_match_reference(seed, density, height, width):
    mask = np.random.default_rng(seed).random((height, width)) < density
    assert trace(mask) == naive.trace(mask)
    assert trace(mask, 2.5) == naive.find_contours_by_min_area(mask, 2.5)


@pytest.mark.parametrize("density", [0.1, 0.3, 0.4, 0.5, 0.7])
@pytest.mark.parametrize("min_area", [2.5, 30, 2000])
def test_min_area_filter_matches_reference_on_large_noisy_mask(density, min_area):
    mask = np.random.default_rng(1).random((100, 160)) < density
    assert trace(mask, min_area) == naive.find_contours_by_min_area(mask, min_area)


def test_small_components_are_filtered_before_tracing(monkeypatch):
    original_outermost_loops = outlines._outermost_loops
    successor_counts = []

    def spy_outermost_loops(successor, rows):
        successor_counts.append(len(successor))
        return original_outermost_loops(successor, rows)

    monkeypatch.setattr(outlines, "_outermost_loops", spy_outermost_loops)
    mask = np.zeros((200, 200), np.uint8)
    mask[:100:2, ::2] = mask[120:180, 20:80] = 255
    assert trace(mask, 2000) == [[(20, 120), (20, 179), (79, 179), (79, 120)]]
    assert successor_counts == [120]
