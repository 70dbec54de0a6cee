"""Small hand-computed test cases for jobs that are otherwise only checked against their reference SQL."""

import numpy as np
import pytest

from stillwatch.plans import activity, health, learning, places
from tests import fleet
from tests.compare import run_and_check_schema, sha256
from tests.fleet import make_rectangle


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write tables with contour areas of 3,969 (two diagonally adjacent, one distant), 8,100 and 400."""
    first, second, distant = (
        make_rectangle(offset, offset, 64, 64) for offset in (0, 64, 320)
    )
    large = make_rectangle(512, 0, 91, 91)
    small = make_rectangle(0, 0, 21, 21)
    contours_by_frame = {
        0: [first, second],
        1: [first, second, distant],
        2: [small],
        4: [first, distant],
        5: [large],
    }
    brightness_by_frame = {
        0: 50,
        1: 50,
        3: 50,
        4: 50,
        5: 69,
        6: 89,
        7: 50,
        8: 50,
        9: 50,
    }
    review_labels = [
        (0, False),
        (0, True),
        (1, False),
        (1, None),
        (2, True),
        (3, True),
        (5, True),
    ]
    return fleet.write_tables(
        tmp_path_factory.mktemp("example"),
        edge_contours=[
            fleet.make_delivery(frame_no, 1, frame_no, contours=contours)
            for frame_no, contours in contours_by_frame.items()
        ],
        frames=[
            fleet.make_delivery(
                delivery_id,
                1,
                frame_no,
                **fleet.make_image_fields(
                    np.full((1, 1), brightness_by_frame[frame_no])
                )
            )
            for delivery_id, frame_no in enumerate([*brightness_by_frame, 9])
        ],
        frame_reviews=[
            {
                "review_id": review_id,
                "camera_id": 1,
                "frame_no": frame_no,
                "real_motion": label,
            }
            for review_id, (frame_no, label) in enumerate(review_labels)
        ],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            places.motion_hotspots,
            [(0, 8, 20, 3, 0, 0, 3, 3), (210, 4, 8, 2, 10, 10, 11, 11)],
        ),
        (
            places.busy_cells_estimate,
            [(1, 1, 3, 8), (3, 3, 2, 8), (11, 11, 2, 8), (17, 1, 1, 8)],
        ),
        (
            activity.area_threshold_sweep,
            [(250, 5, 9, 5, 2), *((area, 5, 8, 4, 2) for area in (500, 1000, 2000))]
            + [(4000, 5, 1, 1, 1), (8000, 5, 1, 1, 1)],
        ),
        (health.frozen_feed_runs, [(0, 4, 4, sha256(bytes([50] * 3)))]),
        (health.lighting_jumps, [(6, 5, 89, 69, "brighter"), (7, 6, 50, 89, "darker")]),
        (learning.detection_accuracy, [(2, 1, 1, 0, 2 / 3, 2 / 3)]),
        (
            learning.tuned_motion_flag,
            [(frame_no, 400, True, frame_no == 2) for frame_no in (0, 1, 2, 4, 5)],
        ),
    ],
)
def test_job_matches_hand_computed_result(spark, example, job, expected):
    assert sorted(run_and_check_schema(job, spark, example).collect()) == [
        (1, *row) for row in expected
    ]
