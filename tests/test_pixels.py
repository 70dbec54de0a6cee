import weakref

import numpy as np
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from stillwatch import DetectionSettings
from stillwatch.functions import images
from stillwatch.kernels import arrow
from tests import fleet, naive

side_lengths = st.integers(1, 40)
colour_images = arrays(np.uint8, st.tuples(side_lengths, side_lengths, st.just(3)))


def make_noise_image(*shape):
    return np.random.default_rng(sum(shape)).integers(256, size=shape, dtype=np.uint8)


def test_arrow_conversion_releases_image_references():
    image = make_noise_image(9, 7)
    image_ref = weakref.ref(image)
    arrow.from_images([image])
    del image
    assert image_ref() is None


def test_column_functions_return_pixels_and_shapes(spark):
    input_images = [
        make_noise_image(3 + index % 5, 4 + index, 3) for index in range(40)
    ]
    frames = fleet.table(spark, "frames", fleet.make_recording(input_images)).coalesce(
        1
    )
    chained_col = images.blur(
        images.grayscale(images.resize(images.image_struct(), 12, 10))
    )
    fused_col = images.prepare(
        images.image_struct(), DetectionSettings(width=12, height=10)
    )
    for frame_no, *results in frames.select(
        "frame_no", chained_col, fused_col
    ).collect():
        expected = (naive.prepare(input_images[frame_no], 12, 10).tobytes(), [10, 12])
        assert list(map(tuple, results)) == [expected, expected]


@pytest.mark.parametrize(
    "wrong",
    [
        {"width": 0},
        {"blur_size": 4},
        {"min_area": -1},
        {"strides": ()},
        {"strides": (0,)},
    ],
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        DetectionSettings(**wrong)
