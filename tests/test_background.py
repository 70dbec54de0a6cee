import tracemalloc

import numpy as np
import pytest

from stillwatch.kernels.background import RandomUpdateBackground, StridedBackground
from tests import fleet, naive

STRIDES = (1, 8, 64)


def run(model, frames, positions):
    return [model.apply(t, frames[t].ravel()).tolist() for t in positions]


@pytest.mark.parametrize("shape", [(8, 16), (5, 7)])
def test_strided_masks_match_reference(shape):
    frames = list(fleet.make_flickering_frames(1000, *shape, seed=1))
    for frame in frames:
        frame[:4] = 77
    actual = run(StridedBackground(frames[0].size, STRIDES), frames, range(1000))
    assert actual[4:] == [mask.ravel().tolist() for mask in naive.masks(frames)][4:]


def test_restored_model_resumes_from_saved_state():
    frames = list(fleet.make_flickering_frames(200, 5, 7, seed=2))
    original = StridedBackground(35, STRIDES)
    restored = StridedBackground(35, STRIDES)
    run(original, frames, range(130))
    restored.restore(original.save())
    assert run(restored, frames, range(130, 200)) == run(
        original, frames, range(130, 200)
    )


@pytest.mark.parametrize(
    "new_model, start",
    [
        (lambda: StridedBackground(256, STRIDES), 1024),
        (lambda: StridedBackground(256, STRIDES), 128),
        (lambda: StridedBackground(256, (2, 5)), 90),
        (lambda: RandomUpdateBackground(256, seed=-3), 3001),
    ],
)
def test_starting_mid_recording_with_lead_in_matches_full_run(new_model, start):
    frames = list(fleet.make_flickering_frames(start + 500, 16, 16, seed=3))
    positions = range(start, start + 500)
    model = new_model()
    run(
        model,
        frames,
        [start - lag for lag in reversed(model.lead_in()) if lag <= start],
    )
    assert (
        run(model, frames, positions)
        == run(new_model(), frames, range(start + 500))[start:]
    )


def test_default_lead_in_is_sparse():
    lead_in = StridedBackground(1, STRIDES).lead_in()
    assert (len(lead_in), max(lead_in)) == (175, 896)


def test_random_update_model_absorbs_stopped_object_gradually():
    frames = [np.full(4096, 100, np.uint8)] * 600 + [np.full(4096, 220, np.uint8)] * 200
    masks = np.array(run(RandomUpdateBackground(4096, seed=1), frames, range(800)))
    foreground_ratio = (masks > 0).mean(axis=1)
    assert not foreground_ratio[4:600].any()
    assert (foreground_ratio[600:670] == 1).all()
    assert ((foreground_ratio > 0.1) & (foreground_ratio < 0.9)).sum() > 10
    assert not foreground_ratio[750:].any()


def test_random_updates_are_deterministic_per_seed():
    frames = list(fleet.make_flickering_frames(100, 8, 8, seed=4))
    first, rerun, other = (
        run(RandomUpdateBackground(64, s), frames, range(100)) for s in (1, 1, 2)
    )
    assert first == rerun != other


def test_model_uses_about_one_byte_per_sample():
    tracemalloc.start()
    StridedBackground(64_000, STRIDES)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1.2 * 22 * 64_000


def test_saved_flags_are_packed_msb_first():
    model = StridedBackground(3, (1,))
    run(model, np.uint8([[9, 0, 0], [9, 100, 100], [9, 200, 200]]), range(3))
    assert model.save()[-12:] == (2).to_bytes(8, "little") + bytes(
        [9, 200, 200, 0b10000000]
    )


def test_masks_match_reference_when_large_frame_stabilizes_gradually():
    frames = [
        frame.repeat(2, 0).repeat(50, 1)
        for frame in fleet.make_flickering_frames(40, 100, 10, seed=5)
    ]
    model = StridedBackground(frames[0].size, STRIDES)
    actual = [
        model.apply(t, frame.ravel()).reshape(frame.shape)
        for t, frame in enumerate(frames)
    ]
    assert np.array_equal(actual[4:], list(naive.masks(frames))[4:])
