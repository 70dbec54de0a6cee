"""Check bounds on memory usage and shuffle size in streaming detection."""

import tracemalloc
from itertools import chain
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from stillwatch import DetectionSettings
from stillwatch.sources import spool
from stillwatch.streaming import detection


@pytest.mark.parametrize(
    "size, most_bytes", [((60, 80), 20_000), ((720, 1280), 640 * 480)]
)
def test_stripes_use_smaller_representation_for_shuffle(size, most_bytes):
    stripes = detection._cut(np.zeros((*size, 3), np.uint8), DetectionSettings(), 120)
    assert len(stripes) == 4
    assert sum(len(stripe["pixels"]) for stripe in stripes) <= most_bytes


def test_file_reader_limits_batch_size_and_releases_memory(tmp_path, monkeypatch):
    for file_no in range(100):
        (tmp_path / str(file_no)).write_bytes(bytes([file_no]) * 100_000)
    root, pool = f"file:{tmp_path}", Mock()
    listing = spool._walk_folders(
        [pa.record_batch({"stored_name": [""]})], root, budget=1000
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batches = [
        batch["content"].to_pylist() for batch in spool._read_partition(listing, root)
    ]

    assert sorted(chain(*batches)) == [
        bytes([file_no]) * 100_000 for file_no in range(100)
    ]
    assert max(map(len, batches)) == 11
    pool.release_unused.assert_called_once()
