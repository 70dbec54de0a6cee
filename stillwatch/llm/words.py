"""Vectorized tokenization of text batches, using arrays instead of per-word Python objects."""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from stillwatch.llm.arrays import GOLDEN_RATIO_64, mix, sizes_to_offsets, expand_groups


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of ``data`` with the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class Words:
    """UTF-8 texts tokenized into maximal runs of ``word_bytes``, which must exclude line feeds.

    Attributes:
        data: The concatenated texts, delimited and padded with line feeds.
        starts: The start offset of each word in ``data``.
        ends: The end offset of each word in ``data``.
        text_starts: The start offset of each text in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE):
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), dtype=bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_groups(n_chunks)
        bytes_left = lengths[word_idx] - 8 * chunk_idx
        excess_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        chunks = (
            sliding_uint64_view(self.data)[self.ends[word_idx] - bytes_left]
            << excess_bits
        )
        return np.add.reduceat(
            mix(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_chunks)[:-1],
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``size``-word shingle within a text."""
        n_windows = max(len(self.starts) - size + 1, 0)
        window_hashes = np.zeros(n_windows, dtype=np.uint64)
        for offset in range(size):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += self.hashes[offset : offset + n_windows]
        window_starts = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[size - 1 :]
        )
        return window_starts, mix(window_hashes[window_starts])

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as an Arrow binary array."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * indices)
