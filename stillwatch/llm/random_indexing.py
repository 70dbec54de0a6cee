"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Every word has a sparse random *index vector* derived from its hash. Its embedding is the sum of
the index vectors of its context words across the corpus, each rotated by its relative position.

Words are hashed into a fixed-size table, so it can be broadcast regardless of vocabulary size.
Two words can collide only if they begin and end with the same character classes.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillwatch.llm.arrays import mix
from stillwatch.llm.documents import configure_session, slices, to_utf8_bytes
from stillwatch.llm.words import Words, byte_class

DIMENSIONS = 64
POOLED_WIDTH = 2 * DIMENSIONS + 2

_CONTEXT_WORDS = 2
_NUM_NONZEROS = 4
# Character classes: 0 = lowercase or non-ASCII, 1 = uppercase, 2 = period or comma, 3 = other.
_BYTE_CLASSES = sum(
    class_id * np.frombuffer(byte_class(pattern), np.uint8).astype(np.int64)
    for class_id, pattern in enumerate(
        [rb"[A-Z]", rb"[.,]", rb"[^a-zA-Z.,\x80-\xFF]"], 1
    )
)
_PLAIN_ROWS, _ROWS_PER_OTHER_SHAPE = 2**16, 2**11
_NUM_ROWS = _PLAIN_ROWS + 15 * _ROWS_PER_OTHER_SHAPE
_STRIPE_ROWS = 128
_POOLING_BATCH_WORDS = 2**14


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit a table of L2-normalized word vectors (25 MB) on the full corpus; unused rows are zero.

    Each task accumulates a partial table. These are shuffled by stripe (a range of rows) and
    summed in a streaming pass.
    """
    configure_session(docs.sparkSession)
    schema = "stripe bigint, cells binary"
    partial_sums_df = docs.select(to_utf8_bytes()).mapInArrow(
        _accumulate_context_vectors, schema
    )
    stripes_df = partial_sums_df.repartition("stripe").mapInArrow(
        _add_and_normalize, schema
    )
    vectors = np.zeros((_NUM_ROWS, DIMENSIONS), dtype=np.float32)
    for stripe, cells in stripes_df.collect():
        vectors.reshape(-1, _STRIPE_ROWS * DIMENSIONS)[stripe] = np.frombuffer(
            cells, np.float32
        )
    return vectors


def pool_word_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text.

    The features are the mean vector, the mean squared difference between consecutive word vectors
    (per dimension and in total), and ``log1p`` of the word count.
    """
    words = Words(texts)
    rows = _rows(words)
    sums, squared_diffs = np.zeros((2, len(texts), DIMENSIONS))
    for text_idx, (text_start, text_end) in enumerate(
        zip(words.bounds, words.bounds[1:])
    ):
        for start in range(text_start, text_end, _POOLING_BATCH_WORDS):
            batch_vectors = vectors.take(
                rows[start : min(start + _POOLING_BATCH_WORDS + 1, text_end)], axis=0
            )
            diffs = batch_vectors[1:] - batch_vectors[:-1]
            sums[text_idx] += batch_vectors[:_POOLING_BATCH_WORDS].sum(axis=0)
            squared_diffs[text_idx] += np.einsum("ij,ij->j", diffs, diffs)
    means = sums / np.maximum(words.counts, 1)[:, None]
    squared_diffs /= np.maximum(words.counts - 1, 1)[:, None]
    scalar_features = [squared_diffs.sum(axis=1), np.log1p(words.counts)]
    return np.column_stack([means, squared_diffs, *scalar_features]).astype(np.float32)


def _rows(words: Words) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    hash_bits = (words.hashes >> 32).view(np.int64)
    word_shape = (
        4 * _BYTE_CLASSES[data[words.starts]] + _BYTE_CLASSES[data[words.ends - 1]]
    )
    other_shape_rows = (
        _PLAIN_ROWS
        + (word_shape - 1) * _ROWS_PER_OTHER_SHAPE
        + (hash_bits & _ROWS_PER_OTHER_SHAPE - 1)
    )
    return np.where(word_shape == 0, hash_bits & _PLAIN_ROWS - 1, other_shape_rows)


def _accumulate_context_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    table = np.zeros(_NUM_ROWS * DIMENSIONS, dtype=np.int32)
    for batch in slices(batches):
        words = Words(batch["text"].to_pylist())
        row_offsets = _rows(words) * DIMENSIONS
        hash_bytes = np.ascontiguousarray(
            mix(words.hashes).view(np.uint8).reshape(-1, 8).T[:_NUM_NONZEROS]
        )
        for distance in range(1, _CONTEXT_WORDS + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = (words.text_of[left] == words.text_of[right]).astype(np.int32)
            for target, context, rotation in (left, right, distance), (
                right,
                left,
                256 - distance,
            ):
                for nonzero_idx, positions in enumerate(hash_bytes):
                    cell_indices = row_offsets[target] + (
                        positions[context] + rotation & DIMENSIONS - 1
                    )
                    np.add.at(table, cell_indices, same_text * (-1) ** nonzero_idx)
    stripes = table.reshape(-1, _STRIPE_ROWS * DIMENSIONS)
    for stripe in np.flatnonzero(stripes.any(axis=1)):
        yield pa.record_batch(
            {"stripe": [stripe], "cells": [stripes[stripe].tobytes()]}
        )


def _add_and_normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((_STRIPE_ROWS, DIMENSIONS), dtype=np.int64))
    for batch in batches:
        for stripe, cells in zip(batch["stripe"].to_pylist(), batch["cells"]):
            totals[stripe] += np.frombuffer(cells.as_py(), np.int32).reshape(
                -1, DIMENSIONS
            )
    for stripe, total in totals.items():
        normalized = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)
        yield pa.record_batch(
            {"stripe": [stripe], "cells": [normalized.astype(np.float32).tobytes()]}
        )
