"""Detect and remove evaluation benchmark passages in training documents."""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.llm import spans
from stillwatch.llm.arrays import find_sorted, groups, merge_spans, expand_groups
from stillwatch.llm.documents import (
    map_texts,
    row_key,
    to_utf8_bytes,
    join_annotations,
    exclude_rows,
)
from stillwatch.llm.words import Words, byte_class
from stillwatch.runtime import materialize

WINDOW_WORDS = 10
BROADCAST_TEXT_BYTES = 16 * 2**20

# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Find every n-gram of ``window`` words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. ASCII letters are lowercased, and words are split on
    non-alphanumeric ASCII. An item shorter than ``window`` is a single n-gram; an item without
    words has none. The n-gram hashes are broadcast, documents are scanned without a shuffle, and
    every hash match is verified word by word. A benchmark with more than ``broadcast_bytes`` of
    text is split into chunks, with one scan per chunk.

    Returns, for each row: ``doc_id``, ``row_key``, ``n_words``, the merged ``word_spans`` and
    ``byte_spans`` of the matches, and the distinct ``item_ids`` as sorted strings. Null texts have
    no words, and long texts are not truncated. An item with a null id produces spans but is omitted
    from ``item_ids``. Document ids may be null or duplicated. Other columns are ignored. An empty
    benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    chunks = _iter_benchmark_chunks(benchmark, broadcast_bytes)
    return reduce(
        _merge_matches,
        (_scan_documents(docs, _BenchmarkIndex(items, window)) for items in chunks),
    )


def drop_contaminated(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no :func:`find_contamination` matches."""
    return exclude_rows(docs, found.filter(F.size("word_spans") > 0))


def remove_contaminated_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with the spans in ``found`` removed from ``text``."""

    def remove_spans(byte_spans: Column) -> dict[str, Column]:
        def extract_segments(data: Column) -> Column:
            def extract_segment(span: Column) -> Column:
                return data.substr(span["start"] + 1, span["end"] - span["start"]).cast(
                    "string"
                )

            return F.transform(
                spans.complement(byte_spans, F.length(data)), extract_segment
            )

        clean_text = F.array_join(
            spans.let(F.col("text").cast("binary"), extract_segments), ""
        )
        return {
            "text": F.when(byte_spans.isNull(), F.col("text")).otherwise(clean_text)
        }

    return join_annotations(
        docs, _filter_matched_rows(found).select("row_key", "byte_spans"), remove_spans
    )


class _BenchmarkIndex:
    """N-gram index of benchmark items: sorted hashes, plus the words used to verify matches."""

    def __init__(self, items: pa.Table, window: int):
        words = Words([text.lower() for text in items["text"].to_pylist()], _WORD_BYTES)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].to_pylist()
        self._item_bounds = words.bounds
        self._by_size = {}
        sizes = np.minimum(words.counts, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts, hashes = words.windows(size)
            indices = np.flatnonzero(sizes[words.text_of[starts]] == size)
            indices = indices[np.argsort(hashes[indices], kind="stable")]
            starts, hashes = starts[indices], hashes[indices]
            is_duplicate = words.text_of[starts[1:]] == words.text_of[starts[:-1]]
            for offset in range(size):
                is_duplicate &= (
                    self._codes[starts[1:] + offset]
                    == self._codes[starts[:-1] + offset]
                )
            is_first_in_item = np.append(True, ~is_duplicate)
            self._by_size[size] = hashes[is_first_in_item], starts[
                is_first_in_item
            ].astype(np.int32)

    def scan(self, texts: list[bytes]) -> list:
        """Return each text's word count and its matched word spans, byte spans and item ids."""
        words = Words([text.lower() for text in texts], _WORD_BYTES)
        matches = [self._hits(words, size) for size in self._by_size]
        starts, ends, item_indices = np.concatenate(
            [np.empty((3, 0), dtype=np.int64), *matches], axis=1
        )
        word_spans, byte_spans, item_ids = ([[]] * len(texts) for _ in range(3))
        for row, indices in groups(words.text_of[starts]):
            word_offset = words.bounds[row]
            byte_offset = words.text_starts[row]
            word_spans[row] = merge_spans(
                starts[indices] - word_offset, ends[indices] - word_offset
            )
            byte_spans[row] = merge_spans(
                words.starts[starts[indices]] - byte_offset,
                words.ends[ends[indices] - 1] - byte_offset,
            )
            item_ids[row] = sorted(
                {self._item_ids[i] for i in np.unique(item_indices[indices])} - {None}
            )
        return [words.counts, word_spans, byte_spans, item_ids]

    def _hits(self, words: Words, size: int) -> np.ndarray:
        """Return the start word, end word and item index of each verified match, as three rows."""
        benchmark_hashes, benchmark_starts = self._by_size[size]
        starts, hashes = words.windows(size)
        left = find_sorted(benchmark_hashes, hashes)
        starts = starts[left >= 0]
        hashes = hashes[left >= 0]
        left = left[left >= 0]
        if not len(starts):
            return np.empty((3, 0), dtype=np.int64)
        tokens = words.strings((starts[:, None] + np.arange(size)).ravel())
        codes = (
            pc.index_in(tokens, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .reshape(-1, size)
        )
        candidates, ranks = expand_groups(
            np.searchsorted(benchmark_hashes, hashes, side="right") - left
        )
        source_starts = benchmark_starts[left[candidates] + ranks]
        is_match = np.all(
            [
                codes[candidates, i] == self._codes[source_starts + i]
                for i in range(size)
            ],
            0,
        )
        item_indices = (
            np.searchsorted(self._item_bounds, source_starts, side="right") - 1
        )
        return np.stack([starts[candidates], starts[candidates] + size, item_indices])[
            :, is_match
        ]


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Split the items into chunks of at most ``max_bytes``, excluding each chunk's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes()
    ).distinct()
    size = F.length("text")
    item_hash = F.xxhash64("item_id", "text")
    items, n_chunks = items.filter(size > 0), 1
    while True:
        chunk_id = F.pmod(item_hash, F.lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        max_chunk_size = chunk_sizes.agg(F.max("load")).first()[0] or 0
        if max_chunk_size <= max_bytes:
            return (items.filter(chunk_id == i).toArrow() for i in range(n_chunks))
        n_chunks = ceil(n_chunks * max_chunk_size / max_bytes)


def _scan_documents(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    fields = (
        f"word_spans {spans.SPANS}, byte_spans {spans.SPANS}, item_ids array<string>"
    )
    keep_cols = ["doc_id", row_key()]
    return map_texts(
        docs,
        keep_cols,
        lambda texts: broadcast_index.value.scan(texts),
        f"n_words long, {fields}",
    )


def _merge_matches(found: DataFrame, more: DataFrame) -> DataFrame:
    def concat_matches(name: str) -> Column:
        return F.coalesce(F.concat(name, f"more.{name}"), name)

    merged_cols = {
        "word_spans": spans.union(concat_matches("word_spans")),
        "byte_spans": spans.union(concat_matches("byte_spans")),
        "item_ids": F.sort_array(F.array_distinct(concat_matches("item_ids"))),
    }
    more = materialize(
        _filter_matched_rows(more).select(
            "row_key", F.struct(*merged_cols).alias("more")
        )
    )
    joined = found.join(more.hint("merge"), "row_key", "left")
    return materialize(joined.withColumns(merged_cols)[found.columns])


def _filter_matched_rows(found: DataFrame) -> DataFrame:
    return found.filter(F.size("word_spans") > 0).dropDuplicates(["row_key"])
