"""Exact substring deduplication across documents, using a sparse suffix array.

Sorting all suffixes would shuffle about 50 times the corpus size. Instead, every window of the
minimum match length is represented by its *anchor* (minimizer): the start of its substring, about
half as long, with the smallest hash. Equal windows have their anchors at the same offset, so no
match is missed.

1. Anchors are counted. Those that occur in only one document cannot be part of a match.
2. Each block sorts the suffixes at its remaining anchors, truncated where their last window ends,
   and emits them as front-coded runs. Suffixes are partitioned by their leading bytes, so matching
   suffixes land in the same shard.
3. Each shard merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   lengths. These and the few bytes before each anchor determine exactly which windows are equal.
4. The spans of the duplicate windows are shuffled back to their blocks, which remove them.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from stillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    groups,
    merge_spans,
    mix,
    sizes_to_offsets,
)
from stillwatch.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlock,
    BlockPartitioner,
    make_table_factory,
)
from stillwatch.llm.spans import SPANS
from stillwatch.llm.string_merge import front_encode, merge_runs
from stillwatch.llm.words import sliding_uint64_view

MIN_MATCH_BYTES = 50
HOT_ANCHOR_DOCS = 2000

_RUNS_SCHEMA = "shard int, block int, run array<binary>, settled binary"
_REMOVALS_SCHEMA = "block int, spans binary"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {SPANS}, kept binary"
_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("row", "<i4"), ("position", "<i4")]
    + [(name, "<i2") for name in ("shared", "length", "context_length")]
)
_SCAN_CHUNK_BYTES = 2**16


class _Suffix(NamedTuple):
    """A suffix starting at an anchor, with its left context (reversed) and source location."""

    string: bytes
    context: bytes
    doc_id: int
    row: int
    position: int


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_MATCH_BYTES,
    hot_docs: int = HOT_ANCHOR_DOCS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a smaller ``doc_id``.

    Texts are treated as UTF-8 bytes. Matches are exact, are evaluated against the original input,
    may overlap, and never cross document boundaries. Duplicates within a block are resolved
    locally, so only one copy is shuffled. To avoid skew, an anchor that occurs in more than
    ``hot_docs`` documents is split into its windows, which are distributed across all shards.
    Neither ``hot_docs`` nor ``block_bytes`` affects the result. A heavily duplicated row is
    distributed across all blocks, and each block processes it once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and
    the ``kept`` bytes. A removal may split a multi-byte character. Null texts are treated as empty,
    and long texts are not truncated. Rows with the same id, identical or not, are not deduplicated
    against each other. Rows with a null id are excluded from matching and kept intact. Other
    columns are ignored. Empty input produces empty output.

    Raises:
        ValueError: If ``min_length`` is not between 16 and 1,000.
    """
    if not 16 <= min_length <= 1000:
        raise ValueError("min_length must be between 16 and 1000")
    partitioner = BlockPartitioner(docs, block_bytes, may_repeat=True)
    make_removals = make_table_factory(_REMOVALS_SCHEMA)

    def merge_shard(runs: pa.Table) -> pa.Table:
        return make_removals(
            list(zip(*_find_removal_spans(runs.to_pylist(), min_length)))
        )

    build_runs = partial(
        _build_sorted_runs,
        window=min_length,
        hot_docs=hot_docs,
        n_shards=partitioner.count,
    )
    runs_df = partitioner.with_key_counts(
        partial(_anchor_keys, window=min_length), build_runs, _RUNS_SCHEMA
    )
    return partitioner.receive(
        runs_df.groupBy("shard").applyInArrow(merge_shard, _REMOVALS_SCHEMA),
        _cut,
        _RESULT_SCHEMA,
    )


def _iter_text_anchors(
    text: bytes, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's anchor hashes and (position, first window start, last window end) rows."""
    anchor_width = 8 * (window // 16)
    for chunk_start in range(0, len(text) - window + 1, _SCAN_CHUNK_BYTES):
        words = (
            sliding_uint64_view(
                text[chunk_start : chunk_start + _SCAN_CHUNK_BYTES + window - 1]
            )
            * GOLDEN_RATIO_64
        )
        words ^= words >> 32
        hashes = np.zeros(len(words) + 8 - anchor_width, dtype=np.uint64)
        for step in range(0, anchor_width, 8):
            hashes += words[step : step + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        n_candidates = window - anchor_width + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        starts = np.flatnonzero(is_run_start(minimizers))
        positions = minimizers[starts].astype(np.uint32)
        ends = np.append(starts[1:], len(minimizers)) + (window - 1)
        yield hashes[positions], chunk_start + np.array([positions, starts, ends]).T


def _iter_block_anchors(
    block: DocumentBlock, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, (doc_id, text) in enumerate(zip(block.doc_ids, block.texts)):
        if doc_id is not None and block.first_rows[row] == row:
            yield from ((row, *anchors) for anchors in _iter_text_anchors(text, window))


def _anchor_keys(block: DocumentBlock, window: int) -> np.ndarray:
    sorted_hashes = [
        np.sort(hashes) for _, hashes, _ in _iter_block_anchors(block, window)
    ]
    return mix(
        np.concatenate(
            [
                np.empty(0, np.uint64),
                *(keys[is_run_start(keys)] for keys in sorted_hashes),
            ]
        )
    )


def _build_sorted_runs(
    block: DocumentBlock, count: Callable, window: int, hot_docs: int, n_shards: int
) -> list[tuple]:
    """Build one sorted run per shard, and emit block-local duplicates to the block's own shard."""
    chunks = list(_iter_block_anchors(block, window))
    if not chunks:
        return []
    rows, hashes, locations = zip(*chunks)
    rows = np.repeat(rows, list(map(len, hashes)))
    counts = count(mix(np.concatenate(hashes)))
    shared_anchors = np.column_stack([rows, counts, np.concatenate(locations)])[
        counts > 1
    ]
    first_doc_by_substring = {}
    local_removals = []
    suffixes_by_shard = defaultdict(list)
    anchor_width = 8 * (window // 16)

    def register_span(row: int, start: int, end: int) -> bool:
        doc_id = block.doc_ids[row]
        if (
            first_doc_by_substring.setdefault(block.texts[row][start:end], doc_id)
            == doc_id
        ):
            return True
        local_removals.extend((row, start, end))
        return False

    def emit_suffix(
        row: int, position: int, start: int, end: int, shard_key_bytes: int
    ) -> None:
        text = block.texts[row]
        string = text[position:end]
        context = text[start:position][::-1]
        shard = xxh3_64_intdigest(string[:shard_key_bytes]) % n_shards
        suffixes_by_shard[shard].append(
            _Suffix(string, context, block.doc_ids[row], row, position)
        )

    for row, n_docs, position, start, end in map(np.ndarray.tolist, shared_anchors):
        if not register_span(row, start, end):
            continue
        if n_docs <= hot_docs:
            emit_suffix(row, position, start, end, anchor_width)
            continue
        for window_start in range(start, end - window + 1):
            if register_span(row, window_start, window_start + window):
                emit_suffix(
                    row, window_start, window_start, window_start + window, window
                )

    runs = [
        (shard, block.number, _encode_run(run), None)
        for shard, run in suffixes_by_shard.items()
    ]
    runs.append(
        (block.number, block.number, None, np.array(local_removals, "<i4").tobytes())
    )
    return list(zip(*runs))


def _encode_run(run: list[_Suffix]) -> list[bytes]:
    """Sort, front-code and compress a run. Headers are split into byte planes to compress well."""
    strings, contexts, doc_ids, rows, positions = zip(*sorted(run))
    lcps, tails = zip(*front_encode(strings))
    columns = (
        doc_ids,
        rows,
        positions,
        lcps,
        list(map(len, strings)),
        list(map(len, contexts)),
    )
    byte_planes = (
        np.rec.fromarrays(columns, _HEADER_DTYPE)
        .view(np.uint8)
        .reshape(len(run), -1)
        .T.tobytes()
    )
    return [
        zstandard.compress(part)
        for part in (byte_planes, b"".join(tails), b"".join(contexts))
    ]


def _decode_run(run: list[bytes]) -> tuple[np.ndarray, bytes, bytes]:
    byte_planes, tails, contexts = map(zstandard.decompress, run)
    headers = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(_HEADER_DTYPE.itemsize, -1)
        .T.tobytes()
    )
    return np.frombuffer(headers, _HEADER_DTYPE), tails, contexts


def _iter_front_coded(headers: np.ndarray, tails: bytes) -> Iterator[tuple[int, bytes]]:
    offsets = sizes_to_offsets(headers["length"] - headers["shared"]).tolist()
    return zip(
        headers["shared"].tolist(),
        (tails[start:end] for start, end in zip(offsets, offsets[1:])),
    )


def _find_removal_spans(runs: list[dict], window: int) -> Iterator[tuple[int, bytes]]:
    """Merge a shard's runs and yield block numbers with packed (row, start, end) removal spans."""
    yield from ((run["block"], run["settled"]) for run in runs if run["settled"])
    runs = [run for run in runs if run["run"]]
    if not runs:
        return
    run_headers, tails, packed_contexts = zip(
        *(_decode_run(run["run"]) for run in runs)
    )
    headers = np.concatenate(run_headers)
    merged = merge_runs(list(map(_iter_front_coded, run_headers, tails)))
    source_runs, lcps = np.fromiter(
        ((run, lcp) for run, lcp, _ in merged), (int, 2), len(headers)
    ).T
    suffix_rank = np.argsort(source_runs, kind="stable")
    contexts = np.zeros(
        (len(headers), headers["context_length"].max() + 1), dtype=np.uint8
    )
    context_mask = np.arange(contexts.shape[1]) < headers["context_length"][:, None]
    contexts[context_mask] = np.frombuffer(b"".join(packed_contexts), np.uint8)

    min_shift, max_shift = _find_repeated_windows(
        headers, suffix_rank, lcps, contexts, window
    )
    starts = headers["position"] - max_shift
    ends = headers["position"] - min_shift + window
    spans = np.column_stack([headers["row"], starts, ends])[max_shift >= 0].astype(
        "<i4"
    )
    blocks = np.repeat([run["block"] for run in runs], list(map(len, run_headers)))[
        max_shift >= 0
    ]
    yield from ((block, spans[indices].tobytes()) for block, indices in groups(blocks))


def _find_repeated_windows(
    headers: np.ndarray,
    suffix_rank: np.ndarray,
    suffix_lcps: np.ndarray,
    contexts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum shift of each anchor's duplicate windows, or -1 if none.

    A window's ``shift`` is the number of bytes by which it starts before its anchor. Two windows
    with the same shift are equal if their contexts match for ``shift`` bytes and their suffixes
    match for the rest. Each condition corresponds to a contiguous range in sorted order.
    """
    context_order = np.argsort(contexts.view(f"S{contexts.shape[1]}")[:, 0])
    mismatches = contexts[context_order[1:]] != contexts[context_order[:-1]]
    mismatches[:, -1] = True
    context_lcps = np.append(0, mismatches.argmax(axis=1))
    context_rank = np.argsort(context_order)
    min_shift, max_shift = np.full((2, len(headers)), -1)
    for shift in range(contexts.shape[1]):
        has_full_window = (headers["context_length"] >= shift) & (
            headers["length"] >= window - shift
        )
        candidates = np.flatnonzero(has_full_window)
        suffix_group = np.cumsum(suffix_lcps < window - shift)[suffix_rank[candidates]]
        context_group = np.cumsum(context_lcps < shift)[context_rank[candidates]]
        window_keys = suffix_group << 32 | context_group
        order = np.argsort(window_keys)
        candidates = candidates[order]
        is_group_start = is_run_start(window_keys[order])
        doc_ids = headers["doc_id"][candidates]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        duplicates = candidates[doc_ids > min_doc_ids]
        min_shift[duplicates[max_shift[duplicates] < 0]] = shift
        max_shift[duplicates] = shift
    return min_shift, max_shift


def _cut(block: DocumentBlock, removals: pa.Table) -> list:
    packed_spans = b"".join(removals["spans"].to_pylist())
    rows, starts, ends = np.frombuffer(packed_spans, "<i4").reshape(-1, 3).T
    removed_spans, kept_texts = [[]] * len(block.texts), list(block.texts)
    for row, indices in groups(rows):
        removed_spans[row] = merge_spans(starts[indices], ends[indices])
        bounds = [0, *(bound for span in removed_spans[row] for bound in span), None]
        kept_texts[row] = b"".join(
            kept_texts[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    removed_spans, kept_texts = (
        [values[row] for row in block.first_rows]
        for values in (removed_spans, kept_texts)
    )
    return [block.doc_ids, list(map(len, block.texts)), removed_spans, kept_texts]
