import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from stillwatch.llm import jobs, tokens
from stillwatch.llm.bins import pack_best_fit_decreasing, consolidate_bins
from stillwatch.llm.packing import assemble_sequences, pack_pieces
from stillwatch.llm.tokens import CachingEncoder, tokenize
from tests.llm import corpus, naive

FRAGMENTS = [*"  \n\t\xa0\x1c\x85 aé北🙂1.\0", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer)


def packed_ids(ids):
    return np.array(ids, "<u4").tobytes()


def tokenize_and_chunk(tokenizer, rows):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            yield doc_id, piece_idx, start, end - start, packed_ids(ids[start:end])


def assert_no_gaps(packed, capacity=1024):
    sequence_lengths = defaultdict(int)
    for row in packed.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    assert encoder.encode(texts) == list(map(packed_ids, expected_ids))


@pytest.mark.parametrize("normalizer", [None, normalizers.Replace(" ", "")])
def test_caching_encoder_matches_tokenizer_with_full_cache_or_custom_normalizer(
    monkeypatch, normalizer
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path())
    tokenizer.normalizer = normalizer
    encoder = CachingEncoder(tokenizer)
    for text in "a part of a cat", "a cat a log of some thing or other":
        assert encoder.encode([text]) == [packed_ids(tokenizer.encode(text).ids)]


def test_consolidation_uses_fewer_bins_than_best_fit():
    bins = pack_best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)
    assert len(bins) == 3
    assert sorted(map(sorted, consolidate_bins(bins, 10))) == [[2, 3, 5], [2, 4, 4]]


def test_consolidation_removes_most_excess_bins_on_triplets():
    rng = random.Random(1)
    length_pairs = [
        (rng.randrange(380, 490), rng.randrange(251, 300)) for _ in range(600)
    ]
    bins = pack_best_fit_decreasing(
        [n for a, b in length_pairs for n in (a, b, 1000 - a - b)], 1000
    )
    assert len(consolidate_bins(bins, 1000)) - 600 < (len(bins) - 600) / 3


@given(st.lists(st.integers(1, 30)))
def test_consolidation_preserves_lengths_and_never_lowers_sum_of_squared_loads(lengths):
    for before in pack_best_fit_decreasing(lengths, 30), [
        [length] for length in lengths
    ]:
        after = consolidate_bins(before, 30)
        assert Counter(sum(after, [])) == Counter(lengths)
        assert all(0 < sum(contents) <= 30 for contents in after)
        assert sum(sum(b) ** 2 for b in after) >= sum(sum(b) ** 2 for b in before)


def test_packs_entire_corpus_with_high_utilisation(spark, sample_tables, tokenizer):
    packed = jobs.packed_pieces(spark, sample_tables)
    pieces = tokenize_and_chunk(tokenizer, corpus.read_texts(sample_tables))
    expected = [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    naive.assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert np.mean(assert_no_gaps(packed)) > 0.99 * 1024


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tokenizer):
    rows = corpus.make_edge_case_rows() + [(7, " a" * 1023), (8, " a" * 1024)]
    packed = pack_pieces(
        tokenize(corpus.documents(spark, rows), jobs.resolve_tokenizer_path()),
        shard_pieces=99,
    )
    naive.assert_rows_equal(
        packed.drop("sequence_id", "offset"), tokenize_and_chunk(tokenizer, rows)
    )
    assert_no_gaps(packed)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    for row in packed.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )
    assert pack_pieces(
        tokenize(corpus.documents(spark, []), jobs.resolve_tokenizer_path())
    ).isEmpty()


def test_passes_through_extra_columns(spark):
    fields = dict.fromkeys(["length", "serial", "shard", "offset"], "int64")
    assert pack_pieces(corpus.table(spark, fields, [(3, 7, 8, 9)])).collect() == [
        (3, 7, 8, 0, 0)
    ]


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 1024"):
        pack_pieces(corpus.table(spark, {"length": "int64"}, [(length,)]))
