import os
import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stillwatch.llm import jobs, string_merge
from stillwatch.llm.blocks import BlockPartitioner
from stillwatch.llm.string_merge import front_encode, merge_runs
from stillwatch.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import corpus, naive


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_merge_runs_yields_sorted_strings_with_lcp_lengths(runs):
    merged = list(merge_runs([front_encode(run) for run in runs]))
    strings = [string for *_, string in merged]
    assert strings == sorted(sum(runs, []))
    assert [
        [s for source, _, s in merged if source == run_idx]
        for run_idx in range(len(runs))
    ] == runs
    pairs = zip([b"", *strings], strings)
    assert [lcp for _, lcp, _ in merged] == [
        len(os.path.commonprefix(p)) for p in pairs
    ]


def test_merge_runs_compares_each_matching_byte_at_most_once(monkeypatch):
    original_common_prefix = string_merge.common_prefix
    matched_bytes = []
    strings = [b"x" * 100 + b"%03d" % n for n in range(400)]
    runs = [list(front_encode(strings[run_idx::8])) for run_idx in range(8)]

    def common_prefix_spy(a, b, known_lcp):
        matched_bytes.append(original_common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + matched_bytes[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    total_lcp = sum(lcp for _, lcp, _ in merge_runs(runs))
    assert sum(matched_bytes) == total_lcp - sum(lcp for run in runs for lcp, _ in run)


@pytest.mark.parametrize("size, hot_docs", [(50, 10**6), (50, 3), (17, 10)])
def test_matches_brute_force_near_minimum_match_length(spark, size, hot_docs):
    rng = random.Random(size)
    sources = ["".join(rng.choices("ab\0é", k=300)), "a" * 300, "ab " * 100]

    def make_fragment():
        start = rng.randrange(200)
        substring = rng.choices(sources, [8, 1, 1])[0][
            start : start + size + rng.randrange(-15, 9)
        ]
        return substring + "".join(rng.choices("abc", k=rng.choice([0, 1, 30])))

    rows = [
        (n * 37 % 211, "".join(make_fragment() for _ in range(n % 5)))
        for n in range(200)
    ]
    result = remove_repeated_substrings(
        corpus.documents(spark, rows), size, hot_docs, 4000
    )
    naive.assert_rows_equal(result, naive.find_repeated_substrings(rows, size))


def test_matches_brute_force_on_sample_data(spark, sample_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in naive.find_repeated_substrings(
            corpus.read_texts(sample_tables)
        )
    ]
    naive.assert_rows_equal(jobs.repeated_substrings(spark, sample_tables), expected)


def test_heavily_duplicated_row_is_spread_across_blocks_without_data_loss(spark):
    passage = corpus.make_text(0, 20)
    rows = [
        (n, f"{corpus.make_text(n, 20)} {passage * (n % 50 == 0)}")
        for n in range(1, 201)
    ]
    rows += [(120, f"{passage} and {corpus.make_text(180, 20)}")] * 100
    docs = corpus.documents(spark, rows)

    partitioner = BlockPartitioner(docs, block_bytes=6000, may_repeat=True)
    empty_messages = spark.createDataFrame([], "block int")
    block_sizes = partitioner.receive(
        empty_messages, lambda block, _: [[len(block.texts)]], "size int"
    )
    block_sizes = [size for (size,) in block_sizes.collect()]
    assert (
        sum(block_sizes) == len(rows)
        and max(block_sizes) < 2 * len(rows) / partitioner.count
    )

    result = remove_repeated_substrings(docs, block_bytes=6000)
    naive.assert_rows_equal(result, naive.find_repeated_substrings(rows))


def test_handles_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    result = remove_repeated_substrings(
        corpus.documents(spark, rows), block_bytes=50_000
    )
    naive.assert_rows_equal(result, naive.find_repeated_substrings(rows))
    assert remove_repeated_substrings(corpus.documents(spark, [])).isEmpty()
