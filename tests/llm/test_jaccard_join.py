import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from stillwatch.llm import jaccard_join, jobs
from stillwatch.llm.jaccard_join import find_near_duplicate_groups
from stillwatch.llm.segments import Segments, JaccardSimilarity
from tests.llm import corpus, naive


def make_near_duplicate_texts(seed, count, vocab_size=5000):
    """Generate texts by slightly editing earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        corpus.words(rng, size, vocab_size) for size in (1, 3, 6, 12, 25, 60, 150, 700)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos, delete_ratio, insert_ratio = rng.randrange(
                len(words) + 1
            ), *rng.choices([0, 0.5, 1], k=2)
            max_span = len(words) // 8 + 1
            words[pos : pos + int(delete_ratio * max_span)] = corpus.words(
                rng, int(insert_ratio * max_span), vocab_size
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def get_candidate_pairs(texts, similarity):
    segments = Segments([text.encode() for text in texts], similarity)
    key_counts = Counter(segments.all_keys().tolist())
    entries = segments.entries(
        lambda keys: np.array([key_counts[key] for key in keys.tolist()])
    )
    postings = defaultdict(list)
    for key, text_idx, _, is_indexed in zip(*entries):
        postings[key] += [text_idx] * int(is_indexed)
    pairs = (
        (a, b)
        for key, a, is_probe, _ in zip(*entries)
        if is_probe
        for b in postings[key]
    )
    return {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}


@pytest.mark.parametrize("threshold", ["3/10", "1/2", "4/5", "19/20", "1"])
@pytest.mark.parametrize("shingle_words, vocabulary", [(5, 5000), (1, 5000), (1, 30)])
def test_candidates_include_every_similar_pair(threshold, shingle_words, vocabulary):
    texts = make_near_duplicate_texts(threshold, 200, vocabulary)
    shingle_sets = [naive.shingles(text, shingle_words) for text in texts]
    similar_pairs = naive.find_similar_pairs(shingle_sets, Fraction(threshold))
    assert (
        set()
        < similar_pairs
        <= get_candidate_pairs(
            texts, JaccardSimilarity(Fraction(threshold), shingle_words)
        )
    )


def test_passage_shared_by_all_texts_yields_few_candidates():
    texts = [
        f"{corpus.make_text(0, 60)} {corpus.make_text(seed, 50)}"
        for seed in range(1, 400)
    ]
    assert len(get_candidate_pairs(texts, JaccardSimilarity(Fraction(4, 5), 5))) < len(
        texts
    )


def test_groups_match_brute_force_across_many_blocks(spark):
    texts = make_near_duplicate_texts(1, 500)
    boundary_texts = [corpus.make_text(7, count + 4) for count in (100, 80, 63)]
    rows = [(n * 37 % 503, text) for n, text in enumerate(texts + boundary_texts)]
    rows += [
        (600, texts[5].upper()),
        (601, "É a"),
        (602, "é a"),
        (603, "é\tA\n"),
        (604, "a é"),
    ]
    groups = find_near_duplicate_groups(
        corpus.documents(spark, rows), block_bytes=50_000
    )
    naive.assert_rows_equal(groups.drop("row_key"), naive.near_duplicates(rows))


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    below_threshold_row = (0, f"{corpus.make_text(1, 85)} {corpus.make_text(2, 15)}")
    rows = [
        below_threshold_row,
        *((n, f"{corpus.make_text(1, 100)} copy{n}") for n in range(1, 2001)),
    ]
    near_misses = {
        n: f"{corpus.make_text(1, 88)} {corpus.make_text(n, 13)}"
        for n in range(3000, 4000)
    }
    groups = find_near_duplicate_groups(
        corpus.documents(spark, [*rows, *near_misses.items()])
    )
    group_sizes = dict(groups.groupBy("component_id").count().collect())
    assert group_sizes == {0: 1, 1: 2000} | dict.fromkeys(near_misses, 1)
    assert sum(pair_counts) < 20 * len(rows)


def test_matches_brute_force_on_sample_data(spark, sample_tables):
    expected = naive.near_duplicates(corpus.read_texts(sample_tables))
    naive.assert_rows_equal(
        jobs.near_duplicate_components(spark, sample_tables), expected
    )


def test_handles_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    groups = find_near_duplicate_groups(corpus.documents(spark, rows))
    naive.assert_rows_equal(groups.drop("row_key"), naive.near_duplicates(rows))
    assert find_near_duplicate_groups(corpus.documents(spark, [])).isEmpty()
