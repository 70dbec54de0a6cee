"""The benchmark items in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stillwatch.llm import decontamination, words
from stillwatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpus, naive

RESULT_COLUMNS = "doc_id", "n_words", "word_spans", "item_ids"


def benchmark(spark, items):
    return corpus.table(spark, {"item_id": "int64", "text": "string"}, items)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 150])
def test_contamination_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    items = [(n, " ".join(corpus.words(rng, n, 6))) for n in (2, 3, 9, 10, 11, 40)]
    items += [items[-1], (100, items[-1][1]), (None, "Él, DIJO"), (5, None), (6, "?!")]
    items += [(7, "ha " * 30)]
    fragments = [text for _, text in items if text] + [
        "él dijo",
        items[5][1][20:70].upper(),
        "x_y",
    ]
    rows = [
        (n, rng.choice(" -\n").join(rng.choices(fragments, k=n % 5))) for n in range(60)
    ]
    docs = corpus.documents(spark, rows)
    matches = find_contamination(
        docs, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    naive.assert_rows_equal(
        matches.select(*RESULT_COLUMNS), naive.contamination(rows, items)
    )


def test_hash_collision_is_not_reported_as_match(monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    items = pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]})
    _, word_spans, _, item_ids = decontamination._BenchmarkIndex(items, 10).scan(
        [b"a d", b"a c d"]
    )
    assert (word_spans, item_ids) == ([[], [(1, 3)]], [[], ["2"]])


def test_removes_contaminated_spans_or_documents(spark):
    docs = corpus.documents(
        spark, [(1, "Süß: Two plus TWO? ünd two, plus two"), (2, "two plus")]
    )
    matches = find_contamination(docs, benchmark(spark, [(1, "two plus two")]))
    cleaned = remove_contaminated_spans(docs, matches)
    naive.assert_rows_equal(
        cleaned.select("doc_id", "text"), [(1, "Süß: ? ünd "), (2, "two plus")]
    )
    assert cleaned.columns == docs.columns
    assert (
        drop_contaminated(docs, matches).collect()
        == docs.filter("doc_id = 2").collect()
    )


@pytest.mark.parametrize(
    "items", [[], [(1, corpus.make_text(399, 200)[-90:]), (2, "the same id")]]
)
def test_handles_edge_case_rows(spark, items):
    rows = corpus.make_edge_case_rows()
    matches = find_contamination(corpus.documents(spark, rows), benchmark(spark, items))
    naive.assert_rows_equal(
        matches.select(*RESULT_COLUMNS), naive.contamination(rows, items)
    )
    assert find_contamination(
        corpus.documents(spark, []), benchmark(spark, items)
    ).isEmpty()
