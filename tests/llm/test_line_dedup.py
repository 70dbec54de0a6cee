import random

import pytest

from stillwatch.llm.line_dedup import remove_repeated_lines
from tests.llm import corpus, naive


@pytest.mark.parametrize("window", [1, 3])
def test_removes_later_duplicate_windows_and_merges_overlaps(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "a ", "A", "é", "", " \t", "b\r"]
    rows = [(n * 37 % 101, "\n".join(rng.choices(lines, k=n % 17))) for n in range(100)]
    result = remove_repeated_lines(corpus.documents(spark, rows), window)
    expected = [
        (doc_id, *values)
        for doc_id, values in naive.repeated_lines(rows, window).items()
    ]
    naive.assert_rows_equal(result.select("doc_id", "text", "removed_lines"), expected)


def test_keeps_duplicate_runs_shorter_than_window(spark):
    rows = [(2, "x\na\nb\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd")]
    result = remove_repeated_lines(corpus.documents(spark, rows))
    expected = [(1, "a\nb\nc\nd", 0), (2, "x\ny\na\nb", 4)]
    naive.assert_rows_equal(
        result.select("doc_id", "text", "n_removed_lines"), expected
    )


def test_handles_edge_case_rows(spark):
    rows = corpus.make_edge_case_rows()
    result = remove_repeated_lines(corpus.documents(spark, rows))
    rows[6], rows[-1] = (6, ""), (2**63 - 1, "Über 北 🙂 \x00")
    actual = result.select("doc_id", "text", "row_key", "finding")
    naive.assert_rows_equal(actual, [(*row, "row_key", "finding") for row in rows])
    assert remove_repeated_lines(corpus.documents(spark, [])).isEmpty()
