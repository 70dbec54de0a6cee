"""Helpers for comparing job output with expected rows, ignoring row order."""

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np

from tests.fleet import to_dicts

_, *_LINES = (Path(__file__).parent / "report_columns.txt").read_text().splitlines()
EXPECTED_COLUMNS = dict(line.split(": ") for line in _LINES)


def run_and_check_schema(job, spark, tables):
    """Run a job, assert that its output has exactly the expected schema, and return the output."""
    result = job(spark, tables)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[job.__name__]
    return result


def assert_rows_equal(result, expected):
    """Assert that the rows match on the result's columns, ignoring order.

    Nested and binary values in ``expected`` are first converted to the report format.
    """
    columns = result.columns
    actual_rows = Counter(
        tuple(map(_comparable, row.values())) for row in to_dicts(result)
    )
    expected_rows = Counter(
        tuple(_comparable(_format_cell(row, name)) for name in columns)
        for row in expected
    )
    assert expected_rows, "nothing is expected, so the comparison would prove nothing"
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        actual_rows == expected_rows
    ), f"columns {columns}\nsurplus {extra}\nmissing {missing}"


def sha256(content):
    data = content.tobytes() if isinstance(content, np.ndarray) else content
    return hashlib.sha256(data).hexdigest()


_SEPARATORS = {"frame_shape": ",", "points": ";,", "boxes": ";,", "contours": "|;,"}


def _format_cell(row, name):
    if name not in row and name.endswith("_sha256"):
        return sha256(row[name.removesuffix("_sha256")])
    value = row[name]
    return (
        _join_nested(value, _SEPARATORS[name])
        if isinstance(value, list | tuple)
        else value
    )


def _join_nested(value, separators):
    if not separators:
        return str(value)
    return separators[0].join(_join_nested(part, separators[1:]) for part in value)


def _comparable(value):
    return round(value, 8) if isinstance(value, float) else value
