"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = "row_key finding score label block host n_words piece length removed_lines row".split()


def table(spark, fields, rows):
    """Create a DataFrame from tuples. ``fields`` maps each column name to its Arrow type."""
    records = [dict(zip(fields, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(fields))
    ).coalesce(2)


def documents(spark, rows):
    """Create a DataFrame from (id, text) pairs, with extra columns that must not affect results."""
    fields = {"doc_id": "int64", "text": "string"} | dict.fromkeys(
        ["source", *CONFLICTING_COLUMNS], "string"
    )
    return table(spark, fields, [(*row, None, *CONFLICTING_COLUMNS) for row in rows])


def read_texts(tables, name="documents"):
    columns = pq.read_table(f"{tables}/{name}.parquet").to_pydict()
    return list(zip(next(iter(columns.values())), columns["text"]))


def words(rng, count, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(random.Random(seed), count))


def make_edge_case_rows():
    """Build rows with null, empty, blank and very long texts, and null, extreme and duplicate ids."""
    short_text = "\n".join(make_text(line, 15) for line in range(4))
    long_text = "\n".join(make_text(100 + line, 200) for line in range(300))
    return [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n\n\n\n\r"),
        (5, short_text),
        (5, short_text),
        (6, short_text),
        (6, "another text under the same id"),
        (None, short_text),
        (None, None),
        (-(2**63), long_text),
        (2**63 - 1, f"Über 北 🙂 \x00\n{long_text}"),
    ]
