"""Data skew tests: duplicates of one row (same id and text) that make up a third of a table must not overload one task."""

import pytest
from pyspark.sql import functions as F

from stillwatch.llm import spans
from stillwatch.llm.decontamination import remove_contaminated_spans, find_contamination
from stillwatch.llm.line_dedup import remove_repeated_lines
from stillwatch.runtime import defaults
from tests.llm import corpus

REPEATS = 8000
HOT_ID = 10**9
PASSAGE = "one\ntwo\nthree\nfour"

# Disable broadcast joins and lower the AQE skew thresholds so Spark plans these small joins like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


@pytest.fixture
def docs(spark):
    hot_text = F.lit(f"{PASSAGE}\n{corpus.make_text(1, 300)}")
    hot_docs = spark.range(REPEATS, numPartitions=4).select(F.lit(HOT_ID), hot_text)
    unique_docs = spark.range(2 * REPEATS, numPartitions=4).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") == 0, PASSAGE).otherwise(F.hex("id")).alias("text"),
    )
    with defaults(spark, LARGE_TABLE_CONF):
        yield unique_docs.union(hot_docs)


def assert_hot_key_spans_tasks(result):
    rows = result.select(
        "doc_id", F.expr("text LIKE 'one%'"), F.spark_partition_id()
    ).collect()
    hot_rows = [
        (has_passage, partition_id)
        for doc_id, has_passage, partition_id in rows
        if doc_id == HOT_ID
    ]
    assert [has_passage for has_passage, _ in hot_rows] == [False] * REPEATS
    assert len({partition_id for _, partition_id in hot_rows}) > 1


def test_line_dedup_spreads_hot_key_across_tasks(docs):
    assert_hot_key_spans_tasks(remove_repeated_lines(docs))


def test_decontamination_spreads_hot_key_across_tasks(spark, docs):
    benchmark = corpus.table(
        spark, {"item_id": "int64", "text": "string"}, [(0, PASSAGE)]
    )
    assert_hot_key_spans_tasks(
        remove_contaminated_spans(docs, find_contamination(docs, benchmark))
    )


def test_hot_key_line_windows_are_aggregated_without_duplicates(docs, monkeypatch):
    monkeypatch.setattr(spans, "union", lambda intervals: intervals)
    hot_docs = remove_repeated_lines(docs).filter(F.col("doc_id") == HOT_ID)
    assert hot_docs.select(F.size("removed_lines")).first()[0] == 2
