import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch.llm import jobs
from stillwatch.llm.arrays import sigmoid
from stillwatch.llm.network import CalibratedMLP, fit_temperature
from stillwatch.llm.quality_classifier import QualityClassifier
from stillwatch.llm.random_indexing import (
    DIMENSIONS,
    fit_word_vectors,
    pool_word_vectors,
)
from stillwatch.llm.tables import read_table
from stillwatch.llm.training import labelled_sample, get_training_labels
from tests.llm import corpus

LABEL_FIELDS = {"doc_id": "int64", "label": "int32"}


def test_predicts_quality_on_held_out_documents(spark, sample_tables):
    scores = jobs.quality_scores(spark, sample_tables)
    rows = scores.join(
        read_table(spark, sample_tables, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert len(correct) >= 5 and np.mean(correct) >= 0.85


def test_training_labels_exclude_held_out_documents(spark):
    labels = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("quality")
    )
    train_ids = {row.doc_id for row in get_training_labels(labels, "quality").collect()}
    assert train_ids == {n for n in range(200) if zlib.crc32(b"%d" % n) % 5}


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = corpus.documents(spark, [(n, str(n)) for n in range(900)])
    labels = corpus.table(spark, LABEL_FIELDS, [(n, n % 2) for n in range(2000)])
    first, second = (
        labelled_sample(df, labels, 50).collect() for df in (docs, docs.repartition(3))
    )
    assert len(first) == 50 and sorted(first) == sorted(second)


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    rng = random.Random(1)
    templates = {
        "the {} sleeps here": ["cat", "dog"],
        "we paid {} coins": ["ten", "six"],
    }
    texts = [
        template.format(rng.choice(words))
        for template, words in [*templates.items()] * 50
    ]
    docs = corpus.documents(spark, list(enumerate(texts)))
    vectors = fit_word_vectors(docs)
    cat, dog, ten = pool_word_vectors([b"cat", b"dog", b"ten"], vectors)[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and abs(cat @ ten) < 0.5
    assert np.array_equal(vectors, fit_word_vectors(docs.repartition(3)))


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    probabilities = CalibratedMLP(inputs[:2000], labels[:2000]).probabilities(
        inputs[2000:]
    )
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (3, None), (5, 1), (6, 0), (6, 1), (None, 1)]]
)
def test_handles_edge_case_rows(spark, labels):
    rows = corpus.make_edge_case_rows()
    docs = corpus.documents(spark, rows)
    scored = (
        QualityClassifier.fit(docs, corpus.table(spark, LABEL_FIELDS, labels))
        .score(docs)
        .collect()
    )
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 < row.score < 1 for row in scored)
    assert [row.score for row in scored[:4]] == pytest.approx([scored[0].score] * 4)


def test_handles_empty_corpus(spark):
    docs = corpus.documents(spark, [])
    assert (
        QualityClassifier.fit(docs, corpus.table(spark, LABEL_FIELDS, [(1, 1)]))
        .score(docs)
        .isEmpty()
    )
