"""The documents, insults and benchmark item in these tests are synthetic."""

import pytest

import corpus_pipeline
from stillwatch.runtime import materialize
from tests.llm import corpus

QUESTION = corpus.make_text(9000, 20)
LINES = "\n".join(corpus.make_text(9001 + line, 12) for line in range(3))
DOCUMENT_FIELDS = {"doc_id": "int64", "text": "string", "n_chars": "int64"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: corpus.make_text(n + 1000, 80) + " numbskull nitwit" * (n < 30)
        for n in range(200)
    }
    texts |= {
        200: f"{LINES}\nfirst",
        201: f"second\n{LINES}",
        202: LINES,
        203: f"{texts[50]} more",
        204: f"{corpus.make_text(1, 80)} {QUESTION}",
        205: "you nitwit, you numbskull",
    }
    tables = {
        "documents": (
            DOCUMENT_FIELDS,
            [(n, text, len(text)) for n, text in texts.items()],
        ),
        "labels": (
            {"doc_id": "int64", "toxic": "int32"},
            [(n, int(n < 30)) for n in range(200)],
        ),
        "benchmark": ({"item_id": "int64", "text": "string"}, [(0, QUESTION)]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (fields, rows) in tables.items():
        corpus.table(spark, fields, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids_by_stage = [{*range(30), 205}, {202}, {203}, {204}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert {
            row.doc_id for row in input_docs.join(docs, "doc_id", "anti").collect()
        } == expected
    assert docs.filter("doc_id = 201").collect() == [(201, "second", 6)]


def test_end_to_end_run_packs_remaining_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in packed) == list(range(30, 202))
    assert all(len(row.token_ids) == 4 * row.length for row in packed)


@pytest.mark.parametrize(
    "rows", [corpus.make_edge_case_rows(), []], ids=["odd", "none"]
)
def test_every_stage_handles_edge_case_rows(spark, folder, rows):
    docs = input_docs = corpus.documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
    assert docs.count() == max(len(rows) - 1, 0)
    assert all(
        list(row) == corpus.CONFLICTING_COLUMNS
        for row in docs.select(corpus.CONFLICTING_COLUMNS).collect()
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.filter("piece = 0").count() == docs.count()
