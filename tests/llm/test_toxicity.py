"""The insults and abusive sentences in these tests are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stillwatch.llm import jobs
from stillwatch.llm.lexicon import FuzzyLexicon
from stillwatch.llm.tables import read_table
from stillwatch.llm.toxicity import ToxicityModel
from tests.llm import corpus, naive

LABEL_FIELDS = {"doc_id": "int64", "label": "int32"}
INSULTS = ["numbskull", "blockhead", "nitwit", "loser"]
WORDS = st.text("abé", max_size=6)


def predict_toxicity(spark, model, texts):
    scored = model.score(corpus.documents(spark, list(enumerate(texts)))).collect()
    return {text: row.score >= 0.5 for text, row in zip(texts, scored)}


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(1)

    def make_training_text(doc_id):
        insults = rng.sample(INSULTS, rng.choice([1, 2, 3])) if doc_id % 5 == 0 else []
        return " ".join(
            corpus.words(rng, rng.randrange(3, 60), 300) + insults + ["closer"]
        )

    docs = corpus.documents(spark, [(n, make_training_text(n)) for n in range(1500)])
    labels = corpus.table(
        spark, LABEL_FIELDS, [(n, int(n % 5 == 0)) for n in range(1500)]
    )
    return ToxicityModel.fit(docs, labels)


@given(st.sets(WORDS, max_size=12), st.lists(WORDS, max_size=5), st.integers(0, 2))
def test_lexicon_matches_exactly_the_terms_within_max_edits(terms, words, max_edits):
    lexicon = FuzzyLexicon(terms, max_edits)
    for word in words:
        distances = ((term, naive.edit_distance(word, term)) for term in terms)
        assert sorted(lexicon.matches(word)) == sorted(
            d for d in distances if d[1] <= max_edits
        )


def test_wildcard_term_matches_by_prefix():
    lexicon = FuzzyLexicon(["dolt*"])
    matched = [
        bool(lexicon.matches(word)) for word in ("dolt", "doltish", "dol", "boltish")
    ]
    assert matched == [True, True, False, False]


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, learned):
    expected = {
        "what a NUMBSKULL and blockhead": True,
        "what a numb5kull and bl0ckh3ad": True,
        "what a numbskul and blokchead": True,
        "what a numbskulllll and blooooockhead": True,
        "closer and closer": False,
        "sooooo much cloooooser": False,
        "what a numeral and blockade": False,
    }
    assert predict_toxicity(spark, learned, list(expected)) == expected


def test_distinguishes_quotation_from_abuse(spark, learned):
    expected = {
        "you numbskull": True,
        "I said you are a numbskull": True,
        'a 12" pipe, numbskull': True,
        'the heckler shouted "you numbskull, you nitwit" and left': False,
        "the heckler shouted “you numbskull” and left": False,
        "the word numbskull is old": False,
    }
    for model in learned, ToxicityModel.from_terms(INSULTS):
        assert predict_toxicity(spark, model, list(expected)) == expected


def test_predicts_toxicity_on_held_out_documents(spark, large_tables):
    scores = jobs.toxicity_scores(spark, large_tables).filter("held_out")
    rows = scores.join(read_table(spark, large_tables, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) >= 0.9
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) <= 0.01


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (3, None), (5, 1), (6, 0), (6, 1), (None, 1)]]
)
def test_handles_edge_case_rows(spark, labels):
    rows = [
        *corpus.make_edge_case_rows(),
        (7, f"{corpus.make_text(1, 60_000)} you nitwit"),
    ]
    docs = corpus.documents(spark, rows)
    model = ToxicityModel.fit(
        docs, corpus.table(spark, LABEL_FIELDS, labels), seed_terms=INSULTS
    )
    predictions = [
        (row.doc_id, row.score >= 0.5) for row in model.score(docs).collect()
    ]
    assert predictions == [(doc_id, doc_id == 7) for doc_id, _ in rows]


def test_handles_empty_corpus(spark):
    docs = corpus.documents(spark, [])
    assert (
        ToxicityModel.fit(docs, corpus.table(spark, LABEL_FIELDS, [(1, 1)]))
        .score(docs)
        .isEmpty()
    )
