import numpy as np
import pytest

from stillwatch.llm import jobs
from stillwatch.llm.quality_rules import METRIC_COLUMNS, BetaPrior, apply_quality_rules
from tests.llm import corpus, naive


def expected(rows):
    for doc_id, text in rows:
        metrics = naive.compute_rule_metrics(text)
        failed = metrics[0] < 50 or 100 * metrics[-1] > 50 * metrics[0]
        yield doc_id, *metrics, failed, not failed


def test_metrics_match_brute_force(spark, sample_tables):
    result = jobs.rule_verdicts(spark, sample_tables).drop("host", "host_failure_rate")
    naive.assert_rows_equal(result, expected(corpus.read_texts(sample_tables)))


def test_host_filter_rejects_passing_documents_only_with_enough_evidence(spark):
    counts_by_host = {"spam": (2, 60), "unlucky": (1, 2), None: (1, 60)}
    counts_by_host |= {f"fine{n}": (30, n % 3) for n in range(400)}
    rows = [
        (0, text, host)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for text in [corpus.make_text(1, 60)] * n_passed + ["buy now"] * n_failed
    ]
    docs = corpus.table(
        spark, {"doc_id": "int64", "text": "string", "domain": "string"}, rows
    )
    result = apply_quality_rules(docs, host="domain")
    rejected = result.filter("NOT base_failed AND NOT kept")
    assert [row.host for row in rejected.collect()] == ["spam"] * 2
    assert result.filter("base_failed AND kept").isEmpty()


def test_beta_prior_fit_recovers_parameters_from_counts(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 80, 5000)
    rows = zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, 5000)))
    prior = BetaPrior.fit(
        corpus.table(spark, {"n_docs": "int64", "n_failed": "int64"}, rows)
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_handles_edge_case_rows(spark):
    boundary_rows = [
        (7, corpus.make_text(1, 49)),
        (8, corpus.make_text(1, 25) + " <a>" * 25),
    ]
    rows = (
        corpus.make_edge_case_rows()
        + boundary_rows
        + [(9, "a\xa0b\n\na\xa0b\n\na\xa0b\r")]
    )
    result = apply_quality_rules(corpus.documents(spark, rows))
    naive.assert_rows_equal(
        result.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept"), expected(rows)
    )
    assert apply_quality_rules(corpus.documents(spark, [])).isEmpty()
