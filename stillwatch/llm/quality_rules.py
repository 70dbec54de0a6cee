"""Rule-based quality filtering at the document and host level."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.arrays import is_run_start, find_sorted, mix
from stillwatch.llm.documents import map_texts, row_key
from stillwatch.llm.words import Words
from stillwatch.operators.lookups import LookupTable
from stillwatch.runtime import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
# Bounds the prior strength to between 1 and 1,000 documents.
_CORRELATION_RANGE = 1 / 1001, 1 / 2


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Only the first two reject a document directly, but failing any document-level rule counts
    towards the host's failure rate.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words inside repeated word trigrams.
        max_symbol_percent: Maximum number of symbols per 100 words.
        max_dup_lines: Maximum number of lines that duplicate an earlier line of the text.
        word_length: Allowed range for the mean word length.
        max_host_failure_rate: Hosts with a higher smoothed failure rate are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_lines: int = 10
    word_length: tuple[float, float] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate matching documents that are too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate matching documents that fail any rule."""
        n_words = F.col("n_words")
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbol_percent * n_words)
            | (F.col("n_dup_lines") > self.max_dup_lines)
            | ~F.col("word_chars").between(
                *(length * n_words for length in self.word_length)
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates; ``strength`` is its pseudo-count in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts_df: DataFrame) -> Self:
        """Fit a beta-binomial to per-host ``n_docs`` and ``n_failed`` by the method of moments."""
        size = F.col("n_docs").cast("double")
        failed = F.col("n_failed").cast("double")
        sums = [
            F.zeroifnull(F.sum(term))
            for term in (size, size**2, failed, failed**2 / size)
        ]
        n_hosts, n_docs, squared_sizes, n_failed, sum_squares = hosts_df.agg(
            F.count("*"), *sums
        ).first()
        if not n_docs:
            return cls(0.0, 1.0)
        mean = n_failed / n_docs
        binomial_ss = mean * (1 - mean) * (n_hosts - 1)
        max_ss = mean * (1 - mean) * (n_docs - squared_sizes / n_docs)
        observed_ss = sum_squares - n_failed * mean
        correlation = (
            (observed_ss - binomial_ss) / (max_ss - binomial_ss)
            if max_ss > binomial_ss
            else 0
        )
        return cls(mean, 1 / float(np.clip(correlation, *_CORRELATION_RANGE)) - 1)

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return a host's posterior mean failure rate given its observed counts."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute full-text quality metrics and host failure rates, and flag the documents to keep.

    A document is ``kept`` unless it is ``base_failed`` or its host is rejected. Host failure rates
    are shrunk towards a prior fitted to all hosts, so one bad page does not get a small host
    rejected. Texts are read once and never shuffled. Rates are broadcast only if their measured
    size allows.

    Returns one row per input row: ``doc_id``, ``row_key``, ``host``, the ``METRIC_COLUMNS``,
    ``base_failed``, ``host_failure_rate`` and ``kept``. A null or empty text has all-zero metrics
    and fails. A row with a null host has a null rate, so only ``base_failed`` applies. Ids are
    passed through and may be null or duplicated; duplicate rows are each counted. Other columns
    are ignored. Empty input produces empty output.
    """
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    passthrough_columns = ["doc_id", row_key(), F.col(host).alias("host")]
    metrics_df = materialize(
        map_texts(docs, passthrough_columns, _compute_metrics, metrics_schema)
    )
    host_rates = LookupTable.of(
        compute_host_failure_rates(metrics_df, thresholds).select(
            "host", "host_failure_rate"
        )
    )
    host_rejected = F.zeroifnull("host_failure_rate") > thresholds.max_host_failure_rate
    return host_rates.join_to(metrics_df, ["host"], "left").select(
        *metrics_df.columns,
        thresholds.base_failed().alias("base_failed"),
        "host_failure_rate",
        (~thresholds.base_failed() & ~host_rejected).alias("kept"),
    )


def compute_host_failure_rates(
    metrics_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the smoothed ``host_failure_rate`` for each host."""
    hosts_df = (
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(thresholds.any_failed()).alias("n_failed"),
        )
    )
    rate = BetaPrior.fit(hosts_df).shrink(F.col("n_failed"), F.col("n_docs"))
    return hosts_df.withColumn("host_failure_rate", rate)


def _compute_metrics(texts: list[bytes]) -> list:
    words = Words(texts)
    return [
        words.counts,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(_REPEAT_WINDOW)
    keys = hashes + mix(words.text_of[window_starts])
    sorted_keys = np.sort(keys)
    repeat_starts = window_starts[
        find_sorted(sorted_keys[~is_run_start(sorted_keys)], keys) >= 0
    ]
    is_repeated = np.zeros(len(words.starts), dtype=bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.text_of[is_repeated], minlength=len(words.counts))
