"""Shared training utilities: the held-out split, bounded sampling and an optimizer."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.documents import row_key
from stillwatch.runtime import materialize

_HASH_BUCKETS = 2**52


def is_held_out() -> Column:
    """Return whether a document is in the 20% split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (as ``label``) for documents in the training split."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, choosing those with the smallest hashes of ``key``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    # Pre-filter so that tasks do not each send ``limit`` rows to the final merge.
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.filter(bucket < fraction * _HASH_BUCKETS).orderBy(bucket).limit(limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``row_key``, ``text`` and ``label`` (0 or 1) for at most ``limit`` distinct documents.

    Null labels are dropped, and conflicts are resolved by majority vote, with ties counting as 1.
    The sampled keys, bounded by ``limit``, are broadcast to avoid shuffling the texts.
    """
    majority_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.expr("int(avg(int(label)) >= 0.5) AS label"))
    )
    labelled = (
        docs.select("doc_id", row_key()).distinct().join(majority_labels, "doc_id")
    )
    keys = materialize(labelled.select("row_key", "label"))
    sampled_keys = materialize(bounded_sample(keys, F.col("row_key"), limit))
    return docs.select(row_key(), "text").join(F.broadcast(sampled_keys), "row_key")


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update step, given a gradient for each parameter."""
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
