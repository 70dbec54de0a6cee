"""Supervised document quality classification, using word vectors learned from the corpus."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from stillwatch.llm.documents import map_texts, row_key
from stillwatch.llm.network import CalibratedMLP
from stillwatch.llm.random_indexing import (
    POOLED_WIDTH,
    fit_word_vectors,
    pool_word_vectors,
)
from stillwatch.llm.training import labelled_sample

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents with a calibrated MLP over pooled random-indexing word vectors."""

    vectors: Broadcast
    network: CalibratedMLP

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> Self:
        """Fit word vectors on all ``docs`` and train the network on a labelled sample.

        ``labels`` has ``doc_id`` and ``label`` (1 for high quality). The pooled vectors of at most
        ``max_examples`` documents, 520 bytes each, are collected to the driver for training. Null
        labels and ids are skipped, and duplicate rows count as one example. If either class is
        missing, as with an empty table, every document gets the same score.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))
        pooled = map_texts(
            labelled_sample(docs, labels.select("doc_id", "label"), max_examples),
            ["row_key", "label"],
            lambda texts: [
                [row.tobytes() for row in pool_word_vectors(texts, vectors.value)]
            ],
            "pooled binary",
        )
        examples = pooled.distinct().toArrow().sort_by("row_key")
        inputs = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
        return cls(
            vectors,
            CalibratedMLP(
                inputs.reshape(-1, POOLED_WIDTH), examples["label"].to_numpy()
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_key`` and ``score`` (probability of high quality) for each row.

        The score depends only on the text, which is never truncated. Null and empty texts are
        scored as having no words. Ids may be null or duplicated; empty input returns no rows.
        """

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            return [
                self.network.probabilities(pool_word_vectors(texts, self.vectors.value))
            ]

        return map_texts(docs, ["doc_id", row_key()], score_batch, "score double")
