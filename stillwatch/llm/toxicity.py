"""Score toxicity using fuzzy matches against a learned lexicon and the context of each match."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.arrays import groups, sigmoid
from stillwatch.llm.documents import map_texts, row_key
from stillwatch.llm.lexicon import FuzzyLexicon
from stillwatch.llm.toxic_terms import (
    Terms,
    learn_terms,
    normalize_leetspeak,
    split_words,
)
from stillwatch.llm.training import labelled_sample
from stillwatch.llm.words import Words
from stillwatch.runtime import materialize_with_metrics

MAX_EXAMPLES = 40_000
MAX_TERMS = 10_000
CONTEXT_WORDS = 5
SEED_WEIGHT = 4.0

# Cue words for second-person address and for reported speech.
ADDRESS_CUES = frozenset("you your yours yourself yourselves".split())
REPORT_CUES = frozenset(
    "said says wrote writes called calls quote quoted word term slur".split()
)

_MIN_EXAMPLES = 5
_SHINGLE_WORDS, _SHORT_TEXT_WORDS = 5, 50
_MIN_FUZZY_LENGTH = 4
_REPEATED_LETTER_PATTERN = re.compile(r"(\D)\1{2,}")
_LONGEST_QUOTATION_BYTES = 400
_CACHED_WORDS, _LONGEST_CACHED_WORD = 400_000, 64

# Prior feature weights. Training starts from them and is regularized towards them, so features
# that the labelled data does not cover, such as quotations, still get sensible weights.
_PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_words": -0.1,
    "strongest_term": 0.6,
    "second_term": 0.8,
    "all_terms": 1.0,
    "addressed_terms": 1.5,
    "quoted_terms": 0.4,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic regression over features of its hits in a text.

    Attributes:
        terms: Toxic words and stems, plus similarly spelled benign words with weight 0.
        weights: Logistic regression coefficients by feature name.
    """

    terms: Terms
    weights: Mapping[str, float]

    @classmethod
    def from_terms(cls, terms: Sequence[str]) -> Self:
        """Build a model from a list of toxic words and ``stems*``, without training labels."""
        normalized_terms = (normalize_leetspeak(term.lower()) for term in terms)
        return cls(
            dict.fromkeys(normalized_terms, (SEED_WEIGHT, SEED_WEIGHT / 2)),
            _PRIOR_WEIGHTS,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> Self:
        """Train on at most ``max_examples`` documents that have ``labels`` (1 means toxic).

        The lexicon contains ``seed_terms``, up to ``max_terms`` words and stems that are
        significantly more common in toxic texts, and up to ``max_terms`` similarly spelled benign
        words. Null labels and ids are dropped. Duplicate rows and most near-duplicates count as
        one example, so their rare words do not look toxic. If either class has fewer than five
        examples, as with empty input, training is skipped and the model uses only the seed terms.
        """
        sample = labelled_sample(docs, labels.select("doc_id", "label"), max_examples)
        sample, n_toxic, n_clean = _deduplicate_examples(sample)
        seed_model = cls.from_terms(seed_terms)
        if min(n_toxic, n_clean) < _MIN_EXAMPLES:
            return seed_model
        terms = {
            **learn_terms(sample, n_toxic / n_clean, max_terms),
            **seed_model.terms,
        }
        features_df = map_texts(
            sample,
            ["row_key", "label"],
            lambda texts: [_extract_features(texts, terms).tolist()],
            "features array<double>",
        )
        examples = features_df.distinct().toArrow().sort_by("row_key").to_pydict()
        weights = _fit_logistic(
            np.array(examples["features"]), np.array(examples["label"])
        )
        return cls(terms, dict(zip(_PRIOR_WEIGHTS, weights.tolist())))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_key`` and ``score`` (the toxicity probability) for each row.

        Matching tolerates case, leetspeak, and one edit or repeated letter per word. A hit is
        weighted up near a second-person pronoun, and down inside quotation marks or after a
        reported-speech cue. Each score depends only on the row's full text, which is never
        truncated. Null and empty texts have no hits. Ids may be null or duplicated, other columns
        are ignored, and empty input gives empty output.
        """
        weights = np.array([self.weights[name] for name in _PRIOR_WEIGHTS])

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            return [sigmoid(_extract_features(texts, self.terms) @ weights)]

        return map_texts(docs, ["doc_id", row_key()], score_batch, "score double")


class _WordWeightCache(dict):
    """A cache of word weights that queries the lexicon on a miss."""

    def __init__(self, terms: Terms):
        super().__init__()
        self._terms = terms
        self._lexicon = FuzzyLexicon(terms)

    def __missing__(self, token: bytes) -> float:
        word = normalize_leetspeak(token.decode())
        if word in self._terms:
            weight = self._terms[word][0]
        else:
            word = _REPEATED_LETTER_PATTERN.sub(r"\1\1", word)
            matches = (
                self._lexicon.matches(word) if len(word) >= _MIN_FUZZY_LENGTH else ()
            )
            weight = (
                max(self._terms[term][edits] for term, edits in matches)
                if matches
                else 0.0
            )
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(token) <= _LONGEST_CACHED_WORD:
            self[token] = weight
        return weight


@lru_cache(maxsize=1)
def _get_weight_cache(terms: frozenset) -> _WordWeightCache:
    """Return the worker process's cache, so weights and matcher states are reused across tasks."""
    return _WordWeightCache(dict(terms))


def _extract_features(texts: list[bytes], terms: Terms) -> np.ndarray:
    words = split_words(texts)
    encoded = words.strings().dictionary_encode()
    vocab = encoded.dictionary.to_numpy(False)
    word_ids = encoded.indices.to_numpy()
    vocab_weights = np.fromiter(
        map(_get_weight_cache(frozenset(terms.items())).__getitem__, vocab), float
    )
    hits = np.flatnonzero(vocab_weights[word_ids])
    features = np.zeros((len(texts), len(_PRIOR_WEIGHTS)))
    features[:, 0], features[:, 1] = 1, np.log1p(words.counts)
    for text_id, hit_indices in groups(words.text_of[hits]):
        hit_word_ids = word_ids[hits[hit_indices]]
        is_addressed, is_quoted = _classify_hit_contexts(
            words, text_id, hits[hit_indices], vocab, word_ids
        )
        unquoted, addressed, quoted = (
            vocab_weights[np.unique(hit_word_ids[mask])]
            for mask in (~is_quoted, ~is_quoted & is_addressed, is_quoted)
        )
        second_weight, max_weight = np.sort(np.append(unquoted, [0, 0]))[-2:]
        features[text_id, 2:] = (
            max_weight,
            second_weight,
            *np.log1p([unquoted.sum(), addressed.sum(), quoted.sum()]),
        )
    return features


def _classify_hit_contexts(
    words: Words,
    text_id: int,
    hits: np.ndarray,
    vocab: np.ndarray,
    word_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over one text's hits: addressed to the reader, and quoted or reported."""
    offsets = np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    window = hits[:, None] + offsets
    in_bounds = (words.bounds[text_id] <= window) & (window < words.bounds[text_id + 1])
    context_ids, inverse = np.unique(
        word_ids[np.where(in_bounds, window, hits[:, None])], return_inverse=True
    )
    proximity = 1 - np.abs(offsets) / (CONTEXT_WORDS + 1)

    def score_cues(cues: frozenset[str], weights: np.ndarray) -> np.ndarray:
        return (
            np.array([word.decode() in cues for word in vocab[context_ids]])[inverse]
            @ weights
        )

    address_score = score_cues(ADDRESS_CUES, proximity)
    report_score = score_cues(REPORT_CUES, proximity * (offsets < 0))
    start, end = words.text_starts[text_id : text_id + 2]
    quote_positions = start + np.flatnonzero(
        np.frombuffer(words.data, np.uint8)[start:end] == ord('"')
    )
    n_quotes_before = np.searchsorted(quote_positions, words.starts[hits])
    span_lengths = np.diff(quote_positions, prepend=-np.inf, append=np.inf)
    in_quotes = (n_quotes_before % 2 == 1) & (
        span_lengths[n_quotes_before] <= _LONGEST_QUOTATION_BYTES
    )
    return address_score > 0, in_quotes | (report_score > address_score)


def _deduplicate_examples(sample: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate examples by label and sketch; return them with the toxic and clean counts.

    The sketch is a text's minimum shingle hash (MinHash). Short texts add all their word hashes.
    """

    def compute_sketches(texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts)
        sketches = np.full(len(texts), 2**64 - 1, dtype=np.uint64)
        is_short = words.counts[words.text_of] < _SHORT_TEXT_WORDS
        shingle_starts, hashes = words.windows(_SHINGLE_WORDS)
        np.minimum.at(sketches, words.text_of[shingle_starts], hashes)
        np.add.at(sketches, words.text_of[is_short], words.hashes[is_short])
        return [sketches.view(np.int64)]

    sketches_df = map_texts(
        sample, ["row_key", "label"], compute_sketches, "sketch bigint"
    )
    deduplicated, class_counts = materialize_with_metrics(
        sketches_df.groupBy("sketch", "label").agg(F.min("row_key").alias("row_key")),
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    examples = sample.join(F.broadcast(deduplicated.select("row_key")), "row_key")
    return examples, class_counts["toxic"], class_counts["clean"]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit MAP weights by damped Newton steps, with a unit Gaussian prior on ``_PRIOR_WEIGHTS``."""
    prior = np.array(list(_PRIOR_WEIGHTS.values()))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        deviation = weights - prior
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + deviation @ deviation / 2

    weights = prior
    while True:
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best_weights) > loss(weights) - 1e-6:
            return weights
        weights = best_weights
