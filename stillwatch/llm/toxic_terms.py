"""Learn a lexicon of toxic words and stems from labelled texts."""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stillwatch.llm.arrays import is_run_start
from stillwatch.llm.documents import slices, to_utf8_bytes
from stillwatch.llm.lexicon import STEM_WILDCARD, FuzzyLexicon
from stillwatch.llm.words import Words, byte_class
from stillwatch.runtime import materialize, materialize_with_metrics

# Maps each word or stem to its (exact match, fuzzy match) weights.
Terms = dict[str, tuple[float, float]]

_COUNTS_SCHEMA = "term string, toxic bigint, clean bigint"
_WORD_BYTES = byte_class(rb"[a-z0-9@$\x80-\xFF]")
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_PUNCTUATION_REPLACEMENTS = {
    **dict.fromkeys("“”„«»", '"'),
    **dict.fromkeys("‘’–—…¡¿\xa0", " "),
    "\u200b": "",
}
_STEM_LENGTHS = 4, 10
_MIN_STEM_FORMS = 3
_MIN_ODDS_RATIO = 12
# Lower bound on the number of tests assumed by the multiple-testing correction.
_MIN_TESTS = 100
_MIN_BENIGN_DOCS = 3
_MISSPELLED_SHARE = 0.1


def normalize_leetspeak(word: str) -> str:
    """Replace leetspeak digits and symbols with letters, unless the word is a number."""
    if word.isalpha() or word.strip("@$").isdigit():
        return word
    return word.rstrip("@$").translate(_LEETSPEAK_TABLE)


def split_words(texts: list[bytes]) -> Words:
    """Tokenize texts after lowercasing them and normalizing typographic punctuation."""

    def normalize(text: bytes) -> bytes:
        lowered = text.decode(errors="replace").lower()
        for char, replacement in _PUNCTUATION_REPLACEMENTS.items():
            lowered = lowered.replace(char, replacement)
        return lowered.encode()

    return Words([normalize(text) for text in texts], _WORD_BYTES)


def learn_terms(sample: DataFrame, prior_odds: float, limit: int) -> Terms:
    """Learn up to ``limit`` toxic terms and up to ``limit`` benign words one edit away from them.

    ``sample`` has ``row_key``, ``text`` and ``label``; ``prior_odds`` is the odds of label 1.
    Benign words get zero weight. A term's fuzzy match weight decreases the more often rare words
    within one edit of it occur in clean texts.
    """
    count_aggs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    examples = sample.select("row_key", "label", to_utf8_bytes()).distinct()
    partial_counts = examples.mapInArrow(_count_words, _COUNTS_SCHEMA)
    word_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("term").agg(*count_aggs), all=F.count("*")
    )
    is_toxic = F.col("toxic") >= _MIN_ODDS_RATIO * prior_odds * F.col("clean")
    llr = _log_likelihood_ratio(prior_odds / (1 + prior_odds))
    significant = word_counts.union(
        _group_by_stem(word_counts).agg(*count_aggs)
    ).filter(is_toxic & (llr >= log(max(metrics["all"], _MIN_TESTS))))
    toxic_rows = significant.orderBy(llr.desc(), "term").limit(limit).collect()

    neighbours = _find_edit_neighbours(
        word_counts,
        [row.term for row in toxic_rows if not row.term.endswith(STEM_WILDCARD)],
    )
    is_benign = (F.col("clean") >= _MIN_BENIGN_DOCS) & ~is_toxic
    benign = neighbours.filter(is_benign).select("term", "clean").distinct()
    terms = {
        row.term: (0.0, 0.0)
        for row in benign.orderBy(F.desc("clean"), "term").take(limit)
    }
    fuzzy_false_positives = dict(
        neighbours.filter(~is_benign).groupBy("near").sum("clean").collect()
    )
    for term, toxic_count, clean_count in toxic_rows:
        fuzzy_odds = (
            _MISSPELLED_SHARE
            * toxic_count
            / (clean_count + fuzzy_false_positives.get(term, 0) + 1)
        )
        terms[term] = log(1 + toxic_count / (clean_count + 1)), log(1 + fuzzy_odds)
    return terms


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and clean texts, per batch slice."""
    for batch in slices(batches):
        words = split_words(batch["text"].to_pylist())
        encoded = words.strings().dictionary_encode()
        text_word_keys = np.sort(words.text_of << 32 | encoded.indices.to_numpy())
        text_ids, word_ids = np.divmod(
            text_word_keys[is_run_start(text_word_keys)], 2**32
        )
        is_toxic, vocab_size = batch["label"].to_numpy()[text_ids] == 1, len(
            encoded.dictionary
        )
        normalized = [
            normalize_leetspeak(word.decode())
            for word in encoded.dictionary.to_numpy(False)
        ]
        counts = [
            np.bincount(word_ids[mask], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [pa.array(normalized, pa.string()), *counts], ["term", "toxic", "clean"]
        )


def _group_by_stem(word_counts: DataFrame) -> GroupedData:
    """Group word counts by prefix, keeping prefixes shared by several mostly toxic words."""
    min_length, max_length = _STEM_LENGTHS
    lengths = F.sequence(
        F.lit(min_length), F.least(F.length("term"), F.lit(max_length))
    )
    stems = F.transform(
        lengths, lambda n: F.concat(F.left("term", n), F.lit(STEM_WILDCARD))
    )
    stemmed = word_counts.filter(F.length("term") >= min_length).withColumn(
        "term", F.explode(stems)
    )
    shared_stems = stemmed.filter("toxic > clean").groupBy("term").count()
    shared_stems = shared_stems.filter(F.col("count") >= _MIN_STEM_FORMS)
    return stemmed.join(shared_stems, "term", "semi").groupBy("term")


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's own toxic rate against the overall base rate."""
    total = F.col("toxic") + F.col("clean")
    class_priors = ("toxic", base_rate), ("clean", 1 - base_rate)
    return sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (total * prior)))
        for name, prior in class_priors
    )


def _find_edit_neighbours(word_counts: DataFrame, terms: list[str]) -> DataFrame:
    """Return a row per word outside ``terms`` and term one edit from it, in column ``near``."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        term_set = set(terms)
        for batch in batches:
            candidates = (
                pair
                for pair in enumerate(batch["term"].to_pylist())
                if pair[1] not in term_set
            )
            if matches := [
                (i, term) for i, word in candidates for term, _ in lexicon.matches(word)
            ]:
                row_indices, matched_terms = zip(*matches)
                yield batch.take(pa.array(row_indices)).append_column(
                    "near", pa.array(matched_terms)
                )

    return materialize(
        word_counts.mapInArrow(match_batches, f"{_COUNTS_SCHEMA}, near string")
    )
