"""Unoptimized reference implementations of the corpus operators, on lists of (id, text) pairs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def runs(positions):
    """Merge consecutive positions into maximal half-open spans."""
    grouped = groupby(enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in grouped)]


def shingles(text, size=5):
    words = split(lower(text))
    return set(windows(words, min(size, len(words)))) if words else set()


def find_similar_pairs(sets, threshold=Fraction(4, 5)):
    """Return the index pairs of sets whose Jaccard similarity is at least ``threshold``."""
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 0 < threshold * max(len(a), len(b)) <= min(len(a), len(b))
        and not a.isdisjoint(b)
        and len(a & b) >= threshold * len(a | b)
    }


def connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def near_duplicates(rows, threshold=Fraction(4, 5), size=5):
    shingle_sets = [shingles(text, size) for _, text in rows]
    edges = [
        (rows[i][0], rows[j][0]) for i, j in find_similar_pairs(shingle_sets, threshold)
    ]
    root = connected_components([edge for edge in edges if None not in edge])
    return [
        (doc_id, len(shingle_set), root.get(doc_id, doc_id))
        for (doc_id, _), shingle_set in zip(rows, shingle_sets)
    ]


def find_repeated_substrings(rows, size=50):
    texts, first_doc_ids = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_ids |= {
            data[i : i + size]: doc_id for i in range(len(data) - size + 1)
        }
    results = []
    for doc_id, data in texts:
        starts = range(0 if doc_id is None else len(data) - size + 1)
        duplicate_starts = (
            i for i in starts if first_doc_ids[data[i : i + size]] < doc_id
        )
        removed = {
            position for i in duplicate_starts for position in range(i, i + size)
        }
        remaining = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        results.append((doc_id, len(data), runs(removed), remaining))
    return results


def repeated_lines(rows, size=3):
    """Map each id to its deduplicated text and removed line spans. Ids must be unique."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for line_numbers in windows(
            [i for i, line in enumerate(lines) if split(line)], size
        ):
            content = tuple(lines[i] for i in line_numbers)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        remaining = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        results[doc_id] = remaining, runs(removed)
    return results


def contamination(rows, items, size=10):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
            length = min(size, len(item))
            item_ngrams = set(windows(item, length)) if item else set()
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                runs(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def compute_rule_metrics(text):
    words = split(text)
    lines = (text or "").split("\n")
    trigram_counts = Counter(windows(words, 3))
    repeat_starts = (
        i for i, trigram in enumerate(windows(words, 3)) if trigram_counts[trigram] > 1
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len({i + offset for i in repeat_starts for offset in range(3)}),
    )


def edit_distance(a, b):
    """Return the optimal string alignment (restricted Damerau-Levenshtein) distance."""
    cost = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in cost:
        if i and j:
            candidates = [
                cost[i - 1, j],
                cost[i, j - 1],
                cost[i - 1, j - 1] - (a[i - 1] == b[j - 1]),
            ]
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                candidates.append(cost[i - 2, j - 2])
            cost[i, j] = 1 + min(candidates)
    return cost[len(a), len(b)]


def assert_rows_equal(result, expected):
    """Assert that a DataFrame's rows equal the expected tuples, ignoring order."""

    def normalize(value):
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    actual_rows = Counter(normalize(result.collect()))
    expected_rows = Counter(normalize(list(expected)))
    extra, missing = (
        str(list(rows)[:2])[:600]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (extra, missing) == ("[]", "[]")
