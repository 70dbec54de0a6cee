"""Main text extraction from web pages, using a graphical model over each page's block tree."""

from collections import Counter
from dataclasses import dataclass, replace
from itertools import compress
from math import log1p
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.llm.arrays import sizes_to_offsets
from stillwatch.llm.documents import map_texts
from stillwatch.llm.html_blocks import HEADING_TAGS, TEXT, Node, parse_blocks
from stillwatch.llm.training import bounded_sample
from stillwatch.llm.tree_model import Forest, TreeModel
from stillwatch.runtime import materialize_with_metrics

MAX_EXAMPLES = 1000
MAX_EXAMPLE_BYTES = 32 * 2**20

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_SENTENCE_ENDS = tuple('.!?:"”。')
# A landmark type identifies the article only if it exceeds this share of the page's non-link text.
_MIN_LANDMARK_SHARE = 0.2

# Prior feature weights ("furniture" means boilerplate). Training is initialized with and
# regularized towards them, so markup missing from the training data still gets a sensible weight.
_PRIOR_WEIGHTS = {
    "is_element": 0.0,
    "is_text": -0.5,
    "in_furniture": -14.0,
    "in_landmark": 9.0,
    "outside_landmark": -9.0,
    "inline_furniture": -20.0,
    "link_share": -5.0,
    "share_of_page": 2.0,
    "text_length": 0.5,
    "ends_sentence": 0.5,
    "is_prose": 1.0,
    "in_densest_container": 3.0,
}
_PRIOR_MODEL = TreeModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([np.eye(2), np.eye(2)])
)
# Regularization strength per example, so that a single-layout corpus cannot overwhelm the prior.
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class ContentExtractor:
    """Extracts the text blocks whose probability of being main content exceeds 0.5."""

    model: TreeModel = _PRIOR_MODEL

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
    ) -> Self:
        """Train on a sample of at most ``max_examples`` pages and ``max_bytes`` of ``html``.

        Labels come from ``main_text``, one block per line. If it is null or missing, labels are
        derived from the page's article landmark, and pages without one are skipped. Each page is
        also added with its semantic marks removed, so the model generalizes to unmarked pages.
        Returns the prior model if there are no training examples.
        """
        main_text = F.col("main_text") if "main_text" in pages.columns else F.lit(None)
        pages = pages.select("html", main_text.cast("string").alias("main_text"))
        examples = [
            example
            for page in _sample_pages(
                pages.dropna(subset="html"), max_examples, max_bytes
            ).collect()
            for example in _build_examples(parse_blocks(page.html), page.main_text)
        ]
        if not examples:
            return cls()
        forests, labels = zip(*examples)
        precision = _PRIOR_PRECISION * len(examples)
        return cls(
            _PRIOR_MODEL.fit(Forest.join(forests), np.concatenate(labels), precision)
        )

    def extract(
        self, pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")
    ) -> DataFrame:
        """Return each row's ``keep`` columns, main ``text`` and per-block ``confidence``.

        Character references are decoded, whitespace and ``<br>`` within a block collapse to one
        space, and blocks are joined with newlines in page order. Pages of any size or depth are
        processed in full, without a shuffle. Null, empty or text-free ``html`` yields empty text.
        Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        return map_texts(
            pages, keep, self._read, "text string, confidence array<float>", "html"
        )

    def _read(self, html_batch: list[bytes]) -> list[list]:
        pages = [parse_blocks(html.decode(errors="replace")) for html in html_batch]
        content_probs = self.model.marginals(
            Forest.join([_build_feature_tree(nodes) for nodes in pages])
        ).tolist()
        texts, confidences = [], []
        for nodes, offset in zip(
            pages, sizes_to_offsets(list(map(len, pages))).tolist()
        ):
            content_indices = [
                i
                for i, node in enumerate(nodes)
                if node.text and content_probs[offset + i] > 0.5
            ]
            texts.append("\n".join(nodes[i].text for i in content_indices))
            confidences.append([content_probs[offset + i] for i in content_indices])
        return [texts, confidences]


def _sample_pages(pages: DataFrame, max_examples: int, max_bytes: int) -> DataFrame:
    page_bytes = F.octet_length("html") + F.zeroifnull(F.octet_length("main_text"))
    sort_key = F.xxhash64("html", "main_text")
    sample = bounded_sample(
        pages.filter(page_bytes <= max_bytes), sort_key, max_examples
    )
    while True:
        sample, metrics = materialize_with_metrics(
            sample, pages=F.count("*"), bytes=F.sum(page_bytes)
        )
        if (metrics["bytes"] or 0) <= max_bytes:
            return sample.orderBy(sort_key).limit(max_examples)
        sample = sample.orderBy(sort_key).limit(metrics["pages"] // 2)


def _build_examples(
    nodes: list[Node], main_text: str | None
) -> list[tuple[Forest, np.ndarray]]:
    """Build labelled examples from a page, with and without its semantic marks.

    Each element takes the majority label of its text, weighted by length.
    """
    if main_text is None:
        in_boilerplate, landmark_scores = _classify_regions(
            nodes, _count_non_link_chars(nodes)
        )
        if not any(landmark_scores):
            return []
        is_content = [
            score > 0 and not boilerplate and 2 * node.furniture_chars <= len(node.text)
            for node, boilerplate, score in zip(nodes, in_boilerplate, landmark_scores)
        ]
    else:
        lines = set(main_text.split("\n"))
        is_content = [node.text in lines for node in nodes]
    votes = [
        len(node.text) * (1 if is_positive else -1)
        for node, is_positive in zip(nodes, is_content)
    ]
    labels = (np.array(_subtree_sums(nodes, votes)) > 0).astype(int)
    return [
        (_build_feature_tree(nodes), labels),
        (_build_feature_tree([replace(node, mark="") for node in nodes]), labels),
    ]


def _build_feature_tree(nodes: list[Node]) -> Forest:
    total_chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    non_link_chars = _count_non_link_chars(nodes)
    in_boilerplate, landmark_scores = _classify_regions(nodes, non_link_chars)
    in_densest = _in_densest_container(nodes, non_link_chars, in_boilerplate)
    features = []
    for i, node in enumerate(nodes):
        is_text = node.tag == TEXT
        length = max(total_chars[i], 1)
        features.append(
            (
                not is_text,
                is_text,
                in_boilerplate[i],
                max(landmark_scores[i], 0) * (not in_boilerplate[i]),
                max(-landmark_scores[i], 0),
                2 * node.furniture_chars > length,
                1 - non_link_chars[i] / length,
                non_link_chars[i] / max(non_link_chars[0], 1),
                is_text * (min(log1p(length), 7) - 4),
                node.text.endswith(_SENTENCE_ENDS),
                is_text and nodes[node.parent].tag in _PROSE_TAGS,
                in_densest[i] - 0.5,
            )
        )
    structure = np.array(
        [(node.parent, node.depth, node.tag == TEXT) for node in nodes]
    )
    return Forest(*structure.T, np.array(features, dtype=float))


def _classify_regions(
    nodes: list[Node], non_link_chars: list[int]
) -> tuple[list[bool], list[float]]:
    """Return each node's boilerplate flag and landmark score (+ inside the article, - outside)."""
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    main_counts = _subtree_sums(nodes, [node.mark == "main" for node in nodes])
    # Forms and layout classes often wrap the whole page; such wrappers are not boilerplate.
    is_wrapper = [
        bool(has_main or has_title and 2 * length > non_link_chars[0])
        for has_main, has_title, length in zip(main_counts, h1_counts, non_link_chars)
    ]
    is_boilerplate = [
        node.mark == "furniture" and not wrapper
        for node, wrapper in zip(nodes, is_wrapper)
    ]
    in_boilerplate = _propagate_to_descendants(nodes, is_boilerplate)
    content_chars = [
        non_link_chars[i] * (node.tag == TEXT and not in_boilerplate[i])
        for i, node in enumerate(nodes)
    ]
    landmark_scores = [0.0] * len(nodes)
    for landmark, confidence in ("article", 1.0), ("main", 1.0), ("content", 0.5):
        in_landmark = _propagate_to_descendants(
            nodes, [node.mark == landmark for node in nodes]
        )
        if sum(compress(content_chars, in_landmark)) > _MIN_LANDMARK_SHARE * sum(
            content_chars
        ):
            landmark_counts = _subtree_sums(nodes, in_landmark)
            landmark_scores = [
                confidence * (inside - (not count))
                for inside, count in zip(in_landmark, landmark_counts)
            ]
            break
    # Treat headers outside the article as boilerplate.
    for i, node in enumerate(nodes):
        is_boilerplate[i] |= (
            node.mark == "header" and landmark_scores[i] <= 0 and not is_wrapper[i]
        )
    return _propagate_to_descendants(nodes, is_boilerplate), landmark_scores


def _in_densest_container(
    nodes: list[Node], non_link_chars: list[int], ignored: list[bool]
) -> list[bool]:
    """Flag the nodes inside the element whose direct paragraphs have the most non-link text."""
    chars_by_container = Counter()
    for node, length, is_ignored in zip(nodes, non_link_chars, ignored):
        if node.tag == TEXT and not is_ignored:
            chars_by_container[nodes[node.parent].parent] += length
    densest = max(chars_by_container, key=chars_by_container.get, default=0)
    return _propagate_to_descendants(nodes, [i == densest for i in range(len(nodes))])


def _count_non_link_chars(nodes: list[Node]) -> list[int]:
    """Count the characters outside links in each node's subtree."""
    return _subtree_sums(
        nodes, [max(len(node.text) - node.link_chars, 0) for node in nodes]
    )


def _subtree_sums(nodes: list[Node], values: list) -> list[int]:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    flags = list(flags)
    for i, node in enumerate(nodes):
        flags[i] |= flags[node.parent]
    return flags
