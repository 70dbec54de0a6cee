"""Near-duplicate document grouping using an exact Jaccard similarity join on word shingles.

:mod:`stillwatch.llm.segments` guarantees that, for any two similar texts, one probes a posting list
in which the other is indexed. Joining all of a list's probes with all of its postings would be
quadratic for a large group of near duplicates, so lists are processed in rounds: each round selects
a batch of postings and verifies the candidate pairs. Connected texts are never paired again.

Copies that fall just below the threshold never get connected. Two lossless filters avoid pairing
them with the whole group: a text's unshared shingles bound the size of its matches, and the Hamming
distance between two parity sketches is a lower bound on the size of the sets' symmetric difference.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.folders import make_unique_path
from stillwatch.llm.arrays import sizes_to_offsets, expand_groups
from stillwatch.llm.blocks import BLOCK_BYTES, DocumentBlock, BlockPartitioner
from stillwatch.llm.documents import map_texts, row_key, to_utf8_bytes, exclude_rows
from stillwatch.llm.segments import Segments, JaccardSimilarity
from stillwatch.operators.components import connected_components
from stillwatch.operators.lookups import LookupTable
from stillwatch.runtime import materialize, materialize_with_metrics, temporary_tables
from stillwatch.sources.tables import write_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Per-round growth factor for the number of candidate pairs a posting list may generate per member.
_REACH_GROWTH = 256
_SKETCH_WORDS = 8
_ROWS_PER_FILE = 200_000
_ENTRY = ["list", "doc_id", "size", "probes", "indexed"]


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single element. No match is missed, and each is verified against the
    actual words.

    Returns ``doc_id``, ``row_key``, ``n_shingles`` and ``component_id`` (the smallest id in the
    connected component) for each row. Null, empty and blank texts match nothing, and long texts are
    not truncated. Rows sharing an id, duplicates or not, form one node. Rows with a null id are not
    matched and get a null component. Other columns are ignored; empty input returns no rows.

    Raises:
        ValueError: If ``threshold`` is not between 0.1 and 1.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.1 and 1")
    similarity = JaccardSimilarity(
        Fraction(threshold).limit_denominator(10_000), shingle_words
    )
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    key_columns = ["doc_id", row_key(), F.unhex(F.sha2("text", 256)).alias("digest")]
    shingle_counts = map_texts(
        docs,
        key_columns,
        lambda texts: similarity.hashed_shingles(texts)[1:],
        "size long",
    )
    with temporary_tables(docs.sparkSession):
        rows, metrics = materialize_with_metrics(shingle_counts, count=F.count("*"))
        duplicates, has_duplicate_rows = _find_exact_duplicates(rows, metrics["count"])
        unique_docs = exclude_rows(docs.filter(F.col("doc_id").isNotNull()), duplicates)
        unique_docs = (
            materialize(unique_docs.distinct()) if has_duplicate_rows else unique_docs
        )
        entries = BlockPartitioner(unique_docs, block_bytes).with_key_counts(
            lambda block: Segments(block.texts, similarity).all_keys(),
            partial(_entries, similarity=similarity),
            "list bigint, doc_id bigint, size int, probes boolean, indexed boolean",
        )
        components = _compute_components(
            entries, unique_docs, duplicates.select("doc_id", "original"), similarity
        )
        groups = rows.join(
            components.toDF("doc_id", "root"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "row_key",
            "size AS n_shingles",
            "nvl(root, doc_id) AS component_id",
        )
        return write_table(
            _partition_by_row_count(groups, metrics["count"]),
            make_unique_path(docs.sparkSession, "groups"),
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is null or the smallest in their group."""
    return exclude_rows(docs, groups.filter("doc_id != component_id"))


def _partition_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce narrow rows based on row count, since each output file adds commit overhead."""
    return rows.coalesce(max_rows // _ROWS_PER_FILE + 1)


def _find_exact_duplicates(rows: DataFrame, count: int) -> tuple[DataFrame, bool]:
    """Find rows whose exact text also appears under a smaller id, their ``original``.

    Also returns whether the remaining rows contain duplicates.
    """
    rows = rows.filter("size > 0 AND doc_id IS NOT NULL")
    is_duplicate = F.expr("doc_id != original")
    digest_counts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests, digest_metrics = materialize_with_metrics(
        _partition_by_row_count(digest_counts.filter("n > 1"), count),
        count=F.count("*"),
    )
    matched_rows = rows.join(duplicate_digests, "digest").select(
        "doc_id", "row_key", "original"
    )
    matched_rows, original_metrics = materialize_with_metrics(
        _partition_by_row_count(matched_rows, count), count=F.count_if(~is_duplicate)
    )
    return (
        matched_rows.filter(is_duplicate),
        original_metrics["count"] > digest_metrics["count"],
    )


def _entries(
    block: DocumentBlock, count: Callable, similarity: JaccardSimilarity
) -> list:
    segments = Segments(block.texts, similarity)
    list_keys, text_indices, is_probe, is_indexed = segments.entries(count)
    return [
        list_keys,
        np.array(block.doc_ids)[text_indices],
        segments.set_sizes[text_indices],
        is_probe,
        is_indexed,
    ]


def _compute_components(
    entries: DataFrame, docs: DataFrame, edges: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of ``edges`` plus all similar pairs."""
    entries, metrics = materialize_with_metrics(entries, count=F.count("*"))
    candidate_ids = LookupTable.of(
        _partition_by_row_count(entries.select("doc_id").distinct(), metrics["count"])
    )
    texts = materialize(
        candidate_ids.join_to(
            docs.select("doc_id", to_utf8_bytes()), ["doc_id"], "semi"
        )
    )
    profiles = materialize(
        _partition_by_row_count(_build_profiles(texts, similarity), metrics["count"])
    )
    entries = entries.withColumn("component", F.col("doc_id"))
    pairs_per_member = 1
    while True:
        entries, metrics = materialize_with_metrics(
            _partition_by_row_count(
                _select_posting_batch(
                    entries, metrics["count"], profiles, pairs_per_member
                ),
                metrics["count"],
            ),
            count=F.count("*"),
            waiting=F.count_if(F.col("indexed") & ~F.col("offered")),
        )
        verified_pairs = _verified(
            _generate_candidate_pairs(entries, similarity), texts, similarity
        )
        edges = connected_components(edges.union(verified_pairs))
        if not metrics["waiting"]:
            return edges
        entries = _get_pending_entries(entries, edges)
        pairs_per_member = pairs_per_member * _REACH_GROWTH


def _build_profiles(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute ``largest_partner`` and ``sketch`` for texts that share enough shingles to match."""

    def profile_block(block: DocumentBlock, count: Callable) -> list:
        shingle_hashes, sizes = similarity.hashed_shingles(block.texts)
        shared_counts = np.diff(
            sizes_to_offsets(count(shingle_hashes) > 1)[sizes_to_offsets(sizes)]
        )
        max_partner_sizes = similarity.largest_partner(sizes, shared_counts)
        sketches = np.zeros((len(sizes), _SKETCH_WORDS), dtype=np.int64)
        word, bit = np.divmod(shingle_hashes.view(np.int64) % (64 * _SKETCH_WORDS), 64)
        np.bitwise_xor.at(sketches, (expand_groups(sizes)[0], word), 1 << bit)
        can_match = max_partner_sizes >= similarity.smallest_partner(sizes)
        return [
            np.array(block.doc_ids)[can_match],
            sizes[can_match],
            max_partner_sizes[can_match],
            list(sketches[can_match]),
        ]

    return BlockPartitioner(texts).with_key_counts(
        lambda block: similarity.hashed_shingles(block.texts)[0],
        profile_block,
        "doc_id bigint, size int, largest_partner bigint, sketch array<bigint>",
    )


def _select_posting_batch(
    entries: DataFrame, count: int, profiles: DataFrame, pairs_per_member: int
) -> DataFrame:
    """Return entries of lists that span multiple components, flagging this round's postings.

    Each list samples enough postings to generate about ``pairs_per_member`` pairs per member, always
    including its first. Sampling is by document id, so all lists of a group select the same ones.
    """
    by_component = entries.groupBy("list", "component").agg(
        F.count_if("probes").cast("double").alias("n_probes"),
        F.count_if("indexed").cast("double").alias("n_postings"),
        F.min(F.when(F.col("indexed"), F.col("doc_id"))).alias("first_posting"),
        F.min("size").alias("least_size"),
    )
    n_probes = F.col("n_probes")
    n_postings = F.col("n_postings")
    list_stats = by_component.groupBy("list").agg(
        F.max_by("component", n_probes + n_postings).alias("main_component"),
        F.min("first_posting").alias("first_posting"),
        F.min("least_size").alias("least_size"),
        F.sum(n_probes + n_postings).alias("n_members"),
        (F.sum(n_probes) * F.sum(n_postings) - F.sum(n_probes * n_postings)).alias(
            "n_pairs"
        ),
        ((F.count("*") > 1) & (F.sum(n_probes) > 0) & (F.sum(n_postings) > 0)).alias(
            "is_open"
        ),
    )
    uniform_hash = (
        F.pmod(F.xxhash64("doc_id", F.lit(pairs_per_member)), F.lit(2**52)) / 2**52
    )
    pair_budget = pairs_per_member * F.col("n_members")
    is_sampled = (uniform_hash * F.col("n_pairs") <= pair_budget) | (
        F.col("doc_id") == F.col("first_posting")
    )
    open_lists = materialize(
        _partition_by_row_count(list_stats.filter("is_open"), count)
    )
    enriched_entries = entries.join(open_lists, "list").join(
        profiles, ["doc_id", "size"]
    )
    return enriched_entries.filter("largest_partner >= least_size").select(
        *_ENTRY,
        *["component", "largest_partner", "sketch"],
        (F.col("component") == F.col("main_component")).alias("in_main"),
        (F.col("indexed") & is_sampled).alias("offered"),
        (F.col("n_pairs") <= pair_budget).alias("offers_all"),
    )


def _get_pending_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Return the probes and unprocessed postings, with updated component ids."""
    remaining = entries.withColumn("indexed", F.col("indexed") & ~F.col("offered"))
    return (
        remaining.filter("NOT offers_all AND (probes OR indexed)")
        .join(components.toDF("doc_id", "root"), "doc_id", "left")
        .select(*_ENTRY, F.nvl("root", "doc_id").alias("component"))
    )


def _generate_candidate_pairs(
    entries: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return distinct candidate pairs of a probe and a selected posting in different components."""

    def build_join_side(alias: str, flag_column: str, in_main: Column) -> DataFrame:
        member = F.struct(
            "doc_id", "size", "component", "largest_partner", "sketch"
        ).alias(alias)
        return entries.filter(flag_column).select(
            "list", in_main.alias("posting_in_main"), member
        )

    # This extra join key keeps the join from producing pairs within a list's main component.
    probe_join_key = F.explode(
        F.array_distinct(F.array(F.lit(False), ~F.col("in_main")))
    )
    probes = build_join_side("a", "probes", probe_join_key)
    postings = build_join_side("b", "offered", F.col("in_main"))
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return (
        probes.join(postings, ["list", "posting_in_main"])
        .filter("a.size <= b.largest_partner AND b.size <= a.largest_partner")
        .filter("a.component != b.component")
        .filter(
            f"({hamming_distance}) * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}L"
        )
        .selectExpr(
            "least(a.doc_id, b.doc_id) AS low", "greatest(a.doc_id, b.doc_id) AS high"
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["low_text"], batch["high_text"])
            is_similar = [
                similarity.holds(get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in text_pairs
            ]
            yield batch.select(["high", "low"]).filter(pa.array(is_similar, pa.bool_()))

    for id_column in ("low", "high"):
        pairs = pairs.join(
            texts.toDF(id_column, f"{id_column}_text").hint("merge"), id_column
        )
    return pairs.mapInArrow(verify, "high bigint, low bigint")
