"""Predefined jobs that run on a directory of corpus tables.

Each job takes a Spark session and that directory, applies one operator with default settings to a
full table, and returns a flat report. If the result can be expressed in SQL, an adjacent ``*_SQL``
constant holds the equivalent DuckDB query, and the tests compare the two.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.llm import chat_format, spans
from stillwatch.llm.decontamination import find_contamination
from stillwatch.llm.html_extraction import ContentExtractor
from stillwatch.llm.jaccard_join import find_near_duplicate_groups
from stillwatch.llm.line_dedup import remove_repeated_lines
from stillwatch.llm.packing import pack_pieces
from stillwatch.llm.quality_classifier import QualityClassifier
from stillwatch.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from stillwatch.llm.suffix_dedup import remove_repeated_substrings
from stillwatch.llm.tables import read_table
from stillwatch.llm.tokens import tokenize
from stillwatch.llm.toxicity import ToxicityModel
from stillwatch.llm.training import is_held_out, get_training_labels

TOKENIZER_NAME = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path under ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    classifier = QualityClassifier.fit(docs, get_training_labels(labels, "quality"))
    return _to_predictions(classifier.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    model = ToxicityModel.fit(docs, get_training_labels(labels, "toxic"))
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article landmarks."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return (
        ContentExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", n_chars)
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each tokenized document piece a position in a 1,024-token sequence."""
    pieces = tokenize(read_table(spark, tables, "documents"), resolve_tokenizer_path())
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed."""
    deduplicated = remove_repeated_lines(read_table(spark, tables, "documents"))
    n_spans = F.size("removed_lines").cast("bigint").alias("n_spans")
    return deduplicated.select("doc_id", "text", "n_removed_lines", n_spans)


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, no, lead(no, 2) OVER next AS last,
        [line, lead(line) OVER next, lead(line, 2) OVER next] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW next AS (PARTITION BY doc_id ORDER BY no)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, no) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(no, last + 1)) AS no, true AS gone FROM later
), marked AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY no) AS previous_gone
    FROM lines LEFT JOIN removed USING (doc_id, no)
), totals AS (
    SELECT doc_id, count(gone) AS n_lines, count(gone) FILTER (previous_gone IS NULL) AS n_spans,
        coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (gone IS NULL), '') AS rest
    FROM marked GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_lines, 0) AS n_removed_lines,
    coalesce(n_spans, 0) AS n_spans
FROM documents LEFT JOIN totals USING (doc_id)
"""


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest id."""
    return find_near_duplicate_groups(read_table(spark, tables, "documents")).drop(
        "row_key"
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        spans.covered_length(F.col("word_spans")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("word_spans") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT is_item, id, n_words, no,
        list(word) OVER (
            PARTITION BY is_item, id ORDER BY no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS no
        FROM split
    )
), windows AS (
    SELECT is_item, id, no, size, array_to_string(run[:size], ' ') AS content
    FROM ahead JOIN sizes ON len(run) >= size
    WHERE NOT is_item OR size = least(n_words, 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.no, doc.no + doc.size)) AS no
    FROM windows doc JOIN windows item USING (content) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's duplicate substrings (50+ bytes) and a hash of the remaining text."""
    return remove_repeated_substrings(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_bytes",
        spans.covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's quality metrics, its host's failure rate, and whether it is kept."""
    return apply_quality_rules(read_table(spark, tables, "documents")).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host", "host_failure_rate"
    )


def chat_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Format all conversations, then parse them back and summarize the result."""
    return summarize_formatted_chats(
        chat_format.format_conversations(read_table(spark, tables, "conversations"))
    )


def summarize_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and hashes of the turns and loss mask from the formatted output alone."""
    loss_texts = chat_format.extract_loss_texts(F.col("text"), F.col("loss_spans"))
    parsed = formatted.select(
        "conv_id",
        chat_format.parse_turns(F.col("text")).alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
