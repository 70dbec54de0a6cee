"""Corpus-wide deduplication of repeated runs of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.llm import spans
from stillwatch.llm.documents import configure_session, row_key, join_annotations
from stillwatch.runtime import materialize

WINDOW_LINES = 3

# Use two 64-bit hashes, since a single one would produce collisions across billions of windows.
_HASH_COLUMNS = ("hash_a", "hash_b")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove all but the first occurrence of each run of ``window`` lines across all documents.

    Texts are split on line feeds and lines are compared exactly. Blank lines do not count towards
    a window and are removed only if they fall inside a removed one. Occurrences are ordered by
    ``doc_id``, then position, and are detected on the original input, so duplicates can occur within
    one text and windows can overlap. Only hashes are grouped, with partial aggregation; texts are
    shuffled at most once.

    Returns all rows and columns with the deduplicated ``text``, and adds or replaces
    ``removed_lines`` (spans of zero-based line numbers) and ``n_removed_lines``. Null or empty
    texts, texts shorter than the window and rows with a null id are returned unchanged. Long texts
    are not truncated. Rows with the same id and text count as one occurrence and get the same
    result; different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    configure_session(docs.sparkSession)
    windows = materialize(
        _build_line_windows(docs.filter(F.col("doc_id").isNotNull()), window)
    )
    position = F.struct("doc_id", "row_key", "lines")
    window_counts = windows.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    # Materialize so both join sides are plain shuffles, which lets Spark split skewed keys.
    repeated = materialize(window_counts.filter("n > 1").drop("n"))
    duplicates = windows.join(repeated, list(_HASH_COLUMNS)).filter(
        position != F.col("first")
    )
    removed = duplicates.groupBy("row_key").agg(spans.union(F.collect_set("lines")))
    return join_annotations(docs, removed, _line_removal_columns)


def _build_line_windows(docs: DataFrame, size: int) -> DataFrame:
    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = (F.xxhash64(F.lit(name), line).alias(name) for name in _HASH_COLUMNS)
        return F.when(line.rlike(r"\S"), F.struct(line_number.alias("number"), *hashes))

    def build_sliding_windows(lines: Column) -> Column:
        def build_window(first_line: Column, i: Column) -> Column:
            window_lines = [lines[i + offset] for offset in range(size)]
            hashes = (
                F.xxhash64(*(line[name] for line in window_lines)).alias(name)
                for name in _HASH_COLUMNS
            )
            line_span = spans.span(first_line["number"], window_lines[-1]["number"] + 1)
            return F.struct(*hashes, line_span.alias("lines"))

        n_windows = F.greatest(F.size(lines) - size + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), build_window)

    non_blank_lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    doc_windows = docs.select(
        "doc_id",
        row_key(),
        spans.let(non_blank_lines, build_sliding_windows).alias("windows"),
    )
    exploded = doc_windows.select("doc_id", "row_key", F.inline_outer("windows"))
    return exploded.filter(F.col("lines").isNotNull())


def _line_removal_columns(removed: Column) -> dict[str, Column]:
    def get_remaining_lines(lines: Column) -> Column:
        def slice_lines(span: Column) -> Column:
            return F.slice(lines, span["start"] + 1, span["end"] - span["start"])

        return F.flatten(
            F.transform(spans.complement(removed, F.size(lines)), slice_lines)
        )

    deduplicated_text = F.array_join(
        spans.let(F.split("text", "\n"), get_remaining_lines), "\n"
    )
    return {
        "text": F.when(removed.isNull(), F.col("text")).otherwise(deduplicated_text),
        "removed_lines": spans.or_empty(removed),
        "n_removed_lines": spans.covered_length(spans.or_empty(removed)),
    }
