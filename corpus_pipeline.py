"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the directory of input tables.
All but the last preserve their input columns. Null, empty and very long texts, null and duplicate
ids and extra columns pass through unless a stage's operator filters out the row. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.llm.decontamination import drop_contaminated, find_contamination
from stillwatch.llm.documents import exclude_rows
from stillwatch.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from stillwatch.llm.jobs import TOXICITY_THRESHOLD, resolve_tokenizer_path
from stillwatch.llm.line_dedup import remove_repeated_lines
from stillwatch.llm.packing import pack_pieces
from stillwatch.llm.tables import read_table
from stillwatch.llm.tokens import tokenize
from stillwatch.llm.toxicity import ToxicityModel
from stillwatch.llm.training import get_training_labels
from stillwatch.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop documents that are likely toxic."""
    model = ToxicityModel.fit(
        docs, get_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    )
    return exclude_rows(
        docs, model.score(docs).filter(F.col("score") >= TOXICITY_THRESHOLD)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, update ``n_chars``, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_changed = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("row.n_chars"))
        )
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and position."""
    return pack_pieces(tokenize(docs, resolve_tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
