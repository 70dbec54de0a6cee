"""Ingestion of many small spool files into one frame table, plus spool auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions import paths
from stillwatch.functions.text import sha256
from stillwatch.operators import envelope
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.sources.stored import KeyedTable
from stillwatch.sources.tables import IMAGE_FIELDS, SCHEMAS

_RUNS_PER_COMPACTION = 1024
_FRAME_SCHEMA = (
    "camera_id bigint, frame_no bigint, path string, modification_time timestamp, ts timestamp,"
    f" {IMAGE_FIELDS}"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['spool_files']}, error string"


class FrameStore:
    """A frame table that is loaded idempotently from spool files.

    Attributes:
        frames: One row per camera and frame number, from the most recently modified file.
        quarantine: One row per file that failed to decode, with its content and ``error``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.frames = KeyedTable(
            spark,
            f"{folder}/frames",
            _FRAME_SCHEMA,
            FRAME_KEY,
            compact_after=_RUNS_PER_COMPACTION,
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["path"]
        )

    def load(self, files: DataFrame) -> None:
        """Ingest non-hidden files, upserting only rows that are newer than the stored ones."""
        decoded = envelope.decode(files.filter(paths.is_data_file()))
        version_columns = ["modification_time", "path"]

        invalid = decoded.filter(F.col("error").isNotNull())
        self.quarantine.upsert(
            invalid.join(self.quarantine.read(), version_columns, "left_anti")
        )

        value_columns = [
            name for name in self.frames.schema.names if name not in FRAME_KEY
        ]
        latest = F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias(
            "_latest"
        )
        incoming = (
            envelope.filter_decoded_frames(decoded).groupBy(*FRAME_KEY).agg(latest)
        )
        stored_versions = self.frames.read().select(
            *FRAME_KEY, F.struct(*version_columns).alias("_stored")
        )
        self.frames.upsert(
            incoming.join(stored_versions, FRAME_KEY, "left")
            .select(*FRAME_KEY, "_latest.*", "_stored")
            .filter(
                F.col("_stored").isNull()
                | (F.struct(*version_columns) > F.col("_stored"))
            )
        )


def summarize_folders(files: DataFrame) -> DataFrame:
    """Count each folder's files, bytes, distinct contents and files with the envelope magic bytes."""
    metadata = files.select(
        paths.parent_dir("path").alias("folder"),
        "length",
        sha256("content").alias("digest"),
        envelope.has_magic_bytes("content").alias("is_tagged"),
    )
    return metadata.groupBy("folder").agg(
        F.count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        F.max("length").alias("largest_bytes"),
        F.count_distinct("digest").alias("distinct_contents"),
        F.count_if("is_tagged").alias("tagged_files"),
    )


def validate_file_names(files: DataFrame) -> DataFrame:
    """Compare the frame number in each file's name with the one in its header."""
    frame_numbers = envelope.decode(files).select(
        "path",
        paths.name_no("path").alias("name_no"),
        F.col("frame_no").alias("header_no"),
    )
    return frame_numbers.withColumn("agrees", F.col("name_no") == F.col("header_no"))
