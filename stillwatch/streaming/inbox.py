"""Services that ingest files from a spool directory and optionally delete them once processed.

All progress is stored under a service's ``work_dir``, so a new instance resumes where the previous
one stopped. A file is deleted only after its micro-batch is committed, and only if its content
still matches what was ingested. Hidden and empty files are neither ingested nor deleted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwatch.functions import paths
from stillwatch.functions.text import sha256
from stillwatch.operators import envelope
from stillwatch.settings import DEFAULT_SETTINGS, DetectionSettings
from stillwatch.sources import spool
from stillwatch.sources.stored import AppendTable
from stillwatch.sources.tables import SCHEMAS
from stillwatch.sources.watch import FILES_PER_BATCH, WatchingQuery, watch_spool
from stillwatch.streaming import detection, sinks


class SpoolIngestor:
    """Streams raw spool files into a table without validating them.

    ``remove_processed`` requires a directory created by :func:`stillwatch.sources.spool.new_spool`
    in the current run. Without it, any directory can be watched and is left unmodified.

    Attributes:
        stored: The table of ingested files, holding each visible file exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        work_dir: str,
        remove_processed: bool = False,
    ):
        if remove_processed:
            spool.require_owned_spool(folder)
        self._spark = spark
        self._folder = folder
        self._home = work_dir
        self._remove_processed = remove_processed
        self.stored = AppendTable(spark, f"{work_dir}/files", SCHEMAS["spool_files"])

    def start(self, max_files: int = FILES_PER_BATCH) -> WatchingQuery:
        """Start the stream, resuming from its checkpoint if one exists."""
        return watch_spool(self._spark, self._folder, max_files).start(
            f"{self._home}/checkpoint",
            partial(_start_append_stream, self.stored),
            clear_away=self._remove if self._remove_processed else None,
        )

    def _remove(self, listing_df: DataFrame) -> None:
        spool.remove_files(
            listing_df.join(_compute_file_checksums(self.stored.read_last()), "path"),
            self._folder,
        )


class DetectionService:
    """Runs motion detection on frames arriving in a spool and quarantines invalid files.

    Files are ordered by modification time, then by the number in their name, then by path. This
    preserves frame order on storage with one-second timestamp resolution. ``remove_processed``
    works as in :class:`SpoolIngestor`.

    Attributes:
        results: One result record per valid file, including late frames.
        quarantine: All other visible files, with their content and ``error``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        work_dir: str,
        *,
        remove_processed: bool = False,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        stripes: int = detection.DEFAULT_STRIPES,
        max_files: int | None = None,
    ):
        if remove_processed:
            spool.require_owned_spool(folder)
        self._folder = folder
        self._home = work_dir
        self._remove_processed = remove_processed
        mtime_micros = F.unix_micros("modification_time")
        file_number = paths.name_no("path")
        sort_keys = map(
            detection.arrival_key,
            [mtime_micros, F.coalesce(file_number, F.lit(2**63 - 1))],
        )
        self._arrival = F.concat(*sort_keys, "path")
        max_files = max_files or detection.get_max_frames_per_batch(stripes)
        self._watch = watch_spool(spark, folder, max_files, [self._arrival])
        self._judge = partial(
            detection.MotionStream,
            results=f"{work_dir}/results",
            console=False,
            settings=settings,
            stripes=stripes,
        )
        self.results = self._judge(self._frames(self._watch.no_rows())).results
        schema = f"{SCHEMAS['spool_files']}, error string"
        self.quarantine = AppendTable(spark, f"{work_dir}/quarantine", schema)

    def start(self) -> WatchingQuery:
        """Start the service, resuming from any checkpointed progress and background models."""
        return self._watch.start(
            f"{self._home}/checkpoint",
            self._start_judging,
            self._start_quarantine,
            clear_away=self._remove if self._remove_processed else None,
        )

    def _frames(self, files_df: DataFrame) -> DataFrame:
        enriched_df = files_df.withColumns(
            {"content_sha256": sha256("content"), "arrival": self._arrival}
        )
        return envelope.filter_decoded_frames(envelope.decode(enriched_df))

    def _start_judging(self, files_df: DataFrame, checkpoint: str) -> StreamingQuery:
        return self._judge(self._frames(files_df)).start(checkpoint)

    def _start_quarantine(self, files_df: DataFrame, checkpoint: str) -> StreamingQuery:
        invalid_df = envelope.decode(files_df).filter(F.col("error").isNotNull())
        return _start_append_stream(self.quarantine, invalid_df, checkpoint)

    def _remove(self, listing_df: DataFrame) -> None:
        processed_df = self.results.read_last().select("path", "content_sha256")
        committed_df = processed_df.union(
            _compute_file_checksums(self.quarantine.read_last())
        )
        spool.remove_files(listing_df.join(committed_df, "path"), self._folder)


def _start_append_stream(
    table: AppendTable, rows: DataFrame, checkpoint: str
) -> StreamingQuery:
    return sinks.start_batches(rows, table.append, checkpoint)


def _compute_file_checksums(files_df: DataFrame) -> DataFrame:
    return files_df.select("path", sha256("content").alias("content_sha256"))
