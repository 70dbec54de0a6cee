"""Append-only and keyed Parquet tables with atomic commits.

Each commit is written to a hidden staging directory and then renamed, so readers never see a
partial commit and a failed job leaves the table unchanged. Committed data is never rewritten or
deleted. A table supports one writer at a time. A table written by a stream is bound to that
stream's checkpoint and rejects micro-batches from any other, whose batch ids would be mistaken for
replays.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillwatch import folders
from stillwatch.runtime import force_evaluation
from stillwatch.sources.tables import write_parquet
from stillwatch.sources.watch import Watch, watch_table

_COMMIT_PREFIX = "commit="
_FULL_SNAPSHOT_SUFFIX = "-full"
_SINCE_MARKER = "-since-"
_OWNER_PREFIX = "_stream-"

logger = logging.getLogger(__name__)


class AppendTable:
    """An append-only table that writes each micro-batch exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders.create(spark, self.folder)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a micro-batch unless already committed. ``batch_id`` defaults to the next id."""
        df = df.select(*self.schema.names)
        if batch_id is None:
            batch_id = (
                max(
                    map(_parse_commit_number, _list_commits(self._spark, self.folder)),
                    default=-1,
                )
                + 1
            )
        else:
            _claim_table_ownership(self._spark, self.folder)
        if folders.exists(self._spark, self._path(batch_id)):
            _discard_replayed_batch(df, batch_id, self.folder)
        else:
            _commit(df, self.folder, self._path(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single micro-batch if ``batch_id`` is given."""
        reader = self._spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder if batch_id is None else self._path(batch_id))

    def read_last(self) -> DataFrame:
        """Read the latest micro-batch. The table must have at least one commit."""
        return self.read(
            _parse_commit_number(_list_commits(self._spark, self.folder)[-1])
        )

    def watch(self, order_col: str, max_rows: int) -> Watch:
        """Watch the table in order of the integer ``order_col``, up to ``max_rows`` per batch."""
        return watch_table(self._spark, self.folder, self.schema, order_col, max_rows)

    def stream(self) -> DataFrame:
        """Stream the table without a rate limit, for queries that do not depend on row order."""
        reader = self._spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder)

    def _path(self, batch_id: int) -> str:
        return _commit_path(self.folder, batch_id)


class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the change size.

    Each commit holds the new rows for the keys it changes, and reads return the latest row per key.
    To keep reads fast, an upsert compacts recent commits once ``compact_after`` have accumulated.
    Compaction starts at the oldest commit that is no larger than all later ones combined, so a
    large table is rewritten only after a comparable amount of data has changed. Compacted commits
    are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._compact_after = compact_after
        self.folder = folders.qualify_path(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)

    def read(self, **derived_cols: Column) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``derived_cols`` are added before the commits are merged, so that reading a hash of the
        pixel data does not shuffle the pixel data itself.
        """
        commits = self._live_commits()
        history_df = self._history(commits).withColumns(derived_cols)
        return _filter_live_rows(
            history_df if len(commits) <= 1 else self._newest(history_df)
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same keys.

        Args:
            df: The rows to upsert, one per key.
            batch_id: The source micro-batch id. A replayed batch leaves the table unchanged. If
                omitted, the commit takes the next number and is skipped if empty.
            replaced: Keys to delete, unless they also appear in ``df``.
        """
        if batch_id is not None:
            _claim_table_ownership(self._spark, self.folder)
        live_commits = self._live_commits()
        next_commit_number = (
            _parse_commit_number(live_commits[-1]) + 1 if live_commits else 0
        )
        commit_number = next_commit_number if batch_id is None else batch_id
        if commit_number < next_commit_number:
            _discard_replayed_batch(df, batch_id, self.folder)
            return

        changes_df = _with_commit_metadata(
            df.select(*self.schema.names), commit_number, is_live=True
        )
        if replaced is not None:
            tombstones_df = _with_commit_metadata(
                replaced.select(*self.keys), commit_number, is_live=False
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        path = _commit_path(self.folder, commit_number)
        if len(live_commits) < self._compact_after:
            _commit(changes_df, self.folder, path, even_if_empty=batch_id is not None)
            return
        commits_to_compact = self._to_absorb(live_commits)
        merged_df = self._newest(
            self._history(commits_to_compact).unionByName(changes_df)
        )
        if commits_to_compact == live_commits:
            _commit(
                merged_df.filter("_is_live"), self.folder, path + _FULL_SNAPSHOT_SUFFIX
            )
        else:
            _commit(
                merged_df,
                self.folder,
                f"{path}{_SINCE_MARKER}{_parse_first_covered_commit(commits_to_compact[0])}",
            )

    def _live_commits(self) -> list[str]:
        live_commits = []
        for name in _list_commits(self._spark, self.folder):
            live_commits = [
                *(
                    older
                    for older in live_commits
                    if _parse_commit_number(older) < _parse_first_covered_commit(name)
                ),
                name,
            ]
        return live_commits

    def _to_absorb(self, live_commits: list[str]) -> list[str]:
        sizes = [
            folders.get_dir_size(self._spark, f"{self.folder}/{name}")
            for name in live_commits
        ]
        start_candidates = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_commits[next(start_candidates, -1) :]

    def _history(self, commits: list[str]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL("_commit bigint, _is_live boolean")]
        )
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder}/{name}" for name in commits))

    def _newest(self, history_df: DataFrame) -> DataFrame:
        row_version = 2 * F.col("_commit") + F.col("_is_live").cast("int")
        latest_values = (
            F.max_by(name, row_version).alias(name)
            for name in history_df.drop(*self.keys).columns
        )
        return (
            history_df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(*history_df.columns)
        )


def _filter_live_rows(df: DataFrame) -> DataFrame:
    return df.filter("_is_live").drop("_commit", "_is_live")


def _claim_table_ownership(spark: SparkSession, folder: str) -> None:
    """Bind a table to the calling stream's checkpoint, or raise if another writer has used it."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None or folders.exists(spark, f"{folder}/{_OWNER_PREFIX}{query_id}"):
        return
    if any(
        name.startswith((_OWNER_PREFIX, _COMMIT_PREFIX))
        for name in folders.list_dir(spark, folder)
    ):
        raise ValueError(f"{folder} was not written from this stream's checkpoint")
    folders.write_new_file(spark, f"{folder}/{_OWNER_PREFIX}{query_id}", b"")


def _list_commits(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.list_dir(spark, folder)
        if name.startswith(_COMMIT_PREFIX)
    ]


def _commit_path(folder: str, commit_number: int) -> str:
    return f"{folder}/{_COMMIT_PREFIX}{commit_number:012d}"


def _parse_commit_number(commit: str) -> int:
    return int(commit.removeprefix(_COMMIT_PREFIX).partition("-")[0])


def _parse_first_covered_commit(commit: str) -> int:
    """Return the number of the oldest commit whose changes are included in ``commit``."""
    return (
        0
        if commit.endswith(_FULL_SNAPSHOT_SUFFIX)
        else int(commit.partition(_SINCE_MARKER)[2] or _parse_commit_number(commit))
    )


def _with_commit_metadata(
    df: DataFrame, commit_number: int, is_live: bool
) -> DataFrame:
    return df.withColumns(
        {"_commit": F.lit(commit_number).cast("bigint"), "_is_live": F.lit(is_live)}
    )


def _commit(df: DataFrame, folder: str, path: str, even_if_empty: bool = True) -> None:
    observation = Observation()
    with folders.TempDir(df.sparkSession, folder, "_staging") as staging:
        output_df = (
            df if even_if_empty else df.observe(observation, F.count("*").alias("rows"))
        )
        write_parquet(output_df, f"{staging.path}/rows")
        if even_if_empty or observation.get["rows"]:
            staging.publish("rows", path)


def _discard_replayed_batch(df: DataFrame, batch_id: int, folder: str) -> None:
    """Evaluate a replayed micro-batch without writing it, so the stream's state still advances."""
    logger.warning(
        "micro-batch %d is already in %s and is not stored again", batch_id, folder
    )
    force_evaluation(df)
