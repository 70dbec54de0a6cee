"""Run streaming jobs over recorded input, to rebuild their tables or test new settings.

The input is staged once as numbered batches, called *waves*, in arrival order. Each wave is then
moved atomically into the watched directory. Rows are never modified or dropped.

Arrival order is defined by a struct column. ``cuts`` holds the wave boundaries: each is a tuple of
that struct's values at which a new wave starts.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stillwatch import folders
from stillwatch.functions import clock
from stillwatch.runtime import (
    WIDE_ROW_OPTIONS,
    QueryStarter,
    cores,
    running,
    rebalance_scan,
)
from stillwatch.sources import spool
from stillwatch.sources.tables import stream_table
from stillwatch.sources.watch import Watch

MIN_WAVES = 3
# Per-trigger file limit for already bounded input, such as a wave, that must form one micro-batch.
UNLIMITED_FILES = 2**31 - 1

_MIN_ROWS_PER_FILE = 256
_PENDING_FOLDER = "pending"


class Replay:
    """Recorded input staged for replay through streaming queries.

    Attributes:
        folder: Input directory that the queries should watch.
        checkpoint: Checkpoint directory with the same lifetime as the replay.
    """

    def __init__(
        self, spark: SparkSession, temp_dir: folders.TempDir, cuts: Sequence[tuple]
    ):
        self._spark = spark
        self._scratch = temp_dir
        self._cuts = sorted(cuts)
        staged_partitions = set(
            folders.list_dir(spark, f"{temp_dir.path}/{_PENDING_FOLDER}")
        )
        self._waves = [
            wave for wave in range(len(cuts) + 1) if f"wave={wave}" in staged_partitions
        ]
        self.folder = f"{temp_dir.path}/feed"
        self.checkpoint = f"{temp_dir.path}/checkpoint"

    def rows(self, table_name: str) -> DataFrame:
        """Read the replayed table as a stream with one micro-batch per wave."""
        folders.create(self._spark, self.folder)
        return stream_table(
            self._spark, f"{self.folder}/*", table_name, UNLIMITED_FILES
        )

    def run(self, *stages: QueryStarter, until: tuple | None = None) -> None:
        """Run the queries on the remaining waves, or up to the boundary ``until``, then stop."""
        last_wave = len(self._cuts) if until is None else self._cuts.index(until)
        self._feed_to(stages, [wave for wave in self._waves if wave <= last_wave])

    def run_with_restart(self, *stages: QueryStarter) -> None:
        """Like :meth:`run`, but stop halfway and resume from the checkpoint."""
        self._feed_to(stages, self._waves[: len(self._waves) // 2])
        self.run(*stages)

    def _feed_to(self, stages: Sequence[QueryStarter], waves: list[int]) -> None:
        with running(self._spark, *stages) as process_all_available:
            if not waves:
                process_all_available()
            for wave in waves:
                self._show(wave)
                self._waves.remove(wave)
                process_all_available()

    def _show(self, wave: int) -> None:
        folders.create(self._spark, self.folder)
        self._scratch.publish(f"{_PENDING_FOLDER}/wave={wave}", f"{self.folder}/{wave}")


class SpoolReplay(Replay):
    """A replay of spool files. Each wave replaces the previous one, so no file is listed twice."""

    def __init__(
        self, temp_dir: folders.TempDir, cuts: Sequence[tuple], files: DataFrame
    ):
        super().__init__(files.sparkSession, temp_dir, cuts)
        self._shown, self._times = None, None
        if not spool.supports_setting_mtime(temp_dir.path):
            mtimes_df = files["path", "modification_time", "wave"]
            mtimes_path = f"{temp_dir.path}/times"
            mtimes_df.write.partitionBy("wave").parquet(mtimes_path)
            self._times = self._spark.read.schema(mtimes_df.schema).parquet(mtimes_path)

    def timed(self, watch: Watch) -> Watch:
        """Return a watch that lists the recorded mtimes, even if the filesystem cannot set them."""

        def list_files() -> DataFrame:
            mtimes_df = self._times.filter(F.col("wave") == self._shown).drop("wave")
            return watch.list_files().drop("modification_time").join(mtimes_df, "path")

        return watch if self._times is None else replace(watch, list_files=list_files)

    def _show(self, wave: int) -> None:
        if self._shown is not None:
            self._scratch.publish("feed", f"{self._scratch.path}/shown-{self._shown}")
        self._scratch.publish(f"{_PENDING_FOLDER}/wave={wave}", self.folder)
        self._shown = wave


@contextmanager
def replay_table(
    rows: DataFrame, order: Column, rows_per_wave: int, min_waves: int = MIN_WAVES
) -> Iterator[Replay]:
    """Replay a table as Parquet files, with waves ordered by the integer column ``order``."""
    spark = rows.sparkSession
    arrival_key = F.struct(order.alias("order"))
    cuts = compute_even_boundaries(rows, arrival_key, rows_per_wave, min_waves)
    rows_per_file = max(
        rows.count() // (len(cuts) + 1) // (2 * cores(spark)), _MIN_ROWS_PER_FILE
    )
    with folders.TempDir(
        spark, folders.get_checkpoint_dir(spark), "replay"
    ) as temp_dir:
        waves_df = _assign_waves(rebalance_scan(rows), arrival_key, cuts)
        writer = waves_df.write.partitionBy("wave").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.options(**WIDE_ROW_OPTIONS).parquet(f"{temp_dir.path}/{_PENDING_FOLDER}")
        yield Replay(spark, temp_dir, cuts)


@contextmanager
def replay_spool(files: DataFrame, cuts: Sequence[tuple]) -> Iterator[SpoolReplay]:
    """Replay archived spool files with their mtimes, split by :func:`file_arrival_order`."""
    spark = files.sparkSession
    with folders.TempDir(
        spark, folders.get_checkpoint_dir(spark), "replay"
    ) as temp_dir:
        waves_df = _assign_waves(rebalance_scan(files), file_arrival_order(), cuts)
        waves_df = waves_df.withColumn(
            "modification_time", F.timestamp_millis(file_arrival_order().millis)
        )
        staged_df = waves_df.withColumn(
            "path", F.format_string("wave=%d/%s", "wave", "path")
        )
        spool.write_files(staged_df, f"{temp_dir.path}/{_PENDING_FOLDER}")
        yield SpoolReplay(temp_dir, cuts, waves_df)


def restore_spool(files: DataFrame) -> str:
    """Write all archived spool files to a new spool directory and return its path."""
    spool_dir = spool.new_spool(files.sparkSession)
    spool.write_files(rebalance_scan(files).select("path", "content"), spool_dir)
    return spool_dir


def file_arrival_order() -> Column:
    """Return the arrival sort key for spool files: mtime in epoch ``millis``, then ``path``."""
    return F.struct(F.unix_millis("modification_time").alias("millis"), "path")


def compute_even_boundaries(
    rows: DataFrame, arrival_key: Column, rows_per_wave: int, min_waves: int = MIN_WAVES
) -> list[tuple]:
    """Compute boundaries for waves of roughly equal size, up to about ``rows_per_wave`` rows."""
    arrivals_df = rows.select(arrival_key.alias("arrival"))
    num_waves = max(min_waves, ceil(arrivals_df.count() / rows_per_wave))
    by_partition = arrivals_df.repartitionByRange(num_waves, "arrival").groupBy(
        F.spark_partition_id()
    )
    return sorted(
        tuple(min_key) for _, min_key in by_partition.agg(F.min("arrival")).collect()
    )[1:]


def compute_weekly_boundaries(files: DataFrame) -> list[tuple]:
    """Compute boundaries that split spool files into one wave per UTC week."""
    return [
        (int(clock.utc_midnight(monday).timestamp()) * 1000, "")
        for monday in list_arrival_weeks(files)
    ]


def list_arrival_weeks(files: DataFrame) -> list[date]:
    """Return the Monday of each UTC week in which files arrived, in ascending order."""
    weeks_df = files.select(clock.utc_week_start("modification_time")).distinct()
    return sorted(week for (week,) in weeks_df.collect())


def _assign_waves(
    rows: DataFrame, arrival_key: Column, cuts: Sequence[tuple]
) -> DataFrame:
    """Add ``wave``, the number of boundaries at or before each row, found by binary search."""
    key_type = rows.select(arrival_key).schema[0].dataType
    boundaries_json = json.dumps(
        [dict(zip(key_type.names, cut)) for cut in sorted(cuts)]
    )
    boundaries = F.from_json(F.lit(boundaries_json), ArrayType(key_type))

    def binary_search_step(wave: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, wave + step - 1) <= arrival_key, wave + step
        ).otherwise(wave)

    steps = [2**power for power in range(len(cuts).bit_length(), -1, -1)]
    return rows.withColumn(
        "wave", F.aggregate(F.lit(steps), F.lit(0), binary_search_step)
    )
