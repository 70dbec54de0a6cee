"""Spark session setup and execution helpers shared by all jobs."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Protocol
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stillwatch import folders

TABLE_SETTINGS = {
    # A frame can take megabytes in memory, so Spark's default batch of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": 32,
    # Python workers hold several copies of each Arrow batch and do not release that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20,
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}
# By default, Parquet buffers at least 100 rows before checking the page size.
WIDE_ROW_OPTIONS = {"parquet.page.size.row.check.min": "4"}

_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_MAX_SKEW_RATIO = 1.5
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


class Query(Protocol):
    """A running streaming query, such as Spark's ``StreamingQuery``."""

    def processAllAvailable(self) -> None:
        """Block until all available input has been processed."""

    def awaitTermination(self) -> bool | None:
        """Block until the query fails or is stopped."""

    def stop(self) -> None:
        """Stop the query."""


QueryStarter = Callable[[], Query]


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("stillwatch").config(
        map={**_SESSION_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, TABLE_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, object]) -> list[str]:
    """Apply the settings that are not already configured, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Apply :func:`set_defaults` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def batches_of_at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cap Arrow batches at ``rows`` within a ``with`` block, overriding a higher session limit."""
    previous_limit = spark.conf.get(_ARROW_BATCH_ROWS_KEY, None)
    if previous_limit is None or not 0 < int(previous_limit) <= rows:
        spark.conf.set(_ARROW_BATCH_ROWS_KEY, rows)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_ROWS_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_ROWS_KEY, previous_limit)


def get_small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that let Spark list and read many small files with few tasks."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores(spark),
        "spark.sql.files.openCostInBytes": "256k",
    }


@contextmanager
def running(spark: SparkSession, *stages: QueryStarter) -> Iterator[Callable[[], None]]:
    """Run streaming queries for the duration of a ``with`` block.

    Yields a function that blocks until they have processed all available input. Pass upstream
    queries before those that read their output. Spark never coalesces state store partitions, and
    the checkpoint fixes their number, so shuffle partitions default to one per core unless they are
    already configured or dynamic allocation is enabled.
    """
    settings = get_small_file_settings(spark)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        settings["spark.sql.shuffle.partitions"] = cores(spark)
    queries = []

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    with defaults(spark, settings), ExitStack() as stack:
        for start_query in stages:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        yield process_all_available


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as its number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def rebalance_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a plain table scan across all cores if its splits are too few or skewed.

    Images compress by up to 400x on disk, so a single split or row group can hold minutes of work.
    A large table is never shuffled.
    """
    num_cores = cores(scan_df.sparkSession)
    num_partitions = scan_df.rdd.getNumPartitions()
    if num_partitions > 2 * num_cores:
        return scan_df
    if num_partitions > num_cores / 2:
        row_counts = [
            count
            for _, count in scan_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if max(row_counts, default=0) * num_cores <= _MAX_SKEW_RATIO * sum(row_counts):
            return scan_df
    return scan_df.repartition(num_cores)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` for side effects only, by writing to the no-op sink."""
    rows.write.format("noop").mode("append").save()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet on shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    path = folders.make_unique_path(spark, "checkpoint", parent=_temporary_folder.get())
    rows.write.options(**WIDE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate ``metrics`` over all rows in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that this thread materializes in the ``with`` block when it exits."""
    with folders.TempDir(
        spark, folders.get_checkpoint_dir(spark), "temporary"
    ) as temp_dir:
        token = _temporary_folder.set(temp_dir.path)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{folders.make_unique_path(spark, package_dir.name)}.zip"
    folders.write_new_file(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
    _contexts_with_package.add(context)
