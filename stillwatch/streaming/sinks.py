"""Output sinks for streaming queries."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stillwatch.functions import clock
from stillwatch.runtime import (
    WIDE_ROW_OPTIONS,
    materialize_with_metrics,
    temporary_tables,
)
from stillwatch.sources.stored import AppendTable, KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

CONSOLE_ROWS = 20
CONSOLE_CELL_WIDTH = 20

_LOAD_SCHEMA = "batch_id bigint, week_start date, row_count bigint, byte_count bigint"

logger = logging.getLogger(__name__)


def start_batches(
    rows: DataFrame, handle: BatchHandler, checkpoint: str, mode: str = "append"
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``handle`` with each micro-batch and its id.

    ``handle`` must be idempotent, since a batch can be replayed. Anything it materializes is
    cleaned up after each call, so long-running streams do not accumulate temporary data.
    """

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            handle(batch, batch_id)

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(handle_with_cleanup).start()


def start_console_sink(
    frames: DataFrame, checkpoint: str, counts_table: AppendTable | None = None
) -> StreamingQuery:
    """Print the first rows of each micro-batch.

    If ``counts_table`` is given, append the whole batch's per-camera frame counts to it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = print_batch(batch, batch_id)
        if counts_table is not None:
            counts = batch.groupBy("camera_id").agg(F.count("*").alias("frame_count"))
            counts_table.append(counts, batch_id)

    return start_batches(frames, process_batch, checkpoint)


def open_frame_counts_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open or create the frame counts table for :func:`start_console_sink`."""
    return AppendTable(spark, folder, "camera_id bigint, frame_count bigint")


def start_parquet_sink(rows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Append every row to a Parquet folder exactly once."""
    writer = rows.writeStream.format("parquet").options(**WIDE_ROW_OPTIONS)
    return writer.option("checkpointLocation", checkpoint).start(folder)


def print_batch(rows: DataFrame, batch_id: int, **counts: Column) -> DataFrame:
    """Print a micro-batch's first rows, its row count and any additional ``counts`` aggregates.

    Spark's built-in console sink collects every row, including image data, just to show twenty.
    This function materializes the batch once, with binary columns truncated to the cell width,
    and returns the truncated DataFrame.
    """
    truncated_columns = {
        name: F.substring(name, 1, CONSOLE_CELL_WIDTH)
        for name, dtype in rows.dtypes
        if dtype == "binary"
    }
    rows, metrics = materialize_with_metrics(
        rows.withColumns(truncated_columns), frames=F.count("*"), **counts
    )
    print(f"Batch: {batch_id}")
    rows.show(CONSOLE_ROWS, truncate=CONSOLE_CELL_WIDTH)
    print(
        "In all:", ", ".join(f"{metrics[name]} {name}" for name in ["frames", *counts])
    )
    return rows


def open_load_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open or create the load metrics table, with one row per micro-batch of a spool stream."""
    return KeyedTable(spark, folder, _LOAD_SCHEMA, ["batch_id"])


def record_load_metrics(table: KeyedTable, files: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch's file and byte counts, and log the file count.

    Replaying a batch overwrites its row.
    """
    load_metrics = files.agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.min(clock.utc_week_start("modification_time")).alias("week_start"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum("length")).alias("byte_count"),
    )
    observation = Observation()
    table.upsert(load_metrics.observe(observation, F.sum("row_count").alias("rows")))
    logger.info("micro-batch %d: %d rows", batch_id, observation.get["rows"])
