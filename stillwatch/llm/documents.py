"""Apply NumPy functions to a DataFrame's text column and join the results back to its rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stillwatch.llm.arrays import groups, sizes_to_offsets
from stillwatch.operators.lookups import LookupTable
from stillwatch.runtime import materialize, set_defaults, ship_package

# Intermediate arrays are about 20x the size of the text, so tasks process this much at a time.
SLICE_BYTES = 2**20

_SESSION_CONF = {
    # Keep Arrow batches small: several copies are held off-heap, and Python slices them anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * SLICE_BYTES,
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
}


def configure_session(spark: SparkSession) -> None:
    """Ship the package to the executors and apply text-processing defaults for unset configs."""
    ship_package(spark)
    set_defaults(spark, _SESSION_CONF)


def row_key() -> Column:
    """Build a join key from id and text hash, so null or duplicate ids do not cause mismatches."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for _, row_indices in groups(starts // SLICE_BYTES):
            yield batch.slice(row_indices[0], len(row_indices))


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    func: Callable[[list[bytes]], Iterable],
    fields: str,
    column: str = "text",
) -> DataFrame:
    """Return each row's ``keep_cols`` plus the ``fields`` computed by ``func``, without a shuffle.

    ``func`` takes a batch of texts as UTF-8 bytes and returns one array or list per field.
    """
    configure_session(df.sparkSession)
    schema = StructType([*df.select(*keep_cols).schema, *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            *passthrough, texts = batch.columns
            yield pa.record_batch(
                [*passthrough, *func(texts.to_pylist())], schema=arrow_schema
            )

    return df.select(*keep_cols, to_utf8_bytes(column)).mapInArrow(
        process_batches, schema
    )


def exclude_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``row_key``, keeping all columns of ``docs``."""
    key_col = _unique_column_name(docs, "row_key")
    rejected_keys = LookupTable.of(rejected.select(F.col("row_key").alias(key_col)))
    return rejected_keys.join_to(
        docs.withColumn(key_col, row_key()), [key_col], "left_anti"
    ).drop(key_col)


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace columns of ``docs`` by applying ``build_columns`` to each row's annotation.

    ``annotations`` has a unique ``row_key`` followed by the annotation column; unmatched rows get
    null. It is materialized so that both sides of the join are plain shuffles, which lets Spark
    split a skewed key across tasks. It is never broadcast, because its size on disk does not bound
    the in-memory size of its arrays.
    """
    key_col = _unique_column_name(docs, "row_key")
    annotation_col = _unique_column_name(docs, "finding")
    materialized = materialize(annotations.toDF(key_col, annotation_col)).hint("merge")
    joined = docs.withColumn(key_col, row_key()).join(materialized, key_col, "left")
    return joined.withColumns(build_columns(F.col(annotation_col))).drop(
        key_col, annotation_col
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
