"""List, read and write spool directories, which hold one file per frame, on the executors.

Files are represented as rows of ``path``, ``modification_time``, ``length`` and ``content``, with
paths relative to the spool, as in an archived ``spool_files`` table. Spark's built-in file source
is unsuitable: it keeps the entire file index on the driver, skips directories that start with ``_``
or ``.``, and fails on names that contain a colon.
"""

import logging
import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from hashlib import sha256
from math import ceil
from time import time_ns
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stillwatch import folders
from stillwatch.functions import paths
from stillwatch.kernels.arrow import release_memory
from stillwatch.operators import envelope
from stillwatch.operators.deliveries import FRAME_KEY
from stillwatch.operators.lookups import LookupTable
from stillwatch.operators.ordering import (
    frame_block,
    running_sum,
    with_running_aggregates,
)
from stillwatch.runtime import (
    force_evaluation,
    cores,
    materialize_with_metrics,
    ship_package,
)

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, stored_name string, version string"
# Once a task has listed this many entries, its unvisited directories are deferred to other tasks.
ENTRIES_PER_TASK = 20_000

_TASK_BYTES = 128 * 2**20
_BATCH_BYTES = 2**20
_ENTRY = pa.schema(
    dict(stored_name="string", micros="int64", length="int64", version="string")
)
_STAGING = ".staging"
# Hex-encode names that some filesystems reject or that would allow path traversal out of the spool.
_ESCAPE = "%%"
_AWKWARD_NAME = r"(?s)^\.{0,2}\z|^%%|[:\x00]"

_owned_spools: set[str] = set()

logger = logging.getLogger(__name__)


def new_spool(spark: SparkSession) -> str:
    """Create an empty spool that any process may write to and this run may delete files from."""
    folder = folders.make_unique_path(spark, "spool")
    folders.create(spark, folder)
    _owned_spools.add(folder)
    return folder


def require_owned_spool(folder: str) -> None:
    """Raise ``ValueError`` unless :func:`new_spool` created ``folder`` in this run."""
    if folder not in _owned_spools:
        raise ValueError(
            f"files are removed only from a spool made by new_spool, not {folder}"
        )


def read_spool(spark: SparkSession, folder: str) -> DataFrame:
    """Read every visible file under ``folder`` as a batch DataFrame."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(folder)
    listing_df, total_bytes = _list_files(spark, folder)
    num_tasks = max(cores(spark), ceil(total_bytes / _TASK_BYTES))
    return with_file_content(
        listing_df.where(paths.is_data_file()).repartition(num_tasks, "stored_name"),
        folder,
    )


def list_spool(
    spark: SparkSession, folder: str, visible_only: bool = True
) -> DataFrame:
    """Recursively list the files currently under ``folder``, without reading their content.

    ``stored_name`` is a file's physical path in the spool; ``version`` changes on each rewrite.
    Symbolic links are not followed, and names that are not UTF-8 are skipped with a warning.
    """
    listing_df, _ = _list_files(spark, folder)
    return listing_df.where(paths.is_data_file()) if visible_only else listing_df


def with_file_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a batch or streaming listing, skipping any since modified or deleted."""
    spark = listing_df.sparkSession
    ship_package(spark)
    files_df = listing_df.select(
        "path", _mtime_to_micros(), "length", "stored_name", "version"
    ).mapInArrow(
        partial(_read_partition, root=folders.qualify_path(spark, folder)),
        "path string, micros bigint, length bigint, content binary",
    )
    return files_df.select("path", _micros_to_mtime(), "length", "content")


def write_frames(
    frames: DataFrame, folder: str, position: Column | None = None
) -> None:
    """Write each valid frame as an envelope to ``data/<camera_id>/<frame_no>_data.frame``.

    Where the filesystem supports it, each camera's files get mtimes that increase with ``position``
    (by default, their rank by frame number), so a watcher reads them in order regardless of how
    many tasks wrote them. The first write to a spool is also published atomically.
    """
    spark = frames.sparkSession
    if position is None:
        keys_df = frames.select(*FRAME_KEY).distinct()
        rank = running_sum(F.lit(1))
        ranks_df = with_running_aggregates(
            keys_df, ["camera_id"], ["frame_no"], frame_block(), _rank=rank
        )
        frames = LookupTable.of(ranks_df).join_to(frames, FRAME_KEY)
        position = F.col("_rank")
    mtime = F.timestamp_millis(time_ns() // 10**6 + position).alias("modification_time")
    files_df = envelope.encode(frames).select(
        paths.frame_path().alias("path"), mtime, "content"
    )
    if folders.exists(spark, f"{folder}/data"):
        write_files(files_df, folder)
        return
    with folders.TempDir(spark, folder, _STAGING) as staging:
        folders.create(spark, f"{staging.path}/data")
        write_files(files_df, staging.path)
        staging.publish("data", f"{folder}/data")


def write_files(files: DataFrame, folder: str) -> None:
    """Write rows of ``path`` and ``content`` as files under ``folder``.

    Each file is written under a hidden temporary name and then renamed, so readers never see a
    partial file and task retries are idempotent. Its mtime is set from ``modification_time``, if
    present and :func:`supports_setting_mtime` is true for the filesystem.
    """
    spark = files.sparkSession
    root = folders.qualify_path(spark, folder)
    if "modification_time" not in files.columns or not supports_setting_mtime(root):
        files = files.withColumn("modification_time", F.lit(None).cast("timestamp"))
    stored_name = F.array_join(F.transform(F.split("path", "/"), _escape_name), "/")
    output_df = files.select(
        stored_name.alias("stored_name"), "content", _mtime_to_micros()
    )
    ship_package(spark)
    with folders.TempDir(spark, root, _STAGING) as staging:
        write_fn = partial(_write_partition, root=root, staging=staging.path)
        force_evaluation(output_df.mapInArrow(write_fn, "stored_name string"))


def remove_files(files: DataFrame, folder: str) -> None:
    """Delete each ``stored_name`` from an owned spool if it still matches ``content_sha256``."""
    require_owned_spool(folder)
    candidates_df = files.select("stored_name", "content_sha256").repartition(
        cores(files.sparkSession)
    )
    force_evaluation(
        candidates_df.mapInArrow(
            partial(_remove_partition, root=folder), candidates_df.schema
        )
    )


def supports_setting_mtime(uri: str) -> bool:
    """Return whether file mtimes can be set at ``uri``, as on a local or mounted filesystem."""
    return uri.startswith("file:")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a qualified URI, for use inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _list_files(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    ship_package(spark)
    walk_fn = partial(
        _walk_folders, root=folders.qualify_path(spark, folder), budget=ENTRIES_PER_TASK
    )
    is_dir = F.col("length").isNull()
    entry_dfs = []
    total_bytes = 0
    unvisited_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("stored_name"))
    num_tasks = 1
    while num_tasks:
        entries_df, metrics = materialize_with_metrics(
            unvisited_df.mapInArrow(walk_fn, from_arrow_schema(_ENTRY)),
            folders=F.count_if(is_dir),
            bytes=F.zeroifnull(F.sum("length")),
        )
        entry_dfs.append(entries_df)
        total_bytes += metrics["bytes"]
        num_tasks = min(metrics["folders"], 4 * cores(spark))
        unvisited_df = entries_df.where(is_dir).repartition(max(num_tasks, 1))
    path = F.array_join(
        F.transform(F.split("stored_name", "/"), _unescape_name), "/"
    ).alias("path")
    entries_df = reduce(lambda acc, df: acc.union(df), entry_dfs)
    listing_df = entries_df.select(
        path, _micros_to_mtime(), "length", "stored_name", "version"
    )
    return listing_df.where(~is_dir), total_bytes


def _mtime_to_micros() -> Column:
    return F.unix_micros("modification_time").alias("micros")


def _micros_to_mtime() -> Column:
    return F.timestamp_micros("micros").alias("modification_time")


def _escape_name(name: Column) -> Column:
    return F.when(
        name.rlike(_AWKWARD_NAME), F.concat(F.lit(_ESCAPE), F.hex(name))
    ).otherwise(name)


def _unescape_name(name: Column) -> Column:
    decoded = F.unhex(F.substring(name, len(_ESCAPE) + 1, F.length(name))).cast(
        "string"
    )
    return F.when(
        name.startswith(_ESCAPE) & (_escape_name(decoded) == name), decoded
    ).otherwise(name)


def _walk_folders(
    batches: Iterator[pa.RecordBatch], root: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """List files until ``budget`` runs out, then emit unvisited directories with a null length."""
    store, root_path = resolve_filesystem(root)
    unvisited = [name for batch in batches for name in batch["stored_name"].to_pylist()]
    while unvisited and budget > 0:
        folder, files = unvisited.pop(), []
        selector = fs.FileSelector(f"{root_path}/{folder}", allow_not_found=True)
        entries = store.get_file_info(selector)
        for entry in filter(partial(_is_usable_entry, store), entries):
            name = folder + entry.base_name
            if entry.is_file:
                values = (
                    name,
                    entry.mtime_ns // 1000,
                    entry.size,
                    _get_file_version(entry),
                )
                files.append(dict(zip(_ENTRY.names, values)))
            elif entry.type == fs.FileType.Directory and not folders.is_temp_dir(
                name, _STAGING
            ):
                unvisited.append(f"{name}/")
        budget -= len(entries) + 1
        yield pa.RecordBatch.from_pylist(files, _ENTRY)
    yield pa.RecordBatch.from_pylist(
        [{"stored_name": name} for name in unvisited], _ENTRY
    )


def _is_usable_entry(store: fs.FileSystem, entry: fs.FileInfo) -> bool:
    try:
        path = entry.path
    except UnicodeDecodeError as error:
        logger.warning("skipping %r, whose name is not UTF-8", error.object)
        return False
    return not (isinstance(store, fs.LocalFileSystem) and os.path.islink(path))


def _get_file_version(entry: fs.FileInfo) -> str:
    return f"{entry.mtime_ns}/{entry.size}"


def _read_partition(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    store, root_path = resolve_filesystem(root)
    buffered_rows, buffered_bytes = [], 0
    for file in (row for batch in batches for row in batch.to_pylist()):
        file_path = f"{root_path}/{file.pop('stored_name')}"
        with suppress(FileNotFoundError), store.open_input_file(file_path) as stream:
            content = stream.read()
            if _get_file_version(store.get_file_info(file_path)) == file.pop("version"):
                buffered_rows.append(file | {"content": content})
                buffered_bytes += len(content)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)
    release_memory()


def _write_partition(
    batches: Iterator[pa.RecordBatch], root: str, staging: str
) -> Iterator[pa.RecordBatch]:
    store, root_path = resolve_filesystem(root)
    temp_path = f"{resolve_filesystem(staging)[1]}/.{uuid4().hex}"
    last_parent = None
    for batch in batches:
        names = batch["stored_name"].to_pylist()
        mtimes = batch["micros"].to_pylist()
        for name, content, mtime_micros in zip(names, batch["content"], mtimes):
            target_path = f"{root_path}/{name}"
            parent = target_path.rpartition("/")[0]
            if parent != last_parent:
                store.create_dir(parent)
                last_parent = parent
            with store.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            if mtime_micros is not None:
                os.utime(temp_path, ns=(mtime_micros * 1000,) * 2)
            store.move(temp_path, target_path)
        yield batch.select(["stored_name"])


def _remove_partition(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    store, root_path = resolve_filesystem(root)
    for batch in batches:
        for name, expected_digest in zip(*batch.to_pydict().values()):
            file_path = f"{root_path}/{name}"
            with suppress(FileNotFoundError), store.open_input_file(
                file_path
            ) as stream:
                if sha256(stream.read()).hexdigest() == expected_digest:
                    store.delete_file(file_path)
        yield batch
