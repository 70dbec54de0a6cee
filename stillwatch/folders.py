"""File system utilities for storage shared by all executors.

Jobs without an explicit output path create their own directories under ``spark.checkpoint.dir``.
The library only ever deletes directories that it has just created through :class:`TempDir`.
"""

import re
import tempfile
from contextlib import closing
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode if unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return qualify_path(spark, checkpoint_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stillwatch-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint directory."""
    return f"{parent or get_checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark resolves it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {directory}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Atomically rename a file or directory, failing if ``target`` already exists."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    if not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def is_temp_dir(path: str, prefix: str) -> bool:
    """Check whether ``path`` matches the naming pattern of a :class:`TempDir` with this prefix."""
    return re.fullmatch(f"(.*/)?{re.escape(prefix)}-[0-9a-f]{{32}}", path) is not None


class TempDir:
    """Context manager that creates a uniquely named directory and recursively deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{qualify_path(spark, parent)}/{prefix}-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory's URI."""
        return self._path

    def publish(self, name: str, target: str) -> None:
        """Atomically move the completed file or directory ``name`` to ``target``."""
        move(self._spark, f"{self._path}/{name}", target)

    def __enter__(self) -> Self:
        create(self._spark, self._path)
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``, so the cluster's schemes and credentials apply."""
    if not path:
        raise ValueError("no folder is set")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
