"""Intermediate tables in the session's shared checkpoint folder, and files beside them.

A staged table cuts the lineage: whatever executor is lost later, its rows are read again rather
than computed again, so numbers handed out while it was written stay as they are.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricedex.sources.store import new_work_root


@dataclass
class Staged:
    """A table written by this run; ``drop`` removes it once nothing reads it any more."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        jvm = self.frame.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        conf = self.frame.sparkSession.sparkContext._jsc.hadoopConfiguration()
        folder.getFileSystem(conf).delete(folder, True)


class _Recorders(threading.local):
    """The lists that tables staged by this thread are added to."""

    def __init__(self) -> None:
        self.lists: list[list[Staged]] = []


_recorders = _Recorders()


@contextmanager
def recorded(made: list[Staged]) -> Iterator[None]:
    """Add the tables staged inside the block to ``made``, so that the caller can drop them later."""
    _recorders.lists.append(made)
    try:
        yield
    finally:
        _recorders.lists.pop()


def stage(df: DataFrame, label: str) -> Staged:
    """Write ``df`` to a new folder and return a reader of it."""
    path = new_work_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    staged = Staged(df.sparkSession.read.schema(df.schema).parquet(path), path)
    for made in _recorders.lists:
        made.append(staged)
    return staged


def new_file_folder(spark: SparkSession, label: str) -> str:
    """A new shared folder for files that tasks write themselves."""
    path = new_work_root(spark, label)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    file_system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.mkdirs(folder)
    return str(file_system.makeQualified(folder).toString())


def open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it, usable inside tasks."""
    if folder.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    return arrow_fs.FileSystem.from_uri(folder)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The columns of ``df`` followed by those that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
