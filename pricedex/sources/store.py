"""Warehouse tables as plain Parquet folders, and commits that switch any number of tables at once.

A commit is one small file, ``<root>/_commits/<n>.json``, that names the folders of every table written so far. Readers
take the newest one. Table data is written to new folders first and the commit file last, so a job that
dies anywhere before leaves everything as it was: nothing names its folders. Folders never change once named, so a
DataFrame read before a commit stays valid after it.

A table may be stored by parts: each folder then holds the rows of some values of one column, and a change to a few of
these values replaces only their folders (:meth:`Warehouse.rewrite_parts`).

Tables that no commit names are read from the seed folder ``<seed>/<name>.parquet`` (the landed inputs).

Work folders come from ``spark.checkpoint.dir``, the shared folder the cluster names for lineage
cuts, so that every executor can read what another one wrote.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedex.sources import tables as T

_COMMIT = re.compile(r"^(\d+)\.json$")

#: Appended folders of one table beyond which an append writes them anew as a single folder.
MAX_FOLDERS = 64

#: Parts of a table stored by parts; rows without a value of the column have one more to themselves.
PARTS = 16
_PART = re.compile(r"/part=(\d+)$")


def _part_number(column: str) -> F.Column:
    value = F.col(column)
    return F.when(value.isNull(), PARTS).otherwise(F.pmod(F.xxhash64(value), F.lit(PARTS))).cast("int").alias("part")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the session must name one (``spark.checkpoint.dir``), since every executor has
    to read what another wrote. A local-mode session runs on one machine, so when it names none
    a fresh folder is made for it and registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write to")
        found = tempfile.mkdtemp(prefix="pricedex-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pricedex-{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class ConflictingCommit(RuntimeError):
    """Raised when another job committed since this one read the warehouse."""


class Warehouse:
    """The tables of one warehouse: seed tables read as landed, later states written under ``root``.

    Each :meth:`publish` and :meth:`append` commits by itself, unless it happens inside :meth:`transaction`. One job
    at a time writes to a warehouse; a second one that commits in between makes the first fail.
    """

    def __init__(self, spark: SparkSession, seed: str, root: str | None = None,
                 start_empty: frozenset[str] = frozenset()):
        self.spark = spark
        self.start_empty = start_empty
        self.seed = seed.rstrip("/")
        self.root = root.rstrip("/") if root else None
        self._open: dict[str, list[str]] | None = None  # folders as the open transaction sees them

    def _last_commit(self) -> int:
        if self.root is None:
            return 0
        fs, folder, _ = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(folder):
            return 0
        names = [_COMMIT.match(status.getPath().getName()) for status in fs.listStatus(folder)]
        return max((int(m.group(1)) for m in names if m), default=0)

    def _committed(self, n: int) -> dict[str, list[str]]:
        if not n:
            return {}
        fs, path, jvm = _fs(self.spark, f"{self.root}/_commits/{n}.json")
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, n: int, folders: dict[str, list[str]]) -> None:
        """Make ``folders`` the warehouse's state number ``n``. The rename shows the whole file or none of it."""
        fs, draft, jvm = _fs(self.spark, f"{self.root}/_commits/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(json.dumps(folders, indent=1).encode())
        finally:
            stream.close()
        final = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{n}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise ConflictingCommit(f"another job committed state {n} of {self.root}")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all tables written inside the block together at its end, or none of them if it fails.

        Reads inside the block see its own writes. A transaction inside another one is a part of it.
        """
        if self.root is None:
            raise RuntimeError("this warehouse has no root to write to")
        if self._open is not None:
            yield
            return
        n = self._last_commit()
        before = self._committed(n)
        self._open = dict(before)
        try:
            yield
            if self._open != before:
                self._commit(n + 1, self._open)
        finally:
            self._open = None

    def _state(self) -> dict[str, list[str]]:
        return self._open if self._open is not None else self._committed(self._last_commit())

    def folders(self, name: str, state: dict[str, list[str]] | None = None) -> list[str]:
        """Paths of the Parquet folders (or the seed table) that make up a table."""
        state = self._state() if state is None else state
        if name in state:
            return state[name]
        return [T.table_path(self.seed, name)] if name in T.LANDED and name not in self.start_empty else []

    def table(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def tables(self, names: list[str]) -> dict[str, DataFrame]:
        """Several tables as one and the same commit left them. Those without a declared schema are missing until they are written."""
        state = self._state()
        found = {name: self.folders(name, state) for name in names}
        return {name: self._read(name, paths) for name, paths in found.items() if paths or name in T.SCHEMAS}

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return T.empty_table(self.spark, name)
        reader = self.spark.read.schema(T.SCHEMAS[name]) if name in T.SCHEMAS else self.spark.read
        return reader.parquet(*paths)

    def _write(self, name: str, df: DataFrame, sort_within: list[str] | None, part_by: str | None = None) -> str:
        """Write rows to a new folder of the table, which nothing names yet. Tables without a declared schema, such as
        report datasets, keep the columns of ``df``. With ``part_by`` the folder has one subfolder per part."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        out = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in T.SCHEMAS[name].fields]) if name in T.SCHEMAS else df
        if part_by:
            # Rebalancing gives each part few files, and splits a part that is too large for one task.
            out = out.withColumn("part", _part_number(part_by)).hint("rebalance", F.col("part"))
            sort_within = ["part", *(sort_within or [])]
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        (writer.partitionBy("part") if part_by else writer).parquet(path)
        return path

    def append(self, name: str, rows: DataFrame, sort_within: list[str] | None = None, instead_of: str | None = None) -> str:
        """Add ``rows`` to a table and return their folder. Only they are written, so the cost does not
        grow with the table. ``instead_of`` is a folder appended earlier that the new one replaces."""
        with self.transaction():
            kept = [f for f in self.folders(name) if f != instead_of]
            loose = [f for f in kept if not _PART.search(f)]
            if len(loose) >= MAX_FOLDERS:
                merged = self._write(name, self._read(name, loose), sort_within)
                kept = [*(f for f in kept if f not in loose), merged]
            added = self._write(name, rows, sort_within)
            self._open[name] = [*kept, added]
        return added

    def publish(self, name: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Replace a table by ``df``, which may be computed from the table itself, and return a reader of it."""
        with self.transaction():
            self._open[name] = [self._write(name, df, sort_within)]
            return self.table(name)

    def rewrite_parts(self, name: str, column: str, change: Callable[[DataFrame], DataFrame], touched: DataFrame | None = None,
                      sort_within: list[str] | None = None) -> DataFrame | None:
        """Apply ``change`` to some parts of a table and leave the folders of the others in place.

        A part is rewritten if it gained rows since the table was last stored by parts of ``column``, or if ``touched`` has rows
        of it. So the first call rewrites all. ``change`` gets every row of these parts, and must neither need nor yield
        rows of other ones. Returns the rewritten rows, or None if there was no part to rewrite.
        """
        with self.transaction():
            part_of = {f: int(m.group(1)) for f in self.folders(name) if (m := _PART.search(f))}
            loose = [f for f in self.folders(name) if f not in part_of]
            asked = self._read(name, loose).select(_part_number(column))
            if touched is not None:
                asked = asked.union(touched.select(_part_number(column)))
            numbers = {r.part for r in asked.distinct().collect()}  # at most PARTS + 1
            if not numbers:
                return None
            kept = [f for f, part in part_of.items() if part not in numbers]
            old = [*loose, *(f for f in part_of if f not in kept)]
            fs, path, _ = _fs(self.spark, self._write(name, change(self._read(name, old)), sort_within, column))
            new = [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(path) if s.isDirectory()]
            self._open[name] = [*kept, *new]
            return self._read(name, new)

    @property
    def export_lines(self) -> DataFrame:
        return self.table("cpi_export_lines")

    @property
    def csv_files(self) -> DataFrame:
        return self.table("cpi_csv_files")

    @property
    def groups(self) -> DataFrame:
        return self.table("cpi_groups")

    @property
    def months(self) -> DataFrame:
        return self.table("cpi_months")

    @property
    def facts(self) -> DataFrame:
        return self.table("cpi_facts")

    @property
    def summary(self) -> DataFrame:
        return self.table("cpi_summary")

    @property
    def load_log(self) -> DataFrame:
        return self.table("cpi_load_log")
