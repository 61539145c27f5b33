"""Warehouse tables as folders of finished loads.

Every load of a table is a folder of its own, ``<root>/<table>/<number>_<mode>_<step>/<attempt>``.
Spark's ``_SUCCESS`` marker is set only after the load's checks have passed, and
readers take marked folders only.  A table is its last full load and whatever
was added after it.  Nothing is ever overwritten or deleted, so a job that
stops half-way leaves the earlier tables readable.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

FULL, MORE = "full", "more"


class Load(NamedTuple):
    """A finished load of a table."""

    number: int
    mode: str
    step: str
    path: str


class TableStore:
    """The tables under ``root``, which may be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _files(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def loads(self, table: str, number: int | None = None) -> list[Load]:
        """The finished loads of a table in order, or the one of a number; of a repeated load the last attempt."""
        found = {}
        for marker in self._files(f"{table}/{'*' if number is None else f'{number:012d}_*'}/*/_SUCCESS"):
            path = marker.rsplit("/", 1)[0]
            count, mode, step = path.split("/")[-2].split("_", 2)
            found[path.rsplit("/", 1)[0]] = Load(int(count), mode, step, path)
        return list(found.values())

    def _next_number(self, table: str) -> int:
        return 1 + max((int(f.rsplit("/", 1)[1].split("_")[0]) for f in self._files(f"{table}/*")), default=0)

    def current(self, table: str) -> list[Load]:
        """The last full load, and those added after it."""
        loads = self.loads(table)
        start = max((i for i, load in enumerate(loads) if load.mode == FULL), default=0)
        return loads[start:]

    def holds(self, table: str) -> bool:
        return bool(self._files(f"{table}/*/*/_SUCCESS"))

    def done(self, table: str, step: str) -> bool:
        """True when ``step`` has finished a load that ``table`` still consists of."""
        return any(load.step == _plain(step) for load in self.current(table))

    def read(self, table: str, without: str | None = None) -> DataFrame:
        """The table's rows, leaving out what the step ``without`` loaded."""
        loads = [load for load in self.current(table) if without is None or load.step != _plain(without)]
        if not loads:
            raise KeyError(f"table {table!r} has no finished load under {self.root}")
        return self.spark.read.parquet(*(load.path for load in loads))

    def stage(self, step: str, tables: dict[str, DataFrame], partition_by: dict[str, Sequence[str]] | None = None,
              append: Sequence[str] = (), number: int | None = None,
              options: dict[str, dict[str, str]] | None = None) -> "StagedStep":
        """Write every table of a step without marking it as finished.

        The returned :class:`StagedStep` reads the files back, so that checks run on what was
        written, and :meth:`commit` then makes the step visible.  Tables named in ``append``
        gain the rows, the others are replaced.  Loads are numbered on from the last
        one unless the caller numbers them, as a stream does by its batches.  ``options`` are passed
        to the tables' Parquet writers.
        """
        paths = {}
        for name, rows in tables.items():
            mode = MORE if name in append else FULL
            # Rows added again by the same step take the place of those that an earlier, stopped attempt added.
            same = f"{'*' if number is None else f'{number:012d}'}_{mode}_{_plain(step)}"
            tries = self._files(f"{name}/{same}/*") if mode == MORE else []
            if tries:
                folder = tries[-1].rsplit("/", 1)[0]
            else:
                place = self._next_number(name) if number is None else number
                folder = f"{self.root}/{name}/{place:012d}_{mode}_{_plain(step)}"
            paths[name] = f"{folder}/{len(tries):04d}"
            # Zstandard takes about a quarter less space than Spark's default.
            writer = (rows.write.option("compression", "zstd").options(**(options or {}).get(name, {}))
                      .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"))
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(paths[name])
        return StagedStep(self, paths)

    def commit(self, staged: "StagedStep") -> None:
        """Mark the step's loads as finished, its first table last: once that is marked, all are."""
        for path in reversed(staged.paths.values()):
            marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
            marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(marker).close()

    def write(self, step: str, tables: dict[str, DataFrame], partition_by: dict[str, Sequence[str]] | None = None,
              append: Sequence[str] = (), number: int | None = None) -> None:
        """Stage and commit in one go."""
        self.commit(self.stage(step, tables, partition_by, append, number))


class StagedStep(NamedTuple):
    """Tables written by one step that are not marked as finished yet."""

    store: TableStore
    paths: dict[str, str]

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.parquet(self.paths[table])


def _plain(step: str) -> str:
    """A step's name without characters that file systems or patterns treat specially."""
    return re.sub(r"[^A-Za-z0-9.-]+", "-", step)
