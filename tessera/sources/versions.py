"""Parquet tables kept as a series of complete versions.

``<table>/version-<n>`` holds version n. Spark's committer adds the file
``_SUCCESS`` to a folder once all of its rows are in place, so a version
without it was stopped midway and is passed over. No version is changed or
removed; whoever owns the table may delete old ones.

A ``MergedTable`` takes rows in numbered steps, as a stream's batches bring
them, and merges its own past so that it stays small and quick to read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import file_system

PREFIX = "version-"


def numbered_folders(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """The numbers n of the folders ``<parent>/<prefix><n>``; a parent that holds only other names is refused."""
    path, files = file_system(spark, parent)
    if not files.exists(path):
        return []
    names = [f.getPath().getName() for f in files.listStatus(path)]
    found = [n for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit()]
    if names and not found:
        raise ValueError(f"{parent} holds files but no versions of a table (folders named {prefix}<n>)")
    return [int(n.removeprefix(prefix)) for n in found]


def _versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """Version numbers under the folder, and whether each is complete."""
    found = {}
    for n in numbered_folders(spark, table_dir, PREFIX):
        path, files = file_system(spark, f"{table_dir}/{PREFIX}{n}/_SUCCESS")
        found[n] = files.exists(path)
    return found


def read_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The last complete version of the table, or None before there is one."""
    complete = [n for n, done in _versions(spark, table_dir).items() if done]
    return spark.read.parquet(f"{table_dir}/{PREFIX}{max(complete)}") if complete else None


def write_version(rows: DataFrame, table_dir: str) -> DataFrame:
    """Write the rows as the table's next version and return it as stored."""
    spark = rows.sparkSession
    path = f"{table_dir}/{PREFIX}{max(_versions(spark, table_dir), default=0) + 1}"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return spark.read.parquet(path)


def _parts(step: int) -> list[int]:
    """The steps whose parts together hold steps 1 to ``step``: at most one for each binary digit."""
    found = []
    while step:
        found.append(step)
        step &= step - 1
    return found


class MergedTable:
    """A table that grows in steps 1, 2, 3, ... and is read from a few merged parts.

    The part of step n holds the last ``size`` steps, ``size`` being the largest power of two that divides n.
    So n steps lie in at most log2(n) + 1 parts, and a row is rewritten at most that often. ``merge`` reduces rows
    of several steps to what has to be kept; merging merged rows again must give the same as merging all at once.

    Each part is written in full before a later step drops those that it replaces, so a stopped step can be run
    again. Only parts written through the same object are dropped. Those of earlier runs stay, unread, for the
    table's owner to delete.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.path = path
        self.merge = merge
        self._made: set[int] = set()

    def _folder(self, step: int) -> str:
        return f"{self.path}/step-{step}"

    def last_step(self, spark: SparkSession) -> int:
        """The last step written in full, 0 before there is one."""
        steps = sorted(numbered_folders(spark, self.path, "step-"), reverse=True)
        return next((n for n in steps if read_version(spark, self._folder(n)) is not None), 0)

    def rows(self, spark: SparkSession, step: int) -> DataFrame | None:
        """The rows of all steps up to ``step``, not merged across parts; None for step 0."""
        parts = [read_version(spark, self._folder(n)) for n in _parts(step)]
        if None in parts:
            raise ValueError(f"{self.path} lacks a part of step {step}")
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The merged table after its last full step, or None before there is one."""
        rows = self.rows(spark, self.last_step(spark))
        return None if rows is None else self.merge(rows)

    def add(self, rows: DataFrame, step: int) -> None:
        """Write the rows of one step; a step that was stopped or has to be repeated is written again."""
        spark, folder = rows.sparkSession, self._folder(step)
        for n in _parts(step - 1):
            if n > step & (step - 1):
                rows = rows.unionByName(read_version(spark, self._folder(n)))
        if not numbered_folders(spark, folder, PREFIX):
            self._made.add(step)
        write_version(self.merge(rows), folder)

    def drop_replaced(self, spark: SparkSession, step: int) -> None:
        """Delete the parts made here that no step after ``step`` needs, once that step is known to be finished."""
        for n in [n for n in self._made if n < step and n not in _parts(step)]:
            path, files = file_system(spark, self._folder(n))
            files.delete(path, True)
            self._made.remove(n)
