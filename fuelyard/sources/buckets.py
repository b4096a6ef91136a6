"""Keyed tables split by a hash of their key, so that a change rewrites only the parts that hold a changed key.

A table is a Parquet folder with one sub-folder per bucket, whose name also tells the number of buckets
(``bucket=007-of-064``). New contents of the touched buckets are complete in a folder beside the table before
any of them moves in. A stop in between is mended by the next access, which moves the rest in, so no row is
lost. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.operators.merge import upsert
from fuelyard.sources.files import restore_table

BUCKETS = 64

# Buckets whose present contents this process wrote.
_written_here: set[str] = set()


def bucket_name(keys: list[str], buckets: int) -> Column:
    """The bucket of a row; NULL key values count like any other."""
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
    return F.concat(F.lpad(number, len(str(buckets)), "0"), F.lit(f"-of-{buckets}"))


class TableFolder:
    """The file system calls that a table needs, for paths beside and below its folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.base = path.rstrip("/")
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(self.base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, path: str) -> list[str]:
        p = self.path(path)
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p)) if self.fs.exists(p) else []

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.path(path))

    def make(self, path: str) -> None:
        self.fs.mkdirs(self.path(path))

    def move(self, source: str, target: str) -> None:
        if not self.fs.rename(self.path(source), self.path(target)):
            raise OSError(f"could not move {source} to {target}")

    def drop(self, path: str) -> None:
        self.fs.delete(self.path(path), True)

    def move_in(self, token: str) -> None:
        """Puts the finished buckets of a change in the place of the table's own, which move aside."""
        fresh, aside = f"{self.base}.new-{token}", f"{self.base}.before-{token}"
        self.make(self.base)
        for name in self.names(fresh):
            if name.startswith("bucket="):
                if self.exists(f"{self.base}/{name}"):
                    self.make(aside)
                    self.move(f"{self.base}/{name}", f"{aside}/{name}")
                self.move(f"{fresh}/{name}", f"{self.base}/{name}")
        self.move(fresh, f"{self.base}.done-{token}")

    def finish(self) -> None:
        """Moves in what a stopped change had completed."""
        parent, _, name = self.base.rpartition("/")
        for other in self.names(parent):
            if other.startswith(f"{name}.new-") and self.exists(f"{parent}/{other}/_SUCCESS"):
                self.move_in(other.removeprefix(f"{name}.new-"))

    def buckets(self) -> int | None:
        """The number of buckets of the stored table."""
        return next((int(n.rpartition("-of-")[2]) for n in self.names(self.base) if n.startswith("bucket=")), None)


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a bucketed table, or None if it was never written."""
    restore_table(spark, path)
    folder = TableFolder(spark, path)
    folder.finish()
    return spark.read.parquet(path).drop("bucket") if folder.buckets() else None


def change_buckets(spark: SparkSession, path: str, changed: DataFrame, keys: list[str], change: Callable[[DataFrame | None], DataFrame],
                   buckets: int = BUCKETS) -> list[str]:
    """Rewrites the buckets that hold a key of ``changed`` and returns their names; all other files stay.

    ``change`` gets the rows of those buckets (None for a table that does not exist yet) and returns their new
    rows. Buckets written by an earlier process are kept beside the table as ``<name>.before-<token>``.
    """
    restore_table(spark, path)
    folder = TableFolder(spark, path)
    folder.finish()
    stored = folder.buckets()
    name = bucket_name(keys, stored or buckets)
    touched = sorted(r[0] for r in changed.select(name.alias("bucket")).distinct().collect())
    if not touched:
        return []
    rows = spark.read.parquet(folder.base).where(F.col("bucket").isin(touched)).drop("bucket") if stored else None
    token = uuid.uuid4().hex[:12]
    for bucket in touched:  # a bucket that loses all its rows stays as an empty folder
        folder.make(f"{folder.base}.new-{token}/bucket={bucket}")
    fresh = change(rows).withColumn("bucket", name)
    fresh.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{folder.base}.new-{token}")
    folder.move_in(token)
    folder.drop(f"{folder.base}.done-{token}")
    for bucket in touched:
        own = f"{folder.base}/bucket={bucket}"
        if own in _written_here:
            folder.drop(f"{folder.base}.before-{token}/bucket={bucket}")
        _written_here.add(own)
    if not folder.names(f"{folder.base}.before-{token}"):
        folder.drop(f"{folder.base}.before-{token}")
    return touched


def merge_buckets(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], buckets: int = BUCKETS) -> list[str]:
    """Merges rows into a bucketed table by key: stored rows replaced, new ones added, nothing deleted.

    ``updates`` has each key once; it is read twice and must give the same rows both times.
    """

    def merged(rows: DataFrame | None) -> DataFrame:
        return updates if rows is None else upsert(rows, updates.select(*rows.columns), keys, null_safe=True, check=False)

    return change_buckets(spark, path, updates, keys, merged, buckets)
