"""Tables in files: delimited staging folders, columnar layer tables, compaction and JDBC publishing.

Every path is a Hadoop URI, so the same calls work on a local disk, HDFS or an object store; the
session's configuration decides which.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelyard.operators.merge import upsert

# Formats without transactions, whose tables are replaced by moving folders.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "text")

# Tables whose present contents this process wrote.
_written_here: set[str] = set()


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ";", encoding: str = "UTF-8",
                   schema: T.StructType | None = None, infer: bool = False,
                   na_values: tuple[str, ...] = ()) -> DataFrame:
    """Reads delimited files that have a header, as a Spark table with cleaned column names.

    Values stay text unless ``infer`` or a ``schema`` is given (a declared schema is checked against
    the header, so reordered columns fail instead of being read by position). Fields equal to any of
    ``na_values`` become NULL. Header names are cleaned as ``normalize_headers`` does.
    """
    from fuelyard.operators.transforms import normalize_headers

    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", infer)
    df = reader.csv(paths)
    if na_values:
        tokens = list(na_values)
        df = df.withColumns({
            c: F.when(~F.col(c).isin(tokens), F.col(c)) for c, t in df.dtypes if t == "string"
        })
    return df if schema is not None else normalize_headers(df)


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw feed files under ``<landing_dir>/<feed>/`` as landed-file rows
    ``(file_id, feed, path, landed_at, size_bytes, content)``.

    Each file is read whole (one row per file, decoded as UTF-8); its arrival time is the file's
    modification time and its id a 64-bit hash of its path.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(landing_dir, wholetext=True)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("file_id"),
        F.element_at(F.split(path, "/"), -2).alias("feed"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def create_or_upsert(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                     by: list[str] | tuple[str, ...] = ("load_date",), fmt: str = "parquet",
                     null_safe: bool = False, check: bool = True, initial: DataFrame | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """Merges ``df`` into the table at ``path`` by ``keys`` and returns the table.

    Without a table there, one is created from ``df``, merged into ``initial`` if earlier rows are kept
    elsewhere. ``null_safe`` and ``check`` are those of ``upsert``; ``schema`` is the stored table's.
    """
    current = scan_table(spark, path, fmt, schema) if table_exists(spark, path) else initial
    if current is not None:
        df = upsert(current, df.select(*current.columns), keys, null_safe=null_safe, check=check)
    return replace_table(spark, df, path, by, fmt)


# How staging folders are written and read: only a line feed ends a line, quotes are doubled, blanks stay.
_DELIMITED = {
    "header": True, "lineSep": "\n", "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv_partitioned(df: DataFrame, path: str, by: list[str], sep: str = ",") -> None:
    """Replaces ``path`` with delimited files that have a header, partitioned by ``by``."""
    _replace(df.sparkSession, path, df.write.partitionBy(*by).options(sep=sep, **_DELIMITED).csv)


def scan_csv_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                         sep: str = ",") -> DataFrame:
    """Reads a partitioned delimited folder; partition columns come back from the folder names.

    With a schema, the header is checked against it (``enforceSchema=False``) so that a file whose
    columns were reordered fails instead of being read by position.
    """
    reader = spark.read.options(sep=sep, **_DELIMITED)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def write_table(df: DataFrame, path: str, by: list[str] | tuple[str, ...] = ("load_date",),
                fmt: str = "parquet", overwrite: str = "static") -> None:
    """Writes a columnar table partitioned by ``by``.

    ``overwrite="static"`` replaces the whole table (earlier partitions are no longer in it), even when
    ``df`` is computed from that table; ``overwrite="dynamic"`` replaces only the partitions present in
    ``df``. Table formats with transactions of their own replace the table through those.

    A task sorts its rows by partition before it writes them. The rows are dealt out by partition first, in
    portions of a bounded size, so that no task sorts more as the table grows.
    """
    if by:
        df = df.hint("rebalance", *by)
    writer = df.write.format(fmt).partitionBy(*by)
    if overwrite == "static" and fmt in FILE_FORMATS:
        _replace(df.sparkSession, path, writer.save)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", overwrite).save(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The current contents of a table by path. With a ``schema``, a table without rows can be read too.

    The folders of a table split into buckets are no column of its rows.
    """
    from fuelyard.sources.buckets import TableFolder

    reader = spark.read.format(fmt)
    rows = (reader.schema(schema) if schema is not None else reader).load(path)
    if "bucket" in rows.columns and any(n.startswith("bucket=") and "-of-" in n for n in TableFolder(spark, path).names(path)):
        return rows.drop("bucket")
    return rows


def restore_table(spark: SparkSession, path: str) -> None:
    """Finishes what a stop inside ``replace_table`` left open: if the table is gone and its earlier
    contents still stand aside, the latest of them move back, so that no row is lost."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.exists(target.getParent()):
        return
    aside = [s for s in fs.listStatus(target.getParent()) if s.getPath().getName().startswith(f"{target.getName()}.old-")]
    if aside and not fs.rename(max(aside, key=lambda s: s.getModificationTime()).getPath(), target):
        raise OSError(f"could not restore {path}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to a folder, be it without rows. A folder left with only
    ``_temporary`` by a failed write does not count; a table moved aside when a replacement was
    stopped is restored first."""
    restore_table(spark, path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return any(name == "_SUCCESS" or not name.startswith(("_", ".")) for name in names)


def _replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Puts what ``write(folder)`` writes in the place of the folder at ``path``.

    Plain files have no transactions, and overwriting a path that the same plan reads would empty it. So
    new contents are written to a sibling folder first; only once that write has succeeded do the old
    ones move aside and the new ones in. A failed write leaves the old table readable, and a stop between
    the two moves is mended by ``restore_table``. Old contents are deleted if this process wrote them;
    those of an earlier run stay beside the table as ``<name>.before-<token>`` until their owner removes
    them. One writer at a time is assumed; users who need atomic commits should pick a table format that
    has them.
    """
    restore_table(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path.rstrip("/")
    target = new_path(base)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name = fs.makeQualified(target).toString()
    if not fs.exists(target):
        write(base)
        _written_here.add(name)
        return
    token = uuid.uuid4().hex[:12]
    staged, retired = new_path(f"{base}.new-{token}"), new_path(f"{base}.old-{token}")
    write(staged.toString())
    if not fs.rename(target, retired):
        raise OSError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        fs.rename(retired, target)
        raise OSError(f"could not move the new contents into {path}")
    if name in _written_here:
        fs.delete(retired, True)
    else:
        fs.rename(retired, new_path(f"{base}.before-{token}"))
    _written_here.add(name)


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made for intermediate rows."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(spark: SparkSession, df: DataFrame, path: str, by: list[str] | tuple[str, ...] = ("load_date",),
                  fmt: str = "parquet") -> DataFrame:
    """Replaces a table with ``df``, which may be computed from that same table, and returns it."""
    write_table(df, path, by, fmt)
    return scan_table(spark, path, fmt, df.schema)


def compact_output(df: DataFrame, by: list[str], files_per_partition: int = 1) -> DataFrame:
    """Repartitions so that a write partitioned by ``by`` produces at most ``files_per_partition``
    files per partition value. Rows are unchanged.

    Unlike ``coalesce(1)``, which funnels the whole stage through one task, this shuffles by the
    partition columns, so different partition values are still written in parallel. A hash bucket
    spreads one value over several files when more are wanted.
    """
    if files_per_partition <= 1:
        return df.repartition(*by)
    bucket = F.pmod(F.hash(*df.columns), F.lit(files_per_partition))
    return df.repartition(*by, bucket)


def partition_file_counts(df: DataFrame, by: str) -> DataFrame:
    """Rows and data files per partition value of a table read from files."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("n_files"),
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None, num_partitions: int = 8,
               batch_size: int = 10_000) -> None:
    """Publishes a table to a relational database through JDBC.

    ``numPartitions`` bounds the number of concurrent connections: the frame is coalesced to that
    many tasks, each inserting in batches of ``batch_size`` rows.
    """
    props = {"batchsize": str(batch_size), "numPartitions": str(num_partitions), **(properties or {})}
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)
