"""Downloading feed files to shared landing storage, in parallel on the executors."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.session import run_folder
from fuelyard.sources.tables import feed_deliveries

FETCH_SCHEMA = "feed string, url string, path string, n_bytes bigint, error string"


def _download(url: str, files: fs.FileSystem, target: str, timeout: float) -> int:
    """Streams one URL to ``target`` through a temporary name, so that a retried task never leaves
    a partial file under the final name."""
    files.create_dir(os.path.dirname(target), recursive=True)
    partial = f"{target}.part-{uuid.uuid4().hex[:8]}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response, files.open_output_stream(partial, compression=None) as out:
            shutil.copyfileobj(response, out, length=1 << 20)
        files.move(partial, target)
        return files.get_file_info(target).size
    finally:
        if files.get_file_info(partial).type != fs.FileType.NotFound:
            files.delete_file(partial)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's address; an unknown scheme raises."""
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", re.sub(r"^file:/+", "file:///", uri)))


def _fetch_partition(landing_dir: str, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(landing_dir)
        for batch in batches:
            out = []
            for feed, url, name in zip(batch["feed"], batch["url"], batch["file_name"]):
                own = f"{feed}/{hashlib.sha256(url.encode()).hexdigest()[:12]}-{name}"
                try:
                    size = _download(url, files, f"{root}/{own}", timeout)
                    out.append((feed, url, f"{landing_dir}/{own}", size, None))
                except Exception as err:  # every failure is reported per file, never raised
                    out.append((feed, url, None, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(out, columns=["feed", "url", "path", "n_bytes", "error"])

    return fetch


def fetch_urls(urls: DataFrame, landing_dir: str, parallelism: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Downloads every ``(feed, url, file_name)`` row to ``landing_dir/<feed>/``.

    A file's name starts with a digest of its URL, so equal names from different hosts stay apart.
    URLs are spread over ``parallelism`` tasks (by default as many as the cluster runs at once), so
    downloads run on the executors, never on the driver. ``landing_dir`` is the absolute path or
    address (file, hdfs, s3) of a folder that every executor reaches. Returns
    one row per URL: feed, url, path, bytes written and the error text (NULL on success). The result
    is written out once by the caller; recomputing it would download again.
    """
    work = urls.select("feed", "url", "file_name").repartition(parallelism or urls.sparkSession.sparkContext.defaultParallelism, "url")
    return work.mapInPandas(_fetch_partition(landing_dir, timeout), FETCH_SCHEMA)


def fetch_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads every distinct feed file named in the download log to a landing folder under the
    shared root and returns what was fetched, read back from the written report."""
    urls = feed_deliveries(spark, tables_dir).select(
        "feed", F.col("source_url").alias("url"), "file_name"
    ).dropDuplicates(["feed", "url"])
    root = run_folder(spark, "fetch")
    landing = f"{root}/landing"
    report = f"{root}/report"
    fetch_urls(urls, landing, timeout=20.0).write.parquet(report)
    return spark.read.parquet(report)
