"""From the addresses of published feed files to gold in one run.

A table of sources says what to fetch: ``source_id``, ``feed``, ``url``, ``separator``, ``encoding`` and
``published_at``. A new feed, or one in another format, is a new row there, not new code.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from fuelyard.plans.layers import BackfillResult, backfill, write_report
from fuelyard.schemas import Layout
from fuelyard.sources.fetch import fetch_urls


def is_encoding(name: str | None) -> bool:
    """Whether texts can be written and read in an encoding of this name."""
    try:
        "".encode(name)
    except (LookupError, TypeError, ValueError):
        return False
    return True


@F.pandas_udf(BooleanType())
def known_encoding(names: pd.Series) -> pd.Series:
    return names.map(is_encoding).astype(bool)


@F.pandas_udf(StringType())
def decoded(contents: pd.Series, encodings: pd.Series) -> pd.Series:
    return pd.Series([bytes(c).decode(e, "replace") for c, e in zip(contents, encodings)], dtype=object)


def download_sources(spark: SparkSession, sources: DataFrame, layout: Layout, timeout: float = 60.0) -> DataFrame:
    """Downloads every source to the layout's landing folder and returns the landed files.

    The ``downloads`` table reports url, path, bytes and error of each; a failed download, or a source
    whose encoding is unknown, does not stop the others. Files keep their source's id, so equal
    addresses or names stay apart, and arrive in the order of their publication. Every run lands its files in a
    folder of its own, so files of earlier runs are neither read again nor taken for new ones.
    """
    landing = f"{layout.path('landing')}/{uuid.uuid4().hex}"
    named = sources.withColumns({"file_name": F.concat(F.col("source_id").cast("string"), F.lit(".csv")), "known": known_encoding("encoding")})
    failed = named.where(~F.col("known")).select(
        "feed", "url", F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("n_bytes"),
        F.concat(F.lit("unknown encoding "), F.coalesce("encoding", F.lit("NULL"))).alias("error"),
    )
    report = write_report(fetch_urls(named.where("known"), landing, timeout=timeout).unionByName(failed), layout.path("downloads"))
    fetched = report.where("error IS NULL").select("path", F.regexp_extract("path", r"-([^-/]+)\z", 1).alias("file_name"))
    name = F.regexp_extract("path", r"-([^-/]+)\z", 1)
    if fetched.isEmpty():
        contents = spark.createDataFrame([], "file_name string, content binary, length bigint")
    else:
        raw = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
        contents = raw.select(name.alias("file_name"), "content", "length")
    files = named.where("known").join(fetched, "file_name").join(contents, "file_name").select(
        F.col("source_id").alias("file_id"), "feed", "path", F.col("published_at").alias("landed_at"),
        F.col("length").alias("size_bytes"), "separator", decoded("content", "encoding").alias("content"),
    )
    return write_report(files, layout.path("landed_files"))


def sources_to_gold(spark: SparkSession, sources: DataFrame, layout: Layout, timeout: float = 60.0) -> BackfillResult:
    """Downloads every source and carries it through staging, bronze and silver to gold.

    Each table is written in the layout, with rejected and skipped files and unusable lines beside them,
    so that any stage can run again alone on the tables of the one before it.
    """
    files = download_sources(spark, sources, layout, timeout)
    feeds = [r.feed for r in sources.select("feed").distinct().orderBy("feed").collect()]
    return backfill(spark, files, layout, feeds)
