"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_records")


def feed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_deliveries")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def bronze(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    return read_table(spark, base_dir, f"bronze_{feed}")
