"""Queries over the download log: header drift, source availability and late downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.functions.expressions import clean_header_name, month_start, utc_date
from fuelyard.schemas import FEED_FIELDS
from fuelyard.sources.tables import feed_deliveries


def header_names(header: Column | str, sep: str | Column = ";") -> Column:
    """The cleaned names of a header line: split on ``sep``, each name with spaces turned to '_',
    then NFKD, then non-ASCII characters removed. Case is kept.

    The separator is swapped for a NUL first, so that no character that normalizes into the
    separator can split a name; the whole line is then cleaned in one call.
    """
    h = F.col(header) if isinstance(header, str) else header
    return F.split(clean_header_name(F.replace(h, F.lit(sep), F.lit("\u0000"))), "\u0000", -1)


def header_checks(names: Column) -> dict[str, Column]:
    """same_set, same_order and collision flags of a cleaned header against the feed layout."""
    upper = F.transform(names, lambda n: F.upper(n))
    expected = F.array(*[F.lit(n) for n in FEED_FIELDS])
    return {
        "same_set": F.array_sort(upper) == F.array_sort(expected),
        "same_order": upper == expected,
        "collision": (F.size(F.array_distinct(upper)) < F.size(upper)) | F.array_contains(names, ""),
    }


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads whose header differs from the expected feed layout in names or column order."""
    d = feed_deliveries(spark, tables_dir).select("delivery_id", "feed", header_names("header_line").alias("names"))
    return d.withColumns(header_checks(F.col("names")))


def download_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly download attempts and failures per feed (months in UTC)."""
    d = feed_deliveries(spark, tables_dir)
    g = d.groupBy("feed", month_start("downloaded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("http_status") != 200).alias("n_failed"),
    )
    return g.withColumn("failure_rate", F.col("n_failed") / F.col("n_attempts"))


def late_downloads(spark: SparkSession, tables_dir: str, max_lag_hours: int = 72) -> DataFrame:
    """Successful downloads that finished more than ``max_lag_hours`` after publication, and whether
    a newer publication of the same feed was downloaded before them.

    "Overtaken" compares with the earliest download time among deliveries published strictly later. The
    windows run from the newest publication backwards, so that this minimum grows row by row and is
    never computed anew: one over the downloads published on the same day, one over the days after it.
    """
    ok = feed_deliveries(spark, tables_dir).filter(F.col("http_status") == 200)
    pub = F.unix_micros("published_at")
    ok = ok.withColumn("day", utc_date("published_at"))
    later = Window.partitionBy("feed", "day").orderBy(pub.desc()).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("of_feed").orderBy(F.desc("of_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = ok.groupBy(F.col("feed").alias("of_feed"), F.col("day").alias("of_day")).agg(F.min("downloaded_at").alias("earliest"))
    days = days.withColumn("earliest", F.min("earliest").over(later_days))
    earliest = F.least(F.min("downloaded_at").over(later), "earliest")
    lag_us = F.unix_micros("downloaded_at") - pub
    with_days = ok.join(days, F.col("feed").eqNullSafe(F.col("of_feed")) & F.col("day").eqNullSafe(F.col("of_day")))
    with_next = with_days.select(
        "delivery_id", "feed", "published_at", "downloaded_at",
        (lag_us / F.lit(3_600_000_000.0)).alias("lag_hours"),
        F.coalesce(earliest < F.col("downloaded_at"), F.lit(False)).alias("overtaken"),
        lag_us.alias("_lag_us"),
    )
    return with_next.filter(F.col("_lag_us") > max_lag_hours * 3_600_000_000).drop("_lag_us")


# Reference SQL (DuckDB dialect) for the jobs above.

DOWNLOAD_FAILURES_SQL = """
SELECT feed, CAST(date_trunc('month', downloaded_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE http_status <> 200) AS BIGINT) AS n_failed,
       count(*) FILTER (WHERE http_status <> 200) / count(*) AS failure_rate
FROM feed_deliveries GROUP BY 1, 2
"""

LATE_DOWNLOADS_SQL = """
WITH ok AS (SELECT * FROM feed_deliveries WHERE http_status = 200)
SELECT a.delivery_id, a.feed, a.published_at, a.downloaded_at,
       (epoch_us(a.downloaded_at) - epoch_us(a.published_at)) / 3600000000.0 AS lag_hours,
       EXISTS (SELECT 1 FROM ok b WHERE b.feed = a.feed AND b.published_at > a.published_at
                                  AND b.downloaded_at < a.downloaded_at) AS overtaken
FROM ok a
WHERE epoch_us(a.downloaded_at) - epoch_us(a.published_at) > 72 * 3600000000
"""
