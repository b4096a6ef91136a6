"""Alerts for feeds that have had no successful download for much longer than usual.

Each feed remembers its first and last download. When the clock of the stream, the newest download attempt of
any feed, passes the time at which the next download was due, a timer raises the alert without waiting for
that download. Once it comes, the alert is completed with its time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from fuelyard.session import run_folder
from fuelyard.sources.buckets import merge_buckets, read_buckets
from fuelyard.sources.tables import feed_deliveries, table_path
from fuelyard.streaming.ingest import stream_path

# A download is due after this many mean intervals.
INTERVALS = 2

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT = ["delivery_id", "feed", "downloaded_at", "due_at", "next_at"]
_ALERT = "delivery_id bigint, feed string, downloaded_at bigint, due_at bigint, next_at bigint"
_SECOND = 1_000_000


class OverdueDownloads(StatefulProcessor):
    """Follows the downloads of one feed; times are microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "first_at bigint, n bigint, delivery_id bigint, at bigint, due_at bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows)
        batch = batch[batch["http_status"] == 200].sort_values(["at", "delivery_id"])
        last = self.last.get() if self.last.exists() else None
        found = []
        for delivery_id, at in zip(batch["delivery_id"].tolist(), batch["at"].tolist()):
            if last is None:
                last = (at, 1, delivery_id, at, None)
                continue
            first_at, n, last_id, last_at, due_at = last
            if due_at is not None and at > due_at:
                found.append((last_id, key[0], last_at, due_at, at))
            due = (at + INTERVALS * (at - first_at) // n) // _SECOND * _SECOND
            last = (first_at, n + 1, delivery_id, at, due)
        if len(batch):
            self.last.update(last)
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if last[4] is not None:
                self.handle.registerTimer(last[4] // 1000)
        yield pd.DataFrame(found, columns=ALERT)

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[pd.DataFrame]:
        _, _, delivery_id, at, due_at = self.last.get()
        yield pd.DataFrame([(delivery_id, key[0], at, due_at, None)], columns=ALERT)

    def close(self) -> None:
        pass


def overdue_alerts(deliveries: DataFrame) -> DataFrame:
    """Alerts of a stream of download attempts that arrive in the order of ``downloaded_at``.

    The watermark trails the newest attempt by a millisecond, so attempts at the same time all count.
    """
    attempts = deliveries.select("feed", "delivery_id", "http_status", "downloaded_at", F.unix_micros("downloaded_at").alias("at"))
    alerts = attempts.withWatermark("downloaded_at", "1 millisecond").groupBy("feed").transformWithStateInPandas(
        OverdueDownloads(), _ALERT, "update", "EventTime"
    )
    return alerts.withColumns({c: F.timestamp_micros(c) for c in ALERT[2:]})


def stream_overdue_feeds(spark: SparkSession, source: str, path: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps a table with one row per alert, until all attempts stored at ``source`` are read.

    The table is keyed by download, so an alert stands there once, also when a batch is repeated after a
    restart. State needs the RocksDB provider, which is set for this stream's own session.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    reader = own.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def keep(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.persist()
        try:
            merge_buckets(alerts.sparkSession, alerts, path, ["delivery_id"], buckets=8)
        finally:
            alerts.unpersist()

    alerts = overdue_alerts(reader.parquet(stream_path(source)))
    return alerts.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def streaming_overdue_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads after which their feed was overdue, found while the download log streams in."""
    root = run_folder(spark, "overdue-feeds")
    stream_overdue_feeds(spark, table_path(tables_dir, "feed_deliveries"), f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    found = read_buckets(spark, f"{root}/alerts")
    return found if found is not None else feed_deliveries(spark, tables_dir).limit(0).select(
        "delivery_id", "feed", "downloaded_at", F.col("downloaded_at").alias("due_at"), F.col("downloaded_at").alias("next_at")
    )


# Reference SQL (DuckDB dialect).
STREAMING_OVERDUE_FEEDS_SQL = """
WITH ok AS (
  SELECT delivery_id, feed, downloaded_at, epoch_us(downloaded_at) AS us,
         row_number() OVER w - 1 AS n, first_value(epoch_us(downloaded_at)) OVER w AS first_at, lead(downloaded_at) OVER w AS next_at
  FROM feed_deliveries WHERE http_status = 200
  WINDOW w AS (PARTITION BY feed ORDER BY downloaded_at, delivery_id)
),
due AS (SELECT *, to_timestamp((us + (2 * (us - first_at)) // n) // 1000000) AS due_at FROM ok WHERE n > 0)
SELECT delivery_id, feed, downloaded_at, due_at, next_at
FROM due WHERE coalesce(next_at, (SELECT max(downloaded_at) FROM feed_deliveries)) > due_at
"""
