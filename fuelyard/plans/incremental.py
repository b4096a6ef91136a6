"""The flow from files to gold, run again only where something changed.

Each stage keeps a digest of the rows it read last. A stage whose input has the same digest is skipped and its
tables stay as they are. The record of runs is a table in the layout, so it outlives restarts; a stage that
started without finishing runs again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.plans.layers import latest_arrival, load_gold, load_staging, rebuild_bronze, silver_rows, staged_rows
from fuelyard.schemas import BRONZE_SCHEMA, FEED_FIELDS, SILVER_SCHEMA, Layout
from fuelyard.session import run_folder
from fuelyard.sources.files import replace_table, scan_table, table_exists
from fuelyard.sources.tables import read_table

_RUNS = "run int, stage string, state string, input string, n_rows bigint"
STARTED, RAN, SKIPPED = "started", "ran", "skipped"


def content_digest(rows: DataFrame) -> str:
    """A digest of all rows, whatever their order; repeated rows count."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return ":".join(str(v) for v in rows.agg(F.count("*"), *sums).first())


class RunRecord:
    """The stages of one run, and what earlier runs did."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        earlier = scan_table(spark, path, schema=None) if table_exists(spark, path) else spark.createDataFrame([], _RUNS)
        self.run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
        at = F.struct("run", (F.col("state") != STARTED).alias("over"), "state", "input", "n_rows")
        self.last = {r["stage"]: r["last"] for r in earlier.groupBy("stage").agg(F.max(at).alias("last")).collect()}

    def _note(self, stage: str, state: str, digest: str, n_rows: int | None) -> None:
        self.spark.createDataFrame([(self.run, stage, state, digest, n_rows)], _RUNS).coalesce(1).write.mode("append").parquet(self.path)

    def stage(self, name: str, rows: DataFrame, work: Callable[[], DataFrame]) -> None:
        """Runs ``work``, which writes the stage's table and returns it, unless ``rows`` are those of the last time."""
        digest, last = content_digest(rows), self.last.get(name)
        if last and last["state"] != STARTED and last["input"] == digest:
            self._note(name, SKIPPED, digest, last["n_rows"])
            return
        self._note(name, STARTED, digest, None)
        self._note(name, RAN, digest, work().count())


def refresh_changed(spark: SparkSession, files: DataFrame, layout: Layout) -> DataFrame:
    """Carries landed files to gold as ``backfill`` does, skipping stages whose input did not change.

    Staging and bronze are stages of each feed, so a change in one feed leaves the others alone. Returns the
    record of all runs: run, stage, whether it ran, and the rows of its table afterwards.
    """
    record = RunRecord(spark, layout.path("runs"))
    arrived = latest_arrival(files)
    bronze = {}
    for feed in [r["feed"] for r in files.select("feed").distinct().orderBy("feed").collect()]:
        own, of_feed = Layout(layout.path("feeds", feed), layout.fmt, layout.partition_by), files.where(F.col("feed") == feed)
        record.stage(f"staging_{feed}", of_feed, lambda: load_staging(spark, of_feed, own, arrived).rows)
        staged = staged_rows(spark, own)

        def load_bronze() -> DataFrame:
            rebuild_bronze(spark, staged, own, [feed])
            return scan_table(spark, own.path("bronze", feed), layout.fmt, BRONZE_SCHEMA)

        record.stage(f"bronze_{feed}", staged.select("file_id", "landed_at", "line_no", *FEED_FIELDS), load_bronze)
        bronze[feed] = scan_table(spark, own.path("bronze", feed), layout.fmt, BRONZE_SCHEMA)
    if bronze:
        every = reduce(DataFrame.unionByName, [t.withColumn("feed", F.lit(f)) for f, t in bronze.items()])
        record.stage("silver", every, lambda: replace_table(spark, silver_rows(bronze, arrived), layout.path("silver"), layout.partition_by, layout.fmt))
        record.stage("gold", scan_table(spark, layout.path("silver"), layout.fmt, SILVER_SCHEMA), lambda: load_gold(spark, layout))
    noted = scan_table(spark, record.path) if bronze else spark.createDataFrame([], _RUNS)
    return noted.where(F.col("state") != STARTED).select("run", "stage", (F.col("state") == RAN).alias("ran"), "n_rows")


def refresh_changed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs over the published files: without the newest oil file, the same again, and with it."""
    sources = read_table(spark, tables_dir, "feed_sources").where("content IS NOT NULL")
    files = sources.select(F.col("source_id").alias("file_id"), "feed", F.col("published_at").alias("landed_at"), "separator", "content")
    newest = files.where("feed = 'oil'").agg(F.max(F.struct("landed_at", "file_id")).alias("w")).select("w.file_id")
    layout = Layout(run_folder(spark, "refresh-changed"))
    earlier = files.join(newest, "file_id", "left_anti").select(*files.columns)
    for some in (earlier, earlier, files):
        runs = refresh_changed(spark, some, layout)
    return runs
