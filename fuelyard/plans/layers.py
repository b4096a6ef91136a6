"""The layer jobs: landed files to staging, staging to bronze, bronze to silver, silver to gold.

``Layout`` names the root folder and table format. Library functions take DataFrames and a layout;
the ``*_job(spark, tables_dir)`` functions run a job over the Parquet tables of a data folder, with
its load time fixed, writing into a fresh folder under the session's shared root.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.functions.expressions import (
    as_of_datetime,
    format_period,
    month_code,
    parse_period,
    stamp_text,
    trim_to_null,
    utc_date,
    volume_decimal_comma,
    volume_decimal_exact,
    volume_stripped,
)
from fuelyard.operators import quality
from fuelyard.operators.merge import check_keys, upsert
from fuelyard.operators.transforms import (
    add_audit_columns,
    add_constants,
    cast_columns,
    project,
    rename_columns,
    restamp,
    union_feeds,
)
from fuelyard.schemas import (
    BRONZE_SCHEMA,
    FEED_FIELDS,
    FEEDS,
    Feed,
    GOLD_SCHEMA,
    SALE_KEY,
    SILVER_NAMES,
    SILVER_SCHEMA,
    STAGED_FILES_SCHEMA,
    STAGING_SCHEMA,
    VOLUME_UNIT,
    Layout,
)
from fuelyard.session import run_folder
from fuelyard.sources.files import (
    create_or_upsert,
    drop_own_folder,
    read_landed_files,
    replace_table,
    scan_csv_partitioned,
    scan_table,
    table_exists,
    write_csv_partitioned,
    write_jdbc,
    write_table,
)
from fuelyard.sources.landed import (
    every_line,
    quarantined_lines,
    scan_delimited,
    typed_with_na_tokens,
    unusable_lines,
    usable_lines,
)
from fuelyard.sources.tables import bronze, feed_deliveries, feed_records, landed_files

log = logging.getLogger(__name__)

# Load time of the first load and of the reload used by the fixed-time jobs.
FIRST_LOAD = "2022-06-04 12:00:00"
RELOAD = "2022-06-05 12:00:00"


def stamp_values(as_of: str | datetime) -> tuple[str, object]:
    """The created_at text and load_date of a load at ``as_of`` (UTC)."""
    t = as_of_datetime(as_of)
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}", t.date()


# ---------------------------------------------------------------------------------------------
# Staging


@dataclass
class StagingResult:
    rows: DataFrame
    rejected: DataFrame
    quarantined: DataFrame


def load_staging(spark: SparkSession, files: DataFrame, layout: Layout, as_of: str | datetime) -> StagingResult:
    """Landed files to the staging layer: headers cleaned, lines split, rows stamped, written as
    delimited files with a header partitioned by feed and load day (replacing earlier content).
    Rejected files and quarantined lines are written beside the rows, with their reasons.

    The text is parsed once, into a table of this run that the three results are taken from. Rows keep the
    arrival time of their file, if the files have one, so that bronze can be rebuilt from staging alone.
    """
    path, lines_path = layout.path("staging"), run_folder(spark, "parsed-lines")
    landed_at = (F.col("landed_at") if "landed_at" in files.columns else F.lit(None)).cast("timestamp")
    every_line(files.withColumn("landed_at", landed_at), ["file_id", "feed", "landed_at"]).write.parquet(lines_path)
    lines = spark.read.parquet(lines_path)
    staged = add_audit_columns(usable_lines(lines), as_of).select(*STAGED_FILES_SCHEMA.names)
    write_csv_partitioned(staged, path, ["feed", "load_date"])
    reason = F.lit(f"header is not {', '.join(FEED_FIELDS)}").alias("reason")
    rejected = lines.filter(F.col("reason") == "header").select("file_id", "feed", "names", reason)
    result = StagingResult(
        staged_rows(spark, layout),
        write_report(rejected, layout.path("rejected_files")),
        write_report(unusable_lines(lines), layout.path("quarantined_lines")),
    )
    drop_own_folder(spark, lines_path)
    return result


def staged_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """The staging layer of a layout as last written."""
    return scan_csv_partitioned(spark, layout.path("staging"), STAGED_FILES_SCHEMA)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Writes a report of a load (replacing the one before) and returns it as written."""
    return replace_table(df.sparkSession, df, path, by=())


# ---------------------------------------------------------------------------------------------
# Bronze


@dataclass
class FeedLoad:
    """What a bronze load did to one feed."""

    feed: str
    status: str  # created, merged, failed (conflicting batch), rejected (file) or skipped (no rows)
    detail: str = ""
    table: DataFrame | None = field(default=None, repr=False)


def merge_source(rows: DataFrame) -> DataFrame:
    """The six feed fields of a batch, each identical tuple once."""
    return rows.select(*FEED_FIELDS).distinct()


def batch_profile(batch: DataFrame, keys: list[str]) -> tuple[int, bool]:
    """The number of distinct keys in a batch of distinct tuples, and whether one key carries two
    different tuples (NULL key values group together). One aggregation answers both."""
    r = batch.groupBy(*keys).count().agg(F.count(F.lit(1)).alias("keys"), F.max("count").alias("most")).first()
    return r["keys"], (r["most"] or 0) > 1


def load_bronze(spark: SparkSession, feed: str, rows: DataFrame, layout: Layout, as_of: str | datetime,
                keys: list[str] | None = None, initial: DataFrame | None = None) -> FeedLoad:
    """Merges a batch of feed rows into the feed's bronze table by sale key, NULL equal to NULL.

    Revised rows are updated, new keys inserted once, nothing is deleted; every merged row gets the
    batch's created_at and load_date. A batch that repeats a key with different values fails the
    feed and leaves its table as it was. The table is created when it does not exist yet; when the
    layout has no table but ``initial`` holds the feed's earlier bronze rows (kept elsewhere), the
    merge starts from those and writes its result into the layout.
    """
    keys = list(keys or FEEDS.get(feed, Feed(feed)).keys)
    path = layout.path("bronze", feed)
    initial = initial.select(*BRONZE_SCHEMA.names) if initial is not None else None
    target = scan_table(spark, path, layout.fmt, BRONZE_SCHEMA) if table_exists(spark, path) else initial
    check_keys(keys, rows, *([target] if target is not None else []))
    batch = merge_source(rows)
    n_keys, conflicted = batch_profile(batch, keys)
    if n_keys == 0:
        log.info("bronze %s: empty batch; table left unchanged", feed)
        return FeedLoad(feed, "skipped", "no rows for this feed", keep_bronze(spark, feed, layout, initial))
    if conflicted:
        log.warning("bronze %s: the batch repeats a key with different values; table left unchanged", feed)
        return FeedLoad(feed, "failed", "batch repeats a key with different values", keep_bronze(spark, feed, layout, initial))
    created_at, load_date = stamp_values(as_of)
    stamped = batch.withColumns({"created_at": F.lit(created_at), "load_date": F.lit(load_date)})
    table = create_or_upsert(spark, stamped, path, keys, layout.partition_by, layout.fmt, null_safe=True,
                             check=False, initial=initial, schema=BRONZE_SCHEMA)
    return FeedLoad(feed, "created" if target is None else "merged", "", table)


def keep_bronze(spark: SparkSession, feed: str, layout: Layout, initial: DataFrame | None) -> DataFrame | None:
    """The feed's bronze table as it stands, placing ``initial`` in the layout if it has none yet."""
    path = layout.path("bronze", feed)
    if table_exists(spark, path):
        return scan_table(spark, path, layout.fmt, BRONZE_SCHEMA)
    if initial is None:
        return None
    write_table(initial.select(*BRONZE_SCHEMA.names), path, layout.partition_by, layout.fmt)
    return scan_table(spark, path, layout.fmt, BRONZE_SCHEMA)


def newest_delivery_rows(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``feed`` and the six trimmed fields (empty text as NULL) of every feed's newest successful
    download by downloaded_at (tie: larger delivery_id)."""
    newest = (
        deliveries.filter(F.col("http_status") == 200)
        .groupBy("feed")
        .agg(F.max(F.struct("downloaded_at", "delivery_id")).alias("w"))
        .select("feed", "w.delivery_id")
    )
    fields = [trim_to_null(F.col(n.lower())).alias(n) for n in FEED_FIELDS]
    return records.join(newest, "delivery_id").select("feed", *fields)


def newest_batches(spark: SparkSession, tables_dir: str, layout: Layout) -> dict[str, DataFrame]:
    """The distinct rows of each feed's newest download, taken from the records in one pass and stored."""
    rows = newest_delivery_rows(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir))
    stored = write_report(rows.distinct(), layout.path("newest_downloads"))
    return {feed: stored.filter(F.col("feed") == feed).select(*FEED_FIELDS) for feed in FEEDS}


def merge_batches(spark: SparkSession, tables_dir: str, layout: Layout, batches: Mapping[str, DataFrame]) -> DataFrame:
    """The bronze tables of a data folder after merging each feed's batch at the first load time."""
    merged = []
    for feed, rows in batches.items():
        load = load_bronze(spark, feed, rows, layout, FIRST_LOAD, initial=bronze(spark, tables_dir, feed))
        merged.append(load.table.select(F.lit(feed).alias("feed"), *BRONZE_SCHEMA.names))
    return reduce(DataFrame.unionByName, merged)


def _given_bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The bronze tables of a data folder, as earlier loads left them."""
    return {feed: bronze(spark, tables_dir, feed) for feed in FEEDS}


# ---------------------------------------------------------------------------------------------
# Silver and gold


def silver_rows(bronze_tables: Mapping[str, DataFrame], as_of: str | datetime, volume: str = "decimal_comma") -> DataFrame:
    """The typed silver table: both feeds by column name, restamped, with month code, month date,
    volume (``decimal_comma`` by default, ``stripped`` for the original parser) and unit."""
    parse = {"decimal_comma": volume_decimal_comma, "stripped": volume_stripped}[volume]
    u = union_feeds(bronze_tables).select(*BRONZE_SCHEMA.names)
    u = restamp(u.drop("created_at"), as_of)
    u = u.withColumns(
        {
            "flagged_month": month_code("MES"),
            "year_month": parse_period("ANO", "MES"),
            "volume": parse("VENDAS"),
        }
    )
    u = add_constants(u, {"unit": VOLUME_UNIT})
    return rename_columns(u, SILVER_NAMES).select(*SILVER_SCHEMA.names)


def gold_rows(silver: DataFrame) -> DataFrame:
    """The seven-column serving table: one row per silver row, month as yyyy-MM text."""
    typed = cast_columns(silver, {"volume": "double", "created_at": "timestamp"})
    return project(typed, {c: c for c in GOLD_SCHEMA.names} | {"year_month": format_period("year_month")})


def load_silver(spark: SparkSession, layout: Layout, as_of: str | datetime, volume: str = "decimal_comma",
                feeds: list[str] | None = None) -> DataFrame:
    """The bronze tables of a layout to its silver table (replacing earlier content). Feeds without
    a bronze table yet are left out."""
    feeds = [f for f in (feeds or list(FEEDS)) if table_exists(spark, layout.path("bronze", f))]
    tables = {f: scan_table(spark, layout.path("bronze", f), layout.fmt, BRONZE_SCHEMA) for f in feeds}
    tables = tables or {"none": spark.createDataFrame([], BRONZE_SCHEMA)}
    return replace_table(spark, silver_rows(tables, as_of, volume), layout.path("silver"), layout.partition_by, layout.fmt)


def load_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver table of a layout to its gold table (replacing earlier content)."""
    silver = scan_table(spark, layout.path("silver"), layout.fmt, SILVER_SCHEMA)
    gold = replace_table(spark, gold_rows(silver), layout.path("gold"), layout.partition_by, layout.fmt)
    return gold.select(*GOLD_SCHEMA.names)


# ---------------------------------------------------------------------------------------------
# Whole pipeline


@dataclass
class RefreshResult:
    gold: DataFrame
    loads: dict[str, FeedLoad]


def newest_file_per_feed(files: DataFrame, rank: int = 1) -> DataFrame:
    """Each feed's ``rank``-th newest landed file by landed_at (tie: larger file_id); a feed with
    fewer files uses its oldest."""
    at = F.struct("landed_at", "file_id")
    chosen = files.groupBy("feed").agg(F.max(at).alias("chosen"))
    for _ in range(rank - 1):
        before = F.max(F.when(at < F.col("chosen"), at)).alias("before")
        older = files.join(chosen, "feed").groupBy("feed", "chosen").agg(before)
        chosen = older.select("feed", F.coalesce("before", "chosen").alias("chosen"))
    return files.join(chosen.select("chosen.file_id"), "file_id", "left_semi")


def refresh_all_layers(spark: SparkSession, files: DataFrame, layout: Layout, as_of: str | datetime,
                       feeds: list[str] | None = None, initial: Mapping[str, DataFrame] | None = None,
                       volume: str = "decimal_comma") -> RefreshResult:
    """Staging, bronze, silver and gold for every feed, from the given landed files.

    Each feed's accepted staging rows are merged into its bronze table; a feed whose file was
    rejected or whose batch conflicts keeps its bronze rows, which still reach gold. ``initial``
    gives earlier bronze rows for feeds whose table is not in the layout yet. Rerunning with the
    same files and ``as_of`` leaves every table as it was.
    """
    feeds = feeds or list(FEEDS)
    initial = initial or {}
    staged = load_staging(spark, files, layout, as_of)
    _, load_date = stamp_values(as_of)
    loads: dict[str, FeedLoad] = {}
    for feed in feeds:
        rows = staged.rows.filter((F.col("feed") == feed) & (F.col("load_date") == F.lit(load_date)))
        load = load_bronze(spark, feed, rows, layout, as_of, initial=initial.get(feed))
        if load.status == "skipped" and (why := staged.rejected.filter(F.col("feed") == feed).first()):
            load = FeedLoad(feed, "rejected", f"file {why['file_id']}: {why['reason']}", load.table)
        loads[feed] = load
    load_silver(spark, layout, as_of, volume, feeds=feeds)
    return RefreshResult(load_gold(spark, layout), loads)


def run_pipeline(spark: SparkSession, landing_dir: str, layout: Layout, as_of: str | datetime,
                 volume: str = "decimal_comma") -> RefreshResult:
    """The whole daily flow from a landing folder of raw feed files (``<landing>/<feed>/...``, as
    written by ``fetch_urls``): each feed's newest file goes through staging, bronze, silver and
    gold. Idempotent for the same files and ``as_of``."""
    files = newest_file_per_feed(read_landed_files(spark, landing_dir))
    return refresh_all_layers(spark, files, layout, as_of, volume=volume)


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def load_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file to staging rows at the first load time."""
    layout = Layout(run_folder(spark, "load-staging"))
    result = load_staging(spark, landed_files(spark, tables_dir), layout, FIRST_LOAD)
    return result.rows.select(*STAGING_SCHEMA.names)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed-file lines that staging cannot use, with the reason."""
    return quarantined_lines(landed_files(spark, tables_dir))


def load_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each feed's newest successful download into its bronze table at the first load time."""
    layout = Layout(run_folder(spark, "load-bronze"))
    return merge_batches(spark, tables_dir, layout, newest_batches(spark, tables_dir, layout))


def load_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table derived from the bronze tables of a data folder."""
    layout = Layout(run_folder(spark, "load-silver"))
    tables = {f: bronze(spark, tables_dir, f) for f in FEEDS}
    write_table(silver_rows(tables, FIRST_LOAD), layout.path("silver"), layout.partition_by, layout.fmt)
    return scan_table(spark, layout.path("silver"), schema=SILVER_SCHEMA).select(*SILVER_SCHEMA.names)


def load_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table derived from the bronze tables of a data folder."""
    layout = Layout(run_folder(spark, "load-gold"))
    tables = {f: bronze(spark, tables_dir, f) for f in FEEDS}
    write_table(gold_rows(silver_rows(tables, FIRST_LOAD)), layout.path("gold"), layout.partition_by, layout.fmt)
    return scan_table(spark, layout.path("gold"), schema=GOLD_SCHEMA).select(*GOLD_SCHEMA.names)


def silver_parity_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with the original separator-deleting volume parser, for comparison."""
    return silver_rows({f: bronze(spark, tables_dir, f) for f in FEEDS}, FIRST_LOAD, volume="stripped")


def union_feeds_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bronze tables by column name, tagged with their feed."""
    tagged = union_feeds({f: bronze(spark, tables_dir, f) for f in FEEDS}, source_col="feed")
    return tagged.select(*BRONZE_SCHEMA.names, "feed")


def annual_sales_from(gold: DataFrame) -> DataFrame:
    """Yearly totals per year, state, product and unit; products are never summed together."""
    year = F.substring("year_month", 1, 4).try_cast("int").alias("year")
    return gold.groupBy(year, "uf", "product", "unit").agg(
        F.sum(F.col("volume").try_cast("decimal(38,6)")).cast("double").alias("volume"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def annual_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly totals the gold table's name promises, from the gold rows of the bronze tables."""
    gold = gold_rows(silver_rows({f: bronze(spark, tables_dir, f) for f in FEEDS}, FIRST_LOAD))
    return annual_sales_from(gold)


def parser_difference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the separator-deleting parser departs from the decimal-comma parser, per feed."""
    u = union_feeds_tagged(spark, tables_dir)
    v = u.select("feed", volume_stripped("VENDAS").alias("s"), volume_decimal_comma("VENDAS").alias("c"))
    both = F.col("s").isNotNull() & F.col("c").isNotNull()
    return v.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("s").eqNullSafe(F.col("c"))).alias("n_equal"),
        F.count_if(F.col("s").isNotNull() & F.col("c").isNull()).alias("n_only_stripped"),
        F.count_if(F.col("s").isNull() & F.col("c").isNotNull()).alias("n_only_comma"),
        F.count_if(both & (F.col("s") != F.col("c"))).alias("n_differ"),
        F.sum(F.col("s").try_cast("decimal(38,6)")).cast("double").alias("sum_stripped"),
        F.sum(F.col("c").try_cast("decimal(38,6)")).cast("double").alias("sum_comma"),
    )


def upsert_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the newest oil download into bronze_oil with plain key equality (NULL keys never
    match). When two source rows match one target row the job fails with ``MergeConflict``."""
    target = bronze(spark, tables_dir, "oil").select(*BRONZE_SCHEMA.names)
    deliveries = feed_deliveries(spark, tables_dir).filter(F.col("feed") == "oil")
    rows = newest_delivery_rows(feed_records(spark, tables_dir), deliveries)
    created_at, load_date = stamp_values(FIRST_LOAD)
    source = merge_source(rows).withColumns({"created_at": F.lit(created_at), "load_date": F.lit(load_date)})
    return upsert(target, source, SALE_KEY, null_safe=False, check=True)


def check_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's newest download against its bronze table after the merge."""
    layout = Layout(run_folder(spark, "check-consistency"))
    batches = newest_batches(spark, tables_dir, layout)
    merged = merge_batches(spark, tables_dir, layout, batches)
    _, load_date = stamp_values(FIRST_LOAD)
    outs = []
    for feed, left in batches.items():
        right = merged.filter((F.col("feed") == feed) & (F.col("load_date") == F.lit(load_date)))
        outs.append(quality.check_consistency(left, right, SALE_KEY, volume_decimal_exact("VENDAS"), feed))
    return outs[0].unionByName(outs[1])


def refresh_all_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's newest landed file through every layer, onto the bronze tables of the folder."""
    layout = Layout(run_folder(spark, "refresh"))
    files = newest_file_per_feed(landed_files(spark, tables_dir))
    result = refresh_all_layers(spark, files, layout, FIRST_LOAD, initial=_given_bronze(spark, tables_dir))
    for load in result.loads.values():
        log.info("refresh %s: %s %s", load.feed, load.status, load.detail)
    return result.gold


def reload_revised_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads each feed's second-newest landed file, then its newest at a later load time."""
    layout = Layout(run_folder(spark, "reload"))
    files = landed_files(spark, tables_dir)
    refresh_all_layers(spark, newest_file_per_feed(files, rank=2), layout, FIRST_LOAD, initial=_given_bronze(spark, tables_dir))
    return refresh_all_layers(spark, newest_file_per_feed(files, rank=1), layout, RELOAD).gold


@dataclass
class BackfillResult:
    gold: DataFrame
    rejected: DataFrame
    skipped: DataFrame


def latest_arrival(files: DataFrame) -> datetime:
    """When the last of the landed files arrived; without files, the epoch."""
    latest_us = files.agg(F.max(F.unix_micros("landed_at"))).first()[0] or 0
    return datetime.fromtimestamp(latest_us / 1_000_000, tz=timezone.utc)


def rebuild_bronze(spark: SparkSession, staged: DataFrame, layout: Layout, feeds: list[str] | None = None) -> DataFrame:
    """Rebuilds the bronze tables from staged rows as if their files had been merged in order of arrival.

    Replaying file after file into an initially empty table leaves, for every key, the tuple of the
    last applied file that contains it. That end state is computed without one table rewrite per file:
    files whose batch repeats a key with different values are skipped whole, and per feed and key the
    tuple of the latest file by (landed_at, file_id) wins, stamped with that file's landed_at. Returns the
    skipped files with the reason.
    """
    values = F.struct(*[n for n in FEED_FIELDS if n not in SALE_KEY])
    keys_path = run_folder(spark, "file-keys")
    per_file = staged.groupBy("feed", "landed_at", "file_id", *SALE_KEY).agg(F.min(values).alias("low"), F.max(values).alias("high"))
    per_file.write.partitionBy("feed").parquet(keys_path)
    tuples = spark.read.schema(per_file.schema).parquet(keys_path)
    conflicting = tuples.filter(~F.col("low").eqNullSafe(F.col("high"))).select("file_id").distinct()
    skipped = write_report(
        conflicting.withColumn("reason", F.lit("batch repeats a key with different values")), layout.path("skipped_files")
    )
    applied = tuples.join(skipped.select("file_id"), "file_id", "left_anti")
    final = applied.groupBy("feed", *SALE_KEY).agg(F.max(F.struct("landed_at", "file_id", "high")).alias("w")).select(
        "feed", *[F.col(n) if n in SALE_KEY else F.col(f"w.high.{n}").alias(n) for n in FEED_FIELDS],
        stamp_text(F.col("w.landed_at")).alias("created_at"),
        utc_date(F.col("w.landed_at")).alias("load_date"),
    )
    for feed in feeds or list(FEEDS):
        write_table(final.filter(F.col("feed") == feed).drop("feed"), layout.path("bronze", feed),
                    layout.partition_by, layout.fmt)
    drop_own_folder(spark, keys_path)
    return skipped


def backfill(spark: SparkSession, files: DataFrame, layout: Layout, feeds: list[str] | None = None) -> BackfillResult:
    """Rebuilds every layer from nothing by replaying landed files in arrival order.

    Each stage reads what the one before it wrote: staging the files, bronze the staged rows, silver the
    bronze tables, gold the silver table.
    """
    arrived = latest_arrival(files)
    staged = load_staging(spark, files, layout, arrived)
    skipped = rebuild_bronze(spark, staged.rows, layout, feeds)
    load_silver(spark, layout, arrived, feeds=feeds)
    return BackfillResult(load_gold(spark, layout), staged.rejected, skipped)


def backfill_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold rebuilt from every landed file, each under its own load time."""
    layout = Layout(run_folder(spark, "backfill"))
    return backfill(spark, landed_files(spark, tables_dir), layout).gold


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites only the latest load day of bronze_oil (VENDAS set to NULL), leaving the other load
    days in place; static overwrite remains the default of ``write_table``."""
    path = f"{run_folder(spark, 'dynamic-overwrite')}/bronze_oil"
    source = bronze(spark, tables_dir, "oil").select(*BRONZE_SCHEMA.names)
    write_table(source, path)
    latest = source.agg(F.max("load_date")).first()[0]
    batch = source.filter(F.col("load_date") == F.lit(latest)).withColumn("VENDAS", F.lit(None).cast("string"))
    write_table(batch.select(*BRONZE_SCHEMA.names), path, overwrite="dynamic")
    return scan_table(spark, path).select(*BRONZE_SCHEMA.names)


def publish_gold_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                      table: str = "FUEL_SALES_GOLD") -> DataFrame:
    """Publishes the gold table to a relational database and returns what the database holds.

    Without ``url``, an in-memory embedded Derby database (shipped with Spark, private to this JVM)
    stands in for the serving database.
    """
    url = url or f"jdbc:derby:memory:fuelyard_{uuid.uuid4().hex[:8]};create=true"
    gold = gold_rows(silver_rows({f: bronze(spark, tables_dir, f) for f in FEEDS}, FIRST_LOAD))
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if url.startswith("jdbc:derby:") else {}
    write_jdbc(gold, url, table, "overwrite", props)
    return spark.read.jdbc(url, table, properties=props).toDF(*GOLD_SCHEMA.names)


def scan_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file split into a header and one field list per non-blank data line."""
    return scan_delimited(landed_files(spark, tables_dir))


def scan_typed_with_na_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files read with 'NA', 'N/D' and '-' as NULL and the year typed as a number."""
    return typed_with_na_tokens(landed_files(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

_MONTHS = "['JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ']"
_DEC = r"'[+-]?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?'"
_COMMA_VOLUME = (
    f"CASE WHEN regexp_full_match(trim(VENDAS), {_DEC}) "
    "THEN CAST(replace(replace(trim(VENDAS), '.', ''), ',', '.') AS DOUBLE) END"
)
_COMMA_DECIMAL = (
    f"CASE WHEN regexp_full_match(trim(VENDAS), {_DEC}) "
    "THEN CAST(replace(replace(trim(VENDAS), '.', ''), ',', '.') AS DECIMAL(38,6)) END"
)
_STRIPPED_VOLUME = "TRY_CAST(regexp_replace(VENDAS, '[^A-Z0-9_]', '', 'g') AS DOUBLE)"
_FIELDS = "ANO, MES, GRANDE_REGIAO, UNIDADE_DA_FEDERACAO, PRODUTO, VENDAS"
_KEY_MATCH = " AND ".join(f"{{a}}.{k} IS NOT DISTINCT FROM {{b}}.{k}" for k in SALE_KEY)


def _silver_sql(volume: str) -> str:
    return f"""
WITH u AS (
  SELECT {_FIELDS}, load_date FROM bronze_oil
  UNION ALL
  SELECT {_FIELDS}, load_date FROM bronze_diesel
)
SELECT ANO AS year, MES AS month_br_pattern, GRANDE_REGIAO AS grande_regiao, UNIDADE_DA_FEDERACAO AS uf,
       PRODUTO AS product, VENDAS AS vendas, TIMESTAMPTZ '2022-06-04 12:00:00+00' AS created_at, load_date,
       coalesce(lpad(CAST(list_position({_MONTHS}, MES) AS VARCHAR), 2, '0'), 'MONTH-NOT-RECOGNIZED') AS flagged_month,
       CASE WHEN regexp_full_match(ANO, '[0-9]{{4}}') AND coalesce(list_position({_MONTHS}, MES), 0) > 0
            THEN make_date(CAST(ANO AS INTEGER), list_position({_MONTHS}, MES), 1) END AS year_month,
       {volume} AS volume, 'm3' AS unit
FROM u
"""


LOAD_SILVER_SQL = _silver_sql(_COMMA_VOLUME)

SILVER_PARITY_VOLUMES_SQL = _silver_sql(_STRIPPED_VOLUME)

LOAD_GOLD_SQL = f"""
WITH s AS ({LOAD_SILVER_SQL})
SELECT strftime(year_month, '%Y-%m') AS year_month, uf, product, unit, volume, created_at, load_date FROM s
"""

ANNUAL_SALES_SQL = f"""
WITH g AS ({LOAD_GOLD_SQL})
SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, uf, product, unit,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume, CAST(count(*) AS BIGINT) AS n_rows
FROM g GROUP BY 1, 2, 3, 4
"""

UNION_FEEDS_TAGGED_SQL = f"""
SELECT {_FIELDS}, created_at, load_date, 'oil' AS feed FROM bronze_oil
UNION ALL
SELECT {_FIELDS}, created_at, load_date, 'diesel' AS feed FROM bronze_diesel
"""

PARSER_DIFFERENCE_SUMMARY_SQL = f"""
WITH v AS (
  SELECT feed, {_STRIPPED_VOLUME} AS s, {_COMMA_VOLUME} AS c FROM ({UNION_FEEDS_TAGGED_SQL})
)
SELECT feed, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE s IS NOT DISTINCT FROM c) AS BIGINT) AS n_equal,
       CAST(count(*) FILTER (WHERE s IS NOT NULL AND c IS NULL) AS BIGINT) AS n_only_stripped,
       CAST(count(*) FILTER (WHERE s IS NULL AND c IS NOT NULL) AS BIGINT) AS n_only_comma,
       CAST(count(*) FILTER (WHERE s IS NOT NULL AND c IS NOT NULL AND s <> c) AS BIGINT) AS n_differ,
       CAST(sum(CAST(s AS DECIMAL(38,6))) AS DOUBLE) AS sum_stripped,
       CAST(sum(CAST(c AS DECIMAL(38,6))) AS DOUBLE) AS sum_comma
FROM v GROUP BY feed
"""

_SOURCE_CTE = f"""
newest AS (
  SELECT feed, arg_max(delivery_id, (downloaded_at, delivery_id)) AS did
  FROM feed_deliveries WHERE http_status = 200 GROUP BY feed
),
src AS (
  SELECT DISTINCT n.feed,
         nullif(trim(r.ano), '') AS ANO, nullif(trim(r.mes), '') AS MES,
         nullif(trim(r.grande_regiao), '') AS GRANDE_REGIAO,
         nullif(trim(r.unidade_da_federacao), '') AS UNIDADE_DA_FEDERACAO,
         nullif(trim(r.produto), '') AS PRODUTO, nullif(trim(r.vendas), '') AS VENDAS
  FROM feed_records r JOIN newest n ON r.delivery_id = n.did
),
conflicted AS (
  SELECT DISTINCT feed FROM (SELECT feed FROM src GROUP BY feed, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO HAVING count(*) > 1)
),
ok_src AS (SELECT * FROM src WHERE feed NOT IN (SELECT feed FROM conflicted)),
tgt AS (
  SELECT 'oil' AS feed, {_FIELDS}, created_at, load_date FROM bronze_oil
  UNION ALL
  SELECT 'diesel' AS feed, {_FIELDS}, created_at, load_date FROM bronze_diesel
)"""

LOAD_BRONZE_SQL = f"""
WITH {_SOURCE_CTE},
upd AS (
  SELECT t.feed,
         {", ".join(f"CASE WHEN s.feed IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in FEED_FIELDS)},
         CASE WHEN s.feed IS NOT NULL THEN '2022-06-04 12:00:00.000' ELSE t.created_at END AS created_at,
         CASE WHEN s.feed IS NOT NULL THEN DATE '2022-06-04' ELSE t.load_date END AS load_date
  FROM tgt t LEFT JOIN ok_src s ON s.feed = t.feed AND {_KEY_MATCH.format(a="s", b="t")}
),
ins AS (
  SELECT s.feed, {", ".join(f"s.{c}" for c in FEED_FIELDS)}, '2022-06-04 12:00:00.000' AS created_at,
         DATE '2022-06-04' AS load_date
  FROM ok_src s
  WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.feed = s.feed AND {_KEY_MATCH.format(a="t", b="s")})
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

UPSERT_PLAIN_SQL = f"""
WITH {_SOURCE_CTE},
o AS (SELECT * FROM src WHERE feed = 'oil'),
t AS (SELECT {_FIELDS}, created_at, load_date FROM bronze_oil),
upd AS (
  SELECT {", ".join(f"CASE WHEN o.feed IS NOT NULL THEN o.{c} ELSE t.{c} END AS {c}" for c in FEED_FIELDS)},
         CASE WHEN o.feed IS NOT NULL THEN '2022-06-04 12:00:00.000' ELSE t.created_at END AS created_at,
         CASE WHEN o.feed IS NOT NULL THEN DATE '2022-06-04' ELSE t.load_date END AS load_date
  FROM t LEFT JOIN o ON {" AND ".join(f"o.{k} = t.{k}" for k in SALE_KEY)}
),
ins AS (
  SELECT {", ".join(f"o.{c}" for c in FEED_FIELDS)}, '2022-06-04 12:00:00.000' AS created_at, DATE '2022-06-04' AS load_date
  FROM o WHERE NOT EXISTS (SELECT 1 FROM t WHERE {" AND ".join(f"o.{k} = t.{k}" for k in SALE_KEY)})
),
refused AS (
  SELECT 1 FROM (SELECT ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO FROM o GROUP BY ALL HAVING count(*) > 1) d
  JOIN t ON {" AND ".join(f"d.{k} = t.{k}" for k in SALE_KEY)}
)
SELECT * FROM (SELECT * FROM upd UNION ALL SELECT * FROM ins) WHERE NOT EXISTS (SELECT 1 FROM refused)
"""

CHECK_CONSISTENCY_SQL = f"""
WITH merged AS ({LOAD_BRONZE_SQL}),
{_SOURCE_CTE.replace("newest AS", "newest2 AS").replace("JOIN newest n", "JOIN newest2 n").replace("src AS", "src2 AS").replace("FROM src ", "FROM src2 ").replace("FROM src)", "FROM src2)").replace("conflicted AS", "conflicted2 AS").replace("SELECT feed FROM conflicted)", "SELECT feed FROM conflicted2)").replace("ok_src AS", "ok_src2 AS").replace("tgt AS", "tgt2 AS")},
l AS (
  SELECT feed, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO, count(*) AS n, sum({_COMMA_DECIMAL}) AS v
  FROM src2 GROUP BY ALL
),
r AS (
  SELECT feed, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO, count(*) AS n, sum({_COMMA_DECIMAL}) AS v
  FROM merged WHERE load_date = DATE '2022-06-04' GROUP BY ALL
),
j AS (
  SELECT coalesce(l.feed, r.feed) AS feed,
         l.n IS NULL OR r.n IS NULL OR l.n <> r.n OR l.v IS DISTINCT FROM r.v AS bad
  FROM l FULL OUTER JOIN r ON l.feed = r.feed AND {_KEY_MATCH.format(a="l", b="r")}
)
SELECT 'consistency' AS check_name, f.feed AS subject,
       CAST(count(j.feed) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE j.bad) AS BIGINT) AS failed,
       count(*) FILTER (WHERE j.bad) = 0 AS passed
FROM (VALUES ('oil'), ('diesel')) f(feed) LEFT JOIN j ON j.feed = f.feed
GROUP BY f.feed
"""


# Landed files. DuckDB has no NFKD; for header names made of Latin letters, removing accents and
# then every non-ASCII character reaches the same accept or reject decision.
_BOMLESS = "CASE WHEN starts_with(content, chr(65279)) THEN content[2:] ELSE content END"
_LANDED_LINES_CTE = f"""
f AS (
  SELECT file_id, string_split({_BOMLESS}, chr(10)) AS lines FROM landed_files
),
h AS (
  SELECT file_id, lines, regexp_replace(lines[1], '\\r$', '') AS header_line,
         list_transform(string_split(regexp_replace(lines[1], '\\r$', ''), ';'),
                        lambda x: regexp_replace(strip_accents(replace(x, ' ', '_')), '[^\\x00-\\x7F]', '', 'g')) AS names
  FROM f
),
ha AS (
  SELECT *, list_transform(names, lambda x: upper(x)) AS up,
         list_sort(list_transform(names, lambda x: upper(x)))
           = ['ANO', 'GRANDE_REGIAO', 'MES', 'PRODUTO', 'UNIDADE_DA_FEDERACAO', 'VENDAS'] AS accepted
  FROM h
),
l AS (
  SELECT file_id, header_line, up, accepted, i AS line_no, regexp_replace(lines[i + 1], '\\r$', '') AS line
  FROM (SELECT *, unnest(range(1, len(lines))) AS i FROM ha)
),
nb AS (
  SELECT *, list_transform(string_split(line, ';'),
              lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN x[2:-2] ELSE x END) AS fields
  FROM l WHERE trim(line) <> ''
)"""

SCAN_DELIMITED_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, string_split(header_line, ';') AS header, fields FROM nb
"""

_STAGED_FIELDS = ", ".join(
    f"nullif(trim(fields[list_position(up, '{n}')]), '') AS {n}" for n in FEED_FIELDS
)

_STAGED_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, {_STAGED_FIELDS}
FROM nb WHERE accepted AND len(fields) = 6
"""

LOAD_STAGING_SQL = f"""
SELECT *, TIMESTAMPTZ '2022-06-04 12:00:00+00' AS created_at, DATE '2022-06-04' AS load_date FROM ({_STAGED_SQL})
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {_LANDED_LINES_CTE}
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, line, CAST(len(fields) AS INTEGER) AS n_fields,
       'field_count' AS reason
FROM nb WHERE accepted AND len(fields) <> 6
UNION ALL
SELECT file_id, 0 AS line_no, header_line AS line, CAST(len(names) AS INTEGER) AS n_fields, 'header' AS reason
FROM ha WHERE NOT accepted
"""

_NA = "('NA', 'N/D', '-')"
SCAN_TYPED_WITH_NA_TOKENS_SQL = f"""
WITH s AS ({_STAGED_SQL}),
t AS (
  SELECT file_id, line_no, {", ".join(f"CASE WHEN {n} IN {_NA} THEN NULL ELSE {n} END AS {n}" for n in FEED_FIELDS)}
  FROM s
)
SELECT file_id, line_no,
       CASE WHEN regexp_full_match(ANO, '[+-]?[0-9]+') THEN TRY_CAST(ANO AS INTEGER) END AS ANO,
       MES, GRANDE_REGIAO, UNIDADE_DA_FEDERACAO, PRODUTO, VENDAS
FROM t
"""

DYNAMIC_PARTITION_OVERWRITE_SQL = f"""
SELECT ANO, MES, GRANDE_REGIAO, UNIDADE_DA_FEDERACAO, PRODUTO,
       CASE WHEN load_date = (SELECT max(load_date) FROM bronze_oil) THEN NULL ELSE VENDAS END AS VENDAS,
       created_at, load_date
FROM bronze_oil
"""

PUBLISH_GOLD_JDBC_SQL = LOAD_GOLD_SQL


def _landed_ctes(p: str, files: str) -> str:
    """CTEs ``{p}ha`` (one row per file: cleaned upper-case names, acceptance) and ``{p}staged``
    (accepted six-field lines placed by name, trimmed, empty as NULL) over the landed-file rows of
    the relation ``files``."""
    placed = ", ".join(f"nullif(trim(fields[list_position(up, '{n}')]), '') AS {n}" for n in FEED_FIELDS)
    return f"""
{p}f AS (SELECT file_id, feed, landed_at, string_split({_BOMLESS}, chr(10)) AS lines FROM {files}),
{p}ha AS (
  SELECT *, list_transform(names, lambda x: upper(x)) AS up,
         list_sort(list_transform(names, lambda x: upper(x)))
           = ['ANO', 'GRANDE_REGIAO', 'MES', 'PRODUTO', 'UNIDADE_DA_FEDERACAO', 'VENDAS'] AS accepted
  FROM (
    SELECT *, list_transform(string_split(regexp_replace(lines[1], '\\r$', ''), ';'),
                lambda x: regexp_replace(strip_accents(replace(x, ' ', '_')), '[^\\x00-\\x7F]', '', 'g')) AS names
    FROM {p}f)
),
{p}nb AS (
  SELECT file_id, feed, landed_at, up, accepted, i AS line_no,
         list_transform(string_split(regexp_replace(lines[i + 1], '\\r$', ''), ';'),
           lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN x[2:-2] ELSE x END) AS fields,
         regexp_replace(lines[i + 1], '\\r$', '') AS line
  FROM (SELECT *, unnest(range(1, len(lines))) AS i FROM {p}ha)
),
{p}staged AS (
  SELECT file_id, feed, landed_at, line_no, {placed}
  FROM {p}nb WHERE accepted AND trim(line) <> '' AND len(fields) = 6
)"""


def _merge_ctes(p: str, target: str, rows: str, created_at: str, load_date: str) -> str:
    """CTE ``{p}merged``: the bronze rows of ``target`` (feed, fields, created_at, load_date) after
    merging each feed's distinct tuples from ``rows`` by NULL-safe sale key, unless that feed's
    batch repeats a key with different values."""
    fields = ", ".join(FEED_FIELDS)
    return f"""
{p}src AS (SELECT DISTINCT feed, {fields} FROM {rows}),
{p}bad AS (
  SELECT DISTINCT feed FROM (SELECT feed FROM {p}src GROUP BY feed, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO HAVING count(*) > 1)
),
{p}ok AS (SELECT * FROM {p}src WHERE feed NOT IN (SELECT feed FROM {p}bad)),
{p}merged AS (
  SELECT t.feed, {", ".join(f"CASE WHEN s.feed IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in FEED_FIELDS)},
         CASE WHEN s.feed IS NOT NULL THEN '{created_at}' ELSE t.created_at END AS created_at,
         CASE WHEN s.feed IS NOT NULL THEN DATE '{load_date}' ELSE t.load_date END AS load_date
  FROM {target} t LEFT JOIN {p}ok s ON s.feed = t.feed AND {_KEY_MATCH.format(a="s", b="t")}
  UNION ALL
  SELECT s.feed, {", ".join(f"s.{c}" for c in FEED_FIELDS)}, '{created_at}', DATE '{load_date}'
  FROM {p}ok s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.feed = s.feed AND {_KEY_MATCH.format(a="t", b="s")})
)"""


def _gold_of(bronze_rel: str, created_at: str) -> str:
    return f"""
SELECT CASE WHEN regexp_full_match(ANO, '[0-9]{{4}}') AND coalesce(list_position({_MONTHS}, MES), 0) > 0
            THEN strftime(make_date(CAST(ANO AS INTEGER), list_position({_MONTHS}, MES), 1), '%Y-%m') END AS year_month,
       UNIDADE_DA_FEDERACAO AS uf, PRODUTO AS product, 'm3' AS unit, {_COMMA_VOLUME} AS volume,
       {created_at} AS created_at, load_date
FROM {bronze_rel}
"""


_GIVEN_BRONZE = f"""given AS (
  SELECT 'oil' AS feed, {_FIELDS}, created_at, load_date FROM bronze_oil
  UNION ALL
  SELECT 'diesel' AS feed, {_FIELDS}, created_at, load_date FROM bronze_diesel
)"""

_RANKED_FILES = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY landed_at DESC, file_id DESC) AS r,
         count(*) OVER (PARTITION BY feed) AS n
  FROM landed_files
)"""

REFRESH_ALL_LAYERS_SQL = f"""
WITH {_GIVEN_BRONZE}, {_RANKED_FILES},
newest AS (SELECT * EXCLUDE (r, n) FROM ranked WHERE r = 1),
{_landed_ctes("a_", "newest")},
{_merge_ctes("m1_", "given", "a_staged", "2022-06-04 12:00:00.000", "2022-06-04")}
{_gold_of("m1_merged", "TIMESTAMPTZ '2022-06-04 12:00:00+00'")}
"""

RELOAD_REVISED_FEED_SQL = f"""
WITH {_GIVEN_BRONZE}, {_RANKED_FILES},
second AS (SELECT * EXCLUDE (r, n) FROM ranked WHERE r = least(2, n)),
newest AS (SELECT * EXCLUDE (r, n) FROM ranked WHERE r = 1),
{_landed_ctes("a_", "second")},
{_merge_ctes("m1_", "given", "a_staged", "2022-06-04 12:00:00.000", "2022-06-04")},
{_landed_ctes("b_", "newest")},
{_merge_ctes("m2_", "m1_merged", "b_staged", "2022-06-05 12:00:00.000", "2022-06-05")}
{_gold_of("m2_merged", "TIMESTAMPTZ '2022-06-05 12:00:00+00'")}
"""

BACKFILL_LANDED_FILES_SQL = f"""
WITH {_landed_ctes("a_", "landed_files")},
tuples AS (SELECT DISTINCT file_id, feed, landed_at, {_FIELDS} FROM a_staged),
skipped AS (
  SELECT DISTINCT file_id FROM (SELECT file_id FROM tuples GROUP BY file_id, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO HAVING count(*) > 1)
),
applied AS (SELECT * FROM tuples WHERE file_id NOT IN (SELECT file_id FROM skipped)),
final AS (
  SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS load_date
  FROM (SELECT *, row_number() OVER (PARTITION BY feed, ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO
                                     ORDER BY landed_at DESC, file_id DESC) AS rn FROM applied)
  WHERE rn = 1
)
{_gold_of("final", "(SELECT max(landed_at) FROM landed_files)")}
"""
