"""Queries over the download history: current values, revisions, coverage and sales reports.

Every job takes ``(spark, tables_dir)``, reads ``feed_records`` and ``feed_deliveries`` (Parquet tables
in ``tables_dir``) and returns a lazy DataFrame. Reports are built on ``current_sales``, the value of
each sale key published last; the reference SQL (DuckDB dialect) after the jobs states each result.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.functions.expressions import (
    canonical_name,
    exact_sum,
    is_mojibake,
    repair_mojibake,
    utc_date,
)
from fuelyard.operators.sales import (
    SALE_KEY,
    clean_sale_columns,
    clean_sales,
    current_sales_from_records,
    delivery_key_values,
    download_chain,
    successful_records,
)
from fuelyard.operators.timeseries import (
    missing_months,
    month_index,
    trailing_window_sum,
    value_months_ago,
    year_to_date,
)
from fuelyard.sources.tables import feed_deliveries, feed_records
from fuelyard.operators.sketches import approx_distinct, group_quantiles
from fuelyard.session import run_folder
from fuelyard.sources.files import compact_output, partition_file_counts

# The derivatives feed's product that reports all diesel together, in NFC form.
TOTAL_DIESEL_PRODUCT = unicodedata.normalize("NFC", "ÓLEO DIESEL")

SERIES_KEY = ["feed", "uf", "product"]


def _dec(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).try_cast("decimal(38,6)")


def current_sales_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_sales_from_records(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir))


def current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every (feed, year_month, uf, product): the latest published delivery
    wins (tie: larger delivery_id), within it the largest line_no."""
    return current_sales_of(spark, tables_dir)


def annual_current_sales(cur: DataFrame) -> DataFrame:
    """Yearly exact totals of current values, keeping the decimal sum for further arithmetic."""
    return cur.groupBy("feed", F.year("year_month").alias("year"), "uf", "product").agg(
        F.sum(_dec("volume")).alias("volume_dec"),
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("volume").isNull()).alias("n_missing_volume"),
    )


def clean_annual_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly volume per feed, state and product from the current, deduplicated values."""
    a = annual_current_sales(current_sales_of(spark, tables_dir))
    return a.select(
        "feed", F.col("year").cast("int").alias("year"), "uf", "product",
        F.col("volume_dec").cast("double").alias("volume"), "n_months", "n_missing_volume",
    )


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume per macro-region and product; a NULL region is its own group."""
    cur = current_sales_of(spark, tables_dir)
    return cur.groupBy("feed", "year_month", "region", "product").agg(
        exact_sum("volume").alias("volume"), F.count_distinct("uf").alias("n_states")
    )


def national_monthly_totals_from(cur: DataFrame) -> DataFrame:
    return cur.groupBy("feed", "product", "year_month").agg(
        exact_sum("volume").alias("volume"),
        F.count("volume").alias("n_states"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def national_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly volume per feed and product, with the number of states reporting."""
    return national_monthly_totals_from(current_sales_of(spark, tables_dir))


def product_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of its feed's yearly volume in each state."""
    a = annual_current_sales(current_sales_of(spark, tables_dir))
    total = F.sum("volume_dec").over(Window.partitionBy("feed", "year", "uf"))
    return a.select(
        "feed", F.col("year").cast("int").alias("year"), "uf", "product",
        F.col("volume_dec").cast("double").alias("volume"),
        F.when(F.col("volume_dec").isNotNull() & total.isNotNull() & (total != 0),
               F.col("volume_dec").cast("double") / total.cast("double")).alias("share"),
    )


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume against the same month twelve calendar months earlier."""
    cur = current_sales_of(spark, tables_dir).withColumn("m", month_index("year_month"))
    prior = value_months_ago("volume", SERIES_KEY, "m", 12)
    out = cur.select("feed", "uf", "product", "year_month", "volume", prior.alias("prior_volume"))
    return out.withColumn(
        "growth",
        F.when(F.col("prior_volume") != 0, F.col("volume") / F.col("prior_volume") - 1),
    )


def rolling_12_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-calendar-month volume per feed, state and product."""
    cur = current_sales_of(spark, tables_dir).withColumn("m", month_index("year_month"))
    total, n = trailing_window_sum("volume", SERIES_KEY, "m", 12)
    return cur.select("feed", "uf", "product", "year_month", total.alias("volume_12m"),
                      n.cast("int").alias("n_months"))


def year_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative volume from January through each month, per feed, state and product."""
    cur = current_sales_of(spark, tables_dir)
    total, n = year_to_date("volume", SERIES_KEY, "year_month")
    return cur.select("feed", "uf", "product", "year_month", total.alias("ytd_volume"),
                      n.cast("int").alias("n_months"))


def missing_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without a current value inside each series' first-to-last reporting span."""
    return missing_months(current_sales_of(spark, tables_dir), SERIES_KEY, "year_month")


def top_states_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five states with the largest yearly volume for each feed, product and year."""
    a = annual_current_sales(current_sales_of(spark, tables_dir)).filter(F.col("volume_dec").isNotNull())
    w = Window.partitionBy("feed", "product", "year").orderBy(F.col("volume_dec").desc(), F.col("uf").asc())
    ranked = a.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5)
    return ranked.select(
        "feed", "product", F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"),
        "uf", F.col("volume_dec").cast("double").alias("volume"),
    )


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's national volume spreads over the calendar months of the whole history."""
    cur = current_sales_of(spark, tables_dir).filter(F.col("volume").isNotNull())
    m = cur.groupBy("feed", "product", F.month("year_month").alias("month")).agg(
        F.sum(_dec("volume")).alias("v"), F.count_distinct(F.year("year_month")).alias("n_years")
    )
    total = F.sum("v").over(Window.partitionBy("feed", "product"))
    return m.select(
        "feed", "product", F.col("month").cast("int").alias("month"), F.col("v").cast("double").alias("volume"),
        F.when(total != 0, F.col("v").cast("double") / total.cast("double")).alias("share"), "n_years",
    )


def diesel_double_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derivatives feed's total diesel against the sum of the diesel feed's types, per state
    and month, to show whether a sum across feeds would count diesel twice."""
    cur = current_sales_of(spark, tables_dir)
    left = cur.filter((F.col("feed") == "oil") & (F.col("product") == TOTAL_DIESEL_PRODUCT)).select(
        "uf", "year_month", F.col("volume").alias("oil_diesel")
    )
    right = cur.filter(F.col("feed") == "diesel").groupBy("uf", "year_month").agg(
        F.sum(_dec("volume")).alias("types_dec"), F.count(F.lit(1)).alias("n_types")
    )
    j = left.join(right, ["uf", "year_month"], "full_outer")
    return j.select(
        "uf", "year_month", "oil_diesel",
        F.col("types_dec").cast("double").alias("diesel_types"),
        (_dec("oil_diesel") - F.col("types_dec")).cast("double").alias("difference"),
        F.coalesce("n_types", F.lit(0)).cast("bigint").alias("n_types"),
    )


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and by how much each monthly value was revised across downloads."""
    dk = delivery_key_values(clean_sales(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir)))
    order = Window.partitionBy(*SALE_KEY).orderBy("published_at", "delivery_id")
    step = F.abs(_dec("volume") - _dec(F.lag("volume").over(order)))
    o = dk.withColumn("step", step)
    first_last = F.struct("published_at", "delivery_id", "volume")
    agg = o.groupBy(*SALE_KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("volume").alias("n_values"),
        F.min(first_last).alias("first"),
        F.max(first_last).alias("last"),
        F.max("step").alias("max_step"),
    )
    return agg.select(
        *SALE_KEY, "n_deliveries", "n_values",
        F.col("first.volume").alias("first_volume"), F.col("last.volume").alias("last_volume"),
        F.col("max_step").cast("double").alias("max_abs_revision"),
    )


def key_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A slowly changing history (type 2) of each monthly value: one row per version with the time
    span during which it was the published value."""
    dk = delivery_key_values(clean_sales(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir)))
    order = Window.partitionBy(*SALE_KEY).orderBy("published_at", "delivery_id")
    changed = ~F.lag("volume").over(order).eqNullSafe(F.col("volume")) | F.lag("delivery_id").over(order).isNull()
    flagged = dk.withColumn("starts", changed.cast("int"))
    versioned = flagged.withColumn("version", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    starts = versioned.filter(F.col("starts") == 1)
    nxt = Window.partitionBy(*SALE_KEY).orderBy("version")
    return starts.select(
        *SALE_KEY,
        F.col("version").cast("int").alias("version"),
        "volume",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(nxt).alias("valid_to"),
        F.lead("published_at").over(nxt).isNull().alias("is_current"),
        "delivery_id",
    )


def delivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each download changed against the previous successful download of its feed."""
    deliveries = feed_deliveries(spark, tables_dir)
    dk = delivery_key_values(clean_sales(feed_records(spark, tables_dir), deliveries))
    chain = download_chain(deliveries)
    # Per key, the neighbouring deliveries that contain it; comparing them with the feed's
    # neighbouring deliveries classifies every key without joining two downloads row by row.
    key_order = Window.partitionBy(*SALE_KEY).orderBy("published_at", "delivery_id")
    k = dk.select(
        "delivery_id", "volume",
        F.lag("delivery_id").over(key_order).alias("key_prev"),
        F.lag("volume").over(key_order).alias("prev_volume"),
        F.lead("delivery_id").over(key_order).alias("key_next"),
    ).join(chain.select("delivery_id", "previous_id", "next_id"), "delivery_id")
    in_both = F.col("key_prev").isNotNull() & (F.col("key_prev") == F.col("previous_id"))
    same = F.col("volume").eqNullSafe(F.col("prev_volume"))
    dropped_next = F.col("next_id").isNotNull() & ~F.col("key_next").eqNullSafe(F.col("next_id"))
    # Each keyed row counts for its own delivery (new, changed or same) and, when the key is missing
    # from the feed's next download, as dropped for that one: one aggregation over both roles.
    roles = F.array(
        F.struct(F.col("delivery_id").alias("d"), (~in_both).cast("int").alias("n_new"),
                 (in_both & ~same).cast("int").alias("n_changed"), (in_both & same).cast("int").alias("n_same"),
                 F.lit(0).alias("n_dropped")),
        F.struct(F.when(dropped_next, F.col("next_id")).alias("d"), F.lit(0).alias("n_new"),
                 F.lit(0).alias("n_changed"), F.lit(0).alias("n_same"), F.lit(1).alias("n_dropped")),
    )
    counted = (
        k.select(F.inline(roles)).filter(F.col("d").isNotNull())
        .groupBy(F.col("d").alias("delivery_id"))
        .agg(*[F.sum(c).alias(c) for c in ["n_new", "n_dropped", "n_changed", "n_same"]])
    )
    out = chain.filter(F.col("previous_id").isNotNull()).join(counted, "delivery_id", "left")
    return out.select(
        "delivery_id", "feed", "previous_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_new", "n_dropped", "n_changed", "n_same"]],
    )


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every download: rows, distinct keys, period span, states, products, unusable rows."""
    records = clean_sale_columns(
        feed_records(spark, tables_dir).select("delivery_id", "ano", "mes", "grande_regiao",
                                               "unidade_da_federacao", "produto", "vendas")
    )
    ok = F.col("year_month").isNotNull() & F.col("uf").isNotNull() & F.col("product").isNotNull()
    per_key = records.groupBy("delivery_id", "year_month", "uf", "product").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("volume").isNull()).alias("n_null")
    ).withColumn("ok", ok)
    per_delivery = per_key.groupBy("delivery_id").agg(
        F.sum("n").alias("n_rows"),
        F.count_if("ok").alias("n_keys"),
        F.min(F.when(F.col("ok"), F.col("year_month"))).alias("first_month"),
        F.max(F.when(F.col("ok"), F.col("year_month"))).alias("last_month"),
        F.count_distinct(F.when(F.col("ok"), F.col("uf"))).alias("n_states"),
        F.count_distinct(F.when(F.col("ok"), F.col("product"))).alias("n_products"),
        F.sum(F.when(~F.col("ok"), F.col("n"))).alias("n_unusable"),
        F.sum(F.when(F.col("ok"), F.col("n_null"))).alias("n_bad_volume"),
    )
    d = feed_deliveries(spark, tables_dir).select("delivery_id", "feed")
    out = d.join(per_delivery, "delivery_id", "left")
    counts = ["n_rows", "n_keys", "n_states", "n_products", "n_unusable", "n_bad_volume"]
    return out.select(
        "delivery_id", "feed",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[:2]],
        "first_month", "last_month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts[2:]],
    )


def dedupe_repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record history with rows ingested twice removed: one row per (delivery_id, line_no).

    Rows that share delivery_id and line_no are copies, so a distinct over all columns keeps exactly
    one per line and runs as a hash aggregate with map-side combining.
    """
    return feed_records(spark, tables_dir).distinct()


def unicode_canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of state and product names grouped by their canonical form."""
    r = feed_records(spark, tables_dir)
    raw = r.select(
        F.explode(F.array(
            F.struct(F.lit("state").alias("kind"), F.col("unidade_da_federacao").alias("raw")),
            F.struct(F.lit("product").alias("kind"), F.col("produto").alias("raw")),
        )).alias("v")
    ).select("v.kind", "v.raw").filter(F.col("raw").isNotNull())
    counted = raw.groupBy("kind", "raw").agg(F.count(F.lit(1)).alias("n_rows"))
    # Canonical forms are computed once per distinct spelling, after the counts are combined.
    return counted.select("kind", canonical_name("raw").alias("canonical"), "raw", "n_rows")


def state_region_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every state is reported under exactly one macro-region across all downloads."""
    r = feed_records(spark, tables_dir).filter(F.col("unidade_da_federacao").isNotNull())
    pairs = r.groupBy("unidade_da_federacao", "grande_regiao").agg(F.count(F.lit(1)).alias("n"))
    canon = pairs.select(canonical_name("unidade_da_federacao").alias("uf"), F.trim("grande_regiao").alias("region"))
    out = canon.groupBy("uf").agg(F.sort_array(F.collect_set("region")).alias("regions"))
    return out.select("uf", "regions", F.size("regions").cast("int").alias("n_regions")).withColumn(
        "consistent", F.col("n_regions") == 1
    )


def mojibake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads whose text was decoded with the wrong character set, found by state names that
    repair (ISO-8859-1 bytes re-read as UTF-8) to a different name."""
    r = feed_records(spark, tables_dir)
    per_value = r.groupBy("delivery_id", "unidade_da_federacao").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_value.withColumn("garbled", is_mojibake("unidade_da_federacao"))
    per_delivery = flagged.groupBy("delivery_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("garbled"), F.col("n")).otherwise(0)).alias("n_garbled"),
        F.min(F.when(F.col("garbled"), F.col("unidade_da_federacao"))).alias("sample"),
    ).filter(F.col("n_garbled") > 0)
    return per_delivery.select(
        "delivery_id", F.col("n_rows").cast("bigint"), F.col("n_garbled").cast("bigint"), "sample",
        repair_mojibake("sample").alias("repaired"),
    )


def compact_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the record history partitioned by download day, one file per partition, and reports
    the rows and files read back per partition."""
    deliveries = feed_deliveries(spark, tables_dir).select("delivery_id", utc_date("downloaded_at").alias("load_date"))
    rows = feed_records(spark, tables_dir).join(deliveries, "delivery_id", "left")
    path = run_folder(spark, "compact-output")
    compact_output(rows, ["load_date"]).write.partitionBy("load_date").parquet(path)
    return partition_file_counts(spark.read.parquet(path), "load_date")



MONTHS_LIST = "['JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ']"

DECIMAL_COMMA_SQL = r"'[+-]?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?'"


def _volume(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}), {DECIMAL_COMMA_SQL}) "
        f"THEN CAST(replace(replace(trim({expr}), '.', ''), ',', '.') AS DOUBLE) END"
    )


def _year_month(ano: str, mes: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({ano}, '[0-9]{{4}}') AND coalesce(list_position({MONTHS_LIST}, {mes}), 0) > 0 "
        f"THEN make_date(CAST({ano} AS INTEGER), list_position({MONTHS_LIST}, {mes}), 1) END"
    )


CLEAN_RECORDS_CTE = f"""
rec AS (
  SELECT r.delivery_id, r.line_no, d.feed, d.published_at,
         upper(trim(nfc_normalize(r.unidade_da_federacao))) AS uf,
         upper(trim(nfc_normalize(r.produto))) AS product,
         {_year_month('r.ano', 'r.mes')} AS year_month,
         {_volume('r.vendas')} AS volume,
         trim(r.grande_regiao) AS region
  FROM feed_records r JOIN feed_deliveries d USING (delivery_id)
  WHERE d.http_status = 200
),
keyed AS (
  SELECT * FROM rec WHERE year_month IS NOT NULL AND uf IS NOT NULL AND product IS NOT NULL
),
cur AS (
  SELECT feed, year_month, uf, product, region, volume, delivery_id, published_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, year_month, uf, product
                                 ORDER BY published_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM keyed)
  WHERE rn = 1
),
dk AS (
  SELECT delivery_id, published_at, feed, year_month, uf, product, volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, feed, year_month, uf, product
                                 ORDER BY line_no DESC) AS rn
    FROM keyed)
  WHERE rn = 1
)
"""

CURRENT_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT feed, year_month, uf, product, region, volume, delivery_id, published_at FROM cur
"""

CLEAN_ANNUAL_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT feed, CAST(year(year_month) AS INTEGER) AS year, uf, product,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume,
       CAST(count(*) AS BIGINT) AS n_months,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS n_missing_volume
FROM cur GROUP BY 1, 2, 3, 4
"""

MONTHLY_SALES_BY_REGION_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT feed, year_month, region, product,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume,
       CAST(count(DISTINCT uf) AS BIGINT) AS n_states
FROM cur GROUP BY 1, 2, 3, 4
"""

NATIONAL_MONTHLY_TOTALS_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT feed, product, year_month,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume,
       CAST(count(volume) AS BIGINT) AS n_states,
       CAST(count(*) AS BIGINT) AS n_rows
FROM cur GROUP BY 1, 2, 3
"""

PRODUCT_SHARE_BY_STATE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
annual AS (
  SELECT feed, CAST(year(year_month) AS INTEGER) AS year, uf, product,
         sum(CAST(volume AS DECIMAL(38,6))) AS v
  FROM cur GROUP BY 1, 2, 3, 4
)
SELECT feed, year, uf, product, CAST(v AS DOUBLE) AS volume,
       CASE WHEN v IS NULL OR sum(v) OVER w IS NULL OR sum(v) OVER w = 0 THEN NULL
            ELSE CAST(v AS DOUBLE) / CAST(sum(v) OVER w AS DOUBLE) END AS share
FROM annual
WINDOW w AS (PARTITION BY feed, year, uf)
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT c.feed, c.uf, c.product, c.year_month, c.volume, p.volume AS prior_volume,
       CASE WHEN c.volume IS NULL OR p.volume IS NULL OR p.volume = 0 THEN NULL
            ELSE c.volume / p.volume - 1 END AS growth
FROM cur c LEFT JOIN cur p
  ON p.feed = c.feed AND p.uf = c.uf AND p.product = c.product
 AND p.year_month = CAST(c.year_month - INTERVAL 12 MONTH AS DATE)
"""

ROLLING_12_MONTH_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT c.feed, c.uf, c.product, c.year_month,
       CAST(sum(CAST(p.volume AS DECIMAL(38,6))) AS DOUBLE) AS volume_12m,
       CAST(count(p.volume) AS INTEGER) AS n_months
FROM cur c JOIN cur p
  ON p.feed = c.feed AND p.uf = c.uf AND p.product = c.product
 AND p.year_month BETWEEN CAST(c.year_month - INTERVAL 11 MONTH AS DATE) AND c.year_month
GROUP BY 1, 2, 3, 4
"""

YEAR_TO_DATE_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE}
SELECT c.feed, c.uf, c.product, c.year_month,
       CAST(sum(CAST(p.volume AS DECIMAL(38,6))) AS DOUBLE) AS ytd_volume,
       CAST(count(*) AS INTEGER) AS n_months
FROM cur c JOIN cur p
  ON p.feed = c.feed AND p.uf = c.uf AND p.product = c.product
 AND year(p.year_month) = year(c.year_month) AND p.year_month <= c.year_month
GROUP BY 1, 2, 3, 4
"""

MISSING_PERIODS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
span AS (
  SELECT feed, uf, product, min(year_month) AS lo, max(year_month) AS hi FROM cur GROUP BY 1, 2, 3
),
months AS (
  SELECT feed, uf, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM span
)
SELECT m.feed, m.uf, m.product, m.year_month
FROM months m ANTI JOIN cur c
  ON c.feed = m.feed AND c.uf = m.uf AND c.product = m.product AND c.year_month = m.year_month
"""

TOP_STATES_BY_PRODUCT_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
annual AS (
  SELECT feed, CAST(year(year_month) AS INTEGER) AS year, uf, product,
         CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume
  FROM cur GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT feed, product, year, uf, volume,
         row_number() OVER (PARTITION BY feed, product, year ORDER BY volume DESC, encode(uf)) AS rank
  FROM annual WHERE volume IS NOT NULL
)
SELECT feed, product, year, CAST(rank AS INTEGER) AS rank, uf, volume FROM ranked WHERE rank <= 5
"""

SEASONAL_PROFILE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
m AS (
  SELECT feed, product, CAST(month(year_month) AS INTEGER) AS month,
         sum(CAST(volume AS DECIMAL(38,6))) AS v, CAST(count(DISTINCT year(year_month)) AS BIGINT) AS n_years
  FROM cur WHERE volume IS NOT NULL GROUP BY 1, 2, 3
)
SELECT feed, product, month, CAST(v AS DOUBLE) AS volume,
       CASE WHEN sum(v) OVER (PARTITION BY feed, product) = 0 THEN NULL
            ELSE CAST(v AS DOUBLE) / CAST(sum(v) OVER (PARTITION BY feed, product) AS DOUBLE) END AS share,
       n_years
FROM m
"""

DIESEL_DOUBLE_COUNT_CHECK_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
l AS (SELECT uf, year_month, volume FROM cur WHERE feed = 'oil' AND product = 'ÓLEO DIESEL'),
r AS (
  SELECT uf, year_month, sum(CAST(volume AS DECIMAL(38,6))) AS v, CAST(count(*) AS BIGINT) AS n_types
  FROM cur WHERE feed = 'diesel' GROUP BY 1, 2
)
SELECT coalesce(l.uf, r.uf) AS uf, coalesce(l.year_month, r.year_month) AS year_month,
       l.volume AS oil_diesel, CAST(r.v AS DOUBLE) AS diesel_types,
       CAST(CAST(l.volume AS DECIMAL(38,6)) - r.v AS DOUBLE) AS difference,
       coalesce(r.n_types, 0) AS n_types
FROM l FULL OUTER JOIN r ON l.uf = r.uf AND l.year_month = r.year_month
"""

REVISION_HISTORY_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
o AS (
  SELECT *, lag(volume) OVER (PARTITION BY feed, year_month, uf, product
                              ORDER BY published_at, delivery_id) AS prev
  FROM dk
)
SELECT feed, year_month, uf, product,
       CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT volume) AS BIGINT) AS n_values,
       first(volume ORDER BY published_at, delivery_id) AS first_volume,
       first(volume ORDER BY published_at DESC, delivery_id DESC) AS last_volume,
       max(abs(CAST(volume AS DECIMAL(38,6)) - CAST(prev AS DECIMAL(38,6))))::DOUBLE AS max_abs_revision
FROM o GROUP BY 1, 2, 3, 4
"""

FEED_COVERAGE_SQL = f"""
WITH r AS (
  SELECT r.delivery_id,
         upper(trim(nfc_normalize(r.unidade_da_federacao))) AS uf,
         upper(trim(nfc_normalize(r.produto))) AS product,
         {_year_month('r.ano', 'r.mes')} AS year_month,
         {_volume('r.vendas')} AS volume
  FROM feed_records r
),
k AS (
  SELECT *, year_month IS NOT NULL AND uf IS NOT NULL AND product IS NOT NULL AS ok FROM r
),
a AS (
  SELECT delivery_id,
         count(*) AS n_rows,
         count(DISTINCT CASE WHEN ok THEN (year_month, uf, product) END) AS n_keys,
         min(year_month) FILTER (WHERE ok) AS first_month,
         max(year_month) FILTER (WHERE ok) AS last_month,
         count(DISTINCT uf) FILTER (WHERE ok) AS n_states,
         count(DISTINCT product) FILTER (WHERE ok) AS n_products,
         count(*) FILTER (WHERE NOT ok) AS n_unusable,
         count(*) FILTER (WHERE ok AND volume IS NULL) AS n_bad_volume
  FROM k GROUP BY 1
)
SELECT d.delivery_id, d.feed,
       CAST(coalesce(a.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(a.n_keys, 0) AS BIGINT) AS n_keys,
       a.first_month, a.last_month,
       CAST(coalesce(a.n_states, 0) AS BIGINT) AS n_states, CAST(coalesce(a.n_products, 0) AS BIGINT) AS n_products,
       CAST(coalesce(a.n_unusable, 0) AS BIGINT) AS n_unusable, CAST(coalesce(a.n_bad_volume, 0) AS BIGINT) AS n_bad_volume
FROM feed_deliveries d LEFT JOIN a USING (delivery_id)
"""

DEDUPE_REPEATED_RECORDS_SQL = """
SELECT DISTINCT delivery_id, line_no, ano, mes, grande_regiao, unidade_da_federacao, produto, vendas
FROM feed_records
"""

UNICODE_CANONICAL_NAMES_SQL = """
SELECT kind, upper(trim(nfc_normalize(raw))) AS canonical, raw, CAST(count(*) AS BIGINT) AS n_rows
FROM (
  SELECT 'state' AS kind, unidade_da_federacao AS raw FROM feed_records
  UNION ALL
  SELECT 'product' AS kind, produto AS raw FROM feed_records
)
WHERE raw IS NOT NULL
GROUP BY kind, raw
"""

STATE_REGION_CONSISTENCY_SQL = """
WITH p AS (
  SELECT upper(trim(nfc_normalize(unidade_da_federacao))) AS uf, trim(grande_regiao) AS region
  FROM feed_records WHERE unidade_da_federacao IS NOT NULL
)
SELECT uf,
       coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))), []) AS regions,
       CAST(count(DISTINCT region) AS INTEGER) AS n_regions,
       count(DISTINCT region) = 1 AS consistent
FROM p GROUP BY uf
"""


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each download moved the national monthly totals of its feed.

    For every successful download with a predecessor (the feed's previous successful download by
    published_at, tie delivery_id) and every (product, month) reported by either: the national
    total in this download and in the predecessor (exact sums of the decimal-comma volumes of the
    keys each carries), the change between them, and the number of states behind each total.
    """
    deliveries = feed_deliveries(spark, tables_dir)
    dk = delivery_key_values(clean_sales(feed_records(spark, tables_dir), deliveries))
    totals = dk.groupBy("delivery_id", "feed", "product", "year_month").agg(
        F.sum(_dec("volume")).alias("total"), F.count("volume").alias("n_states")
    )
    chain = download_chain(deliveries)
    # Each total counts for its own download and as the predecessor's for the feed's next one; both roles
    # meet where the values of their product and month already are.
    kinds = {"total": "previous_total", "n_states": "previous_states"}
    nothing = {c: F.lit(None).cast(t) for c, t in totals.dtypes if c in kinds}
    roles = F.array(
        F.struct(F.col("delivery_id").alias("d"), *kinds, *[nothing[c].alias(p) for c, p in kinds.items()]),
        F.struct(F.col("next_id").alias("d"), *[nothing[c].alias(c) for c in kinds], *[F.col(c).alias(p) for c, p in kinds.items()]),
    )
    both = totals.join(chain.select("delivery_id", "next_id"), "delivery_id").select("feed", "product", "year_month", F.inline(roles))
    met = both.groupBy(F.col("d").alias("delivery_id"), "feed", "product", "year_month").agg(
        *[F.max(c).alias(c) for c in [*kinds, *kinds.values()]]
    )
    j = met.join(chain.filter(F.col("previous_id").isNotNull()).select("delivery_id", "previous_id"), "delivery_id")
    return j.select(
        "delivery_id", "previous_id", "feed", "product", "year_month",
        F.col("total").cast("double").alias("total"),
        F.col("previous_total").cast("double").alias("previous_total"),
        (F.col("total") - F.col("previous_total")).cast("double").alias("change"),
        F.coalesce("n_states", F.lit(0)).cast("bigint").alias("n_states"),
        F.coalesce("previous_states", F.lit(0)).cast("bigint").alias("previous_states"),
    )

# ---------------------------------------------------------------------------------------------
# Estimates


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw sale keys per feed over its successful downloads, from a HyperLogLog
    sketch (relative standard deviation ``rsd``), with the exact row count."""
    r = successful_records(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir))
    return r.groupBy("feed").agg(
        approx_distinct(["ano", "mes", "unidade_da_federacao", "produto"], rsd).alias("n_keys_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly state volumes per feed and product."""
    q = group_quantiles(current_sales_of(spark, tables_dir), "volume", ["feed", "product"], [0.5, 0.9, 0.99])
    return q.select("feed", "product", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))

KEY_VERSION_HISTORY_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
o AS (
  SELECT *, lag(volume) OVER w AS pv, lag(delivery_id) OVER w AS pd
  FROM dk WINDOW w AS (PARTITION BY feed, year_month, uf, product ORDER BY published_at, delivery_id)
),
s AS (SELECT *, CASE WHEN pd IS NULL OR pv IS DISTINCT FROM volume THEN 1 ELSE 0 END AS starts FROM o),
v AS (
  SELECT *, sum(starts) OVER (PARTITION BY feed, year_month, uf, product ORDER BY published_at, delivery_id
                              ROWS UNBOUNDED PRECEDING) AS version
  FROM s
)
SELECT feed, year_month, uf, product, CAST(version AS INTEGER) AS version, volume, published_at AS valid_from,
       lead(published_at) OVER k AS valid_to, lead(published_at) OVER k IS NULL AS is_current, delivery_id
FROM v WHERE starts = 1
WINDOW k AS (PARTITION BY feed, year_month, uf, product ORDER BY version)
"""

DELIVERY_DIFF_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
ok AS (
  SELECT delivery_id, feed, lag(delivery_id) OVER (PARTITION BY feed ORDER BY published_at, delivery_id) AS previous_id
  FROM feed_deliveries WHERE http_status = 200
),
pairs AS (SELECT * FROM ok WHERE previous_id IS NOT NULL),
sides AS (
  SELECT p.delivery_id AS did, 'cur' AS side, d.feed, d.year_month, d.uf, d.product, d.volume
  FROM pairs p JOIN dk d ON d.delivery_id = p.delivery_id
  UNION ALL
  SELECT p.delivery_id AS did, 'prev' AS side, d.feed, d.year_month, d.uf, d.product, d.volume
  FROM pairs p JOIN dk d ON d.delivery_id = p.previous_id
),
k AS (
  SELECT did, bool_or(side = 'cur') AS in_cur, bool_or(side = 'prev') AS in_prev,
         max(volume) FILTER (WHERE side = 'cur') AS cv, max(volume) FILTER (WHERE side = 'prev') AS pv
  FROM sides GROUP BY did, feed, year_month, uf, product
)
SELECT p.delivery_id, p.feed, p.previous_id,
       CAST(count(*) FILTER (WHERE in_cur AND NOT in_prev) AS BIGINT) AS n_new,
       CAST(count(*) FILTER (WHERE in_prev AND NOT in_cur) AS BIGINT) AS n_dropped,
       CAST(count(*) FILTER (WHERE in_cur AND in_prev AND cv IS DISTINCT FROM pv) AS BIGINT) AS n_changed,
       CAST(count(*) FILTER (WHERE in_cur AND in_prev AND cv IS NOT DISTINCT FROM pv) AS BIGINT) AS n_same
FROM pairs p LEFT JOIN k ON k.did = p.delivery_id
GROUP BY p.delivery_id, p.feed, p.previous_id
"""

REVISION_IMPACT_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
totals AS (
  SELECT delivery_id, feed, product, year_month, sum(CAST(volume AS DECIMAL(38,6))) AS total, count(volume) AS n_states
  FROM dk GROUP BY ALL
),
ok AS (
  SELECT delivery_id, feed, lag(delivery_id) OVER (PARTITION BY feed ORDER BY published_at, delivery_id) AS previous_id
  FROM feed_deliveries WHERE http_status = 200
),
pairs AS (SELECT * FROM ok WHERE previous_id IS NOT NULL),
now AS (SELECT p.delivery_id, p.previous_id, t.* EXCLUDE (delivery_id) FROM pairs p JOIN totals t ON t.delivery_id = p.delivery_id),
bef AS (SELECT p.delivery_id, p.previous_id, t.* EXCLUDE (delivery_id) FROM pairs p JOIN totals t ON t.delivery_id = p.previous_id)
SELECT coalesce(n.delivery_id, b.delivery_id) AS delivery_id, coalesce(n.previous_id, b.previous_id) AS previous_id,
       coalesce(n.feed, b.feed) AS feed, coalesce(n.product, b.product) AS product,
       coalesce(n.year_month, b.year_month) AS year_month,
       CAST(n.total AS DOUBLE) AS total, CAST(b.total AS DOUBLE) AS previous_total,
       CAST(n.total - b.total AS DOUBLE) AS change,
       CAST(coalesce(n.n_states, 0) AS BIGINT) AS n_states, CAST(coalesce(b.n_states, 0) AS BIGINT) AS previous_states
FROM now n FULL OUTER JOIN bef b
  ON n.delivery_id = b.delivery_id AND n.feed = b.feed AND n.product = b.product AND n.year_month = b.year_month
"""

COMPACT_OUTPUT_SQL = """
SELECT CAST(d.downloaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(1 AS INTEGER) AS n_files
FROM feed_records r LEFT JOIN feed_deliveries d USING (delivery_id)
GROUP BY 1
"""

# ISO-8859-1 bytes of each state value rebuilt from its code points, then read as UTF-8.
MOJIBAKE_REPORT_SQL = """
WITH v AS (
  SELECT delivery_id, unidade_da_federacao AS s, count(*) AS n FROM feed_records GROUP BY ALL
),
c AS (
  SELECT *,
         CASE WHEN s IS NOT NULL AND list_bool_and(list_transform(string_split(s, ''), lambda ch: unicode(ch) < 256))
              THEN try(decode(from_hex(array_to_string(
                     list_transform(string_split(s, ''), lambda ch: lpad(to_hex(unicode(ch)), 2, '0')), ''))))
         END AS fixed
  FROM v
),
g AS (SELECT *, coalesce(fixed IS NOT NULL AND fixed <> s, false) AS garbled FROM c)
SELECT delivery_id, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) FILTER (WHERE garbled) AS BIGINT) AS n_garbled,
       min(s) FILTER (WHERE garbled) AS sample,
       arg_min(fixed, s) FILTER (WHERE garbled) AS repaired
FROM g GROUP BY delivery_id
HAVING sum(n) FILTER (WHERE garbled) > 0
"""
