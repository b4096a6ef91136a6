"""Tables for reports, built on current sales: totals at every level, filled series and lasting shifts of level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.functions.expressions import exact_sum
from fuelyard.operators.quality import within_fences
from fuelyard.operators.sales import SALE_KEY, clean_sales, delivery_key_values
from fuelyard.operators.timeseries import every_month, month_index, value_months_ago
from fuelyard.plans.history import CLEAN_RECORDS_CTE, SERIES_KEY, current_sales
from fuelyard.session import run_folder
from fuelyard.sources.files import replace_table
from fuelyard.sources.tables import feed_deliveries, feed_records

# A level moved if the mean of twelve months differs from that of the twelve before by this factor, each mean
# resting on at least nine values.
SHIFT_FACTOR = 1.25
SHIFT_MONTHS = 12
SHIFT_LEAST_VALUES = 9

CUBE_COLUMNS = ["feed", "product", "place_level", "place", "period_level", "period", "volume", "n_states", "n_missing"]


def cube_rows(current: DataFrame) -> DataFrame:
    """Sales per feed and product for every state, region and the country, by month and by year.

    All six levels come from one pass with grouping sets. ``place_level`` tells the country's rows from those of
    sales without a region; feeds and products are never summed together.
    """
    sales = current.select(
        "feed", "product", "uf", "region", F.col("year_month").alias("month"), F.trunc("year_month", "year").alias("year"),
        "volume", F.when(F.col("volume").isNotNull(), F.col("uf")).alias("reporting"),
    )
    sets = [["feed", "product", *place, period] for place in (["uf"], ["region"], []) for period in ("month", "year")]
    totals = sales.groupingSets(sets, "feed", "product", "uf", "region", "month", "year").agg(
        F.grouping("uf").alias("above_state"), F.grouping("region").alias("above_region"), F.grouping("month").alias("above_month"),
        exact_sum("volume").alias("volume"),
        F.count_distinct("reporting").alias("n_states"),
        F.count_if(F.col("volume").isNull()).alias("n_missing"),
    )
    levels = {
        "place_level": F.when(F.col("above_state") == 0, "state").when(F.col("above_region") == 0, "region").otherwise("country"),
        "place": F.when(F.col("above_state") == 0, F.col("uf")).otherwise(F.col("region")),
        "period_level": F.when(F.col("above_month") == 0, "month").otherwise("year"),
        "period": F.when(F.col("above_month") == 0, F.col("month")).otherwise(F.col("year")),
    }
    return totals.withColumns(levels).select(*CUBE_COLUMNS)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product at every level of place and period, as one written serving table."""
    path = f"{run_folder(spark, 'sales-cube')}/sales_cube"
    return replace_table(spark, cube_rows(current_sales(spark, tables_dir)), path, ("place_level", "period_level")).select(*CUBE_COLUMNS)


def filled_series(values: DataFrame) -> DataFrame:
    """Every month of each series with the best volume to be had, from one row per download and sale key.

    The current value comes first, then the newest earlier download that had one, then the mean of the same
    month a year before and after. Estimates rest on published values only.
    """
    at = ["published_at", "delivery_id", "volume"]
    keys = values.groupBy(*SALE_KEY).agg(
        F.max(F.struct(*at)).alias("newest"), F.max(F.when(F.col("volume").isNotNull(), F.struct(*at))).alias("stated")
    )
    known = keys.select(
        *SALE_KEY, "stated.volume", "stated.delivery_id",
        F.when(F.col("newest.volume").isNotNull(), "current").when(F.col("stated").isNotNull(), "earlier").alias("origin"),
    )
    months = every_month(known, SERIES_KEY, "year_month", ["volume", "delivery_id", "origin"]).withColumn("m", month_index("year_month"))
    before, after = (value_months_ago("volume", SERIES_KEY, "m", n) for n in (12, -12))
    around = months.withColumns({"before": before, "after": after})
    estimate = F.coalesce((F.col("before") + F.col("after")) / 2, "before", "after")
    return around.select(
        *SALE_KEY, F.coalesce("volume", estimate).alias("volume"),
        F.coalesce("origin", F.when(estimate.isNotNull(), "estimated"), F.lit("none")).alias("origin"), "delivery_id",
    )


def complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales with the holes in each state and product's reporting span filled, and where each volume comes from."""
    return filled_series(delivery_key_values(clean_sales(feed_records(spark, tables_dir), feed_deliveries(spark, tables_dir))))


def _mean_over(first: int, last: int) -> tuple[Column, Column]:
    """Mean and number of the volumes between two months, counted from the row's own."""
    span = Window.partitionBy(*SERIES_KEY).orderBy("m").rangeBetween(first, last)
    n = F.count("volume").over(span)
    return F.sum(F.col("volume").try_cast("decimal(38,6)")).over(span).cast("double") / F.nullif(n, F.lit(0)), n


def shifted_levels(current: DataFrame, factor: float = SHIFT_FACTOR) -> DataFrame:
    """Months from which on a series' yearly mean lastingly left that of the year before.

    Single outliers are left out first. Of several such months within a year, the strongest counts, of equally
    strong ones the first. Series are short (one row a month), so each is one window partition.
    """
    sales = within_fences(current, "volume", SERIES_KEY)
    months = every_month(sales, SERIES_KEY, "year_month", ["volume"]).withColumn("m", month_index("year_month"))
    series = Window.partitionBy(*SERIES_KEY)
    (before, n_before), (after, n_after) = _mean_over(-SHIFT_MONTHS, -1), _mean_over(0, SHIFT_MONTHS - 1)
    means = months.withColumns({
        "level_before": before, "n_before": n_before, "level_after": after, "n_after": n_after,
        "first": F.min("m").over(series), "last": F.max("m").over(series),
    })
    whole = (F.col("m") - SHIFT_MONTHS >= F.col("first")) & (F.col("m") + SHIFT_MONTHS - 1 <= F.col("last"))
    sound = whole & (F.least("n_before", "n_after") >= SHIFT_LEAST_VALUES) & (F.col("level_before") > 0) & (F.col("level_after") > 0)
    ratio = F.col("level_after") / F.col("level_before")
    moved = means.where(sound).withColumn("ratio", ratio).withColumn("strength", F.greatest("ratio", 1 / F.col("ratio")))
    near = series.orderBy("m").rangeBetween(1 - SHIFT_MONTHS, SHIFT_MONTHS - 1)
    strongest = moved.where(F.col("strength") >= factor).withColumn("top", F.max(F.struct("strength", -F.col("m"))).over(near))
    return strongest.where(F.col("top") == F.struct("strength", -F.col("m"))).select(
        "feed", "uf", "product", "year_month", "level_before", "level_after", "ratio"
    )


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a state's sales of a product moved to a lastingly higher or lower level."""
    return shifted_levels(current_sales(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

SALES_CUBE_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
s AS (SELECT *, year_month AS month, CAST(date_trunc('year', year_month) AS DATE) AS year FROM cur),
levels AS (
  SELECT feed, product, 'state' AS place_level, uf AS place, uf, year_month, volume FROM s
  UNION ALL SELECT feed, product, 'region', region, uf, year_month, volume FROM s
  UNION ALL SELECT feed, product, 'country', NULL, uf, year_month, volume FROM s
),
spans AS (
  SELECT *, 'month' AS period_level, year_month AS period FROM levels
  UNION ALL SELECT *, 'year', CAST(date_trunc('year', year_month) AS DATE) FROM levels
)
SELECT feed, product, place_level, place, period_level, period,
       CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume,
       CAST(count(DISTINCT uf) FILTER (WHERE volume IS NOT NULL) AS BIGINT) AS n_states,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS n_missing
FROM spans GROUP BY ALL
"""

COMPLETE_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
months AS (
  SELECT feed, uf, product, CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM cur GROUP BY feed, uf, product
),
earlier AS (
  SELECT feed, year_month, uf, product, volume, delivery_id
  FROM dk WHERE volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, year_month, uf, product ORDER BY published_at DESC, delivery_id DESC) = 1
),
known AS (
  SELECT m.*, coalesce(c.volume, e.volume) AS v,
         CASE WHEN c.volume IS NOT NULL THEN 'current' WHEN e.volume IS NOT NULL THEN 'earlier' END AS o,
         CASE WHEN c.volume IS NOT NULL THEN c.delivery_id ELSE e.delivery_id END AS delivery_id
  FROM months m LEFT JOIN cur c USING (feed, year_month, uf, product) LEFT JOIN earlier e USING (feed, year_month, uf, product)
)
SELECT k.feed, k.year_month, k.uf, k.product,
       coalesce(k.v, (a.v + b.v) / 2, a.v, b.v) AS volume,
       coalesce(k.o, CASE WHEN a.v IS NOT NULL OR b.v IS NOT NULL THEN 'estimated' ELSE 'none' END) AS origin,
       k.delivery_id
FROM known k
LEFT JOIN known a ON (a.feed, a.uf, a.product) = (k.feed, k.uf, k.product) AND a.year_month = k.year_month - INTERVAL 12 MONTH
LEFT JOIN known b ON (b.feed, b.uf, b.product) = (k.feed, k.uf, k.product) AND b.year_month = k.year_month + INTERVAL 12 MONTH
"""

LEVEL_SHIFTS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
v AS (SELECT feed, uf, product, year_month, volume FROM cur WHERE volume IS NOT NULL),
q AS (SELECT feed, uf, product, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3 FROM v GROUP BY ALL),
kept AS (
  SELECT v.* FROM v JOIN q USING (feed, uf, product)
  WHERE volume >= q1 - 1.5 * (q3 - q1) AND volume <= q3 + 1.5 * (q3 - q1)
),
spans AS (SELECT feed, uf, product, min(year_month) AS lo, max(year_month) AS hi FROM kept GROUP BY ALL),
months AS (SELECT *, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans),
levels AS (
  SELECT s.feed, s.uf, s.product, s.m,
         CAST(sum(CAST(k.volume AS DECIMAL(38,6))) FILTER (WHERE k.year_month < s.m) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE k.year_month < s.m), 0) AS b,
         CAST(sum(CAST(k.volume AS DECIMAL(38,6))) FILTER (WHERE k.year_month >= s.m) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE k.year_month >= s.m), 0) AS a
  FROM months s JOIN kept k USING (feed, uf, product)
  WHERE k.year_month >= s.m - INTERVAL 12 MONTH AND k.year_month < s.m + INTERVAL 12 MONTH
    AND s.m - INTERVAL 12 MONTH >= s.lo AND s.m + INTERVAL 11 MONTH <= s.hi
  GROUP BY s.feed, s.uf, s.product, s.m
  HAVING count(*) FILTER (WHERE k.year_month < s.m) >= 9 AND count(*) FILTER (WHERE k.year_month >= s.m) >= 9
),
strong AS (SELECT *, a / b AS ratio, greatest(a / b, 1 / (a / b)) AS strength FROM levels WHERE a > 0 AND b > 0 AND greatest(a / b, 1 / (a / b)) >= 1.25)
SELECT feed, uf, product, m AS year_month, b AS level_before, a AS level_after, ratio
FROM strong s
WHERE NOT EXISTS (
  SELECT 1 FROM strong o
  WHERE (o.feed, o.uf, o.product) = (s.feed, s.uf, s.product) AND o.m <> s.m
    AND o.m BETWEEN s.m - INTERVAL 11 MONTH AND s.m + INTERVAL 11 MONTH
    AND (o.strength > s.strength OR (o.strength = s.strength AND o.m < s.m))
)
"""
