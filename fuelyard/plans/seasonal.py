"""Seasonal adjustment of national monthly sales, so that a month can be compared with the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.operators.timeseries import month_index
from fuelyard.plans.history import CLEAN_RECORDS_CTE, national_monthly_totals

SERIES = ["feed", "product"]


def seasonally_adjusted(monthly: DataFrame) -> DataFrame:
    """``monthly(feed, product, year_month, volume)`` with trend, seasonal factor and adjusted volume.

    The trend is the centred thirteen-month mean whose outer months weigh half, which is the sum of the
    inner eleven and of all thirteen months over 24. A calendar month's factor is its mean ratio of
    volume to trend, scaled so that the twelve factors average one; a series without a ratio for each
    calendar month has no factors. Windows hold one series, one row per month.
    """
    series = Window.partitionBy(*SERIES)
    months = series.orderBy("month")
    volume = F.col("volume").try_cast("decimal(38,6)")
    thirteen, eleven = months.rangeBetween(-6, 6), months.rangeBetween(-5, 5)
    both = (F.sum(volume).over(thirteen) + F.sum(volume).over(eleven)).cast("double")
    trended = monthly.withColumn("month", month_index("year_month")).withColumn(
        "trend", F.when(F.count("volume").over(thirteen) == 13, both / 24)
    )
    ratio = F.try_divide("volume", "trend")
    calendar_month = F.month("year_month")
    raw = F.array(*(F.avg(F.when(calendar_month == m, ratio)).over(series) for m in range(1, 13)))
    mean = F.aggregate("raw", F.lit(0.0), lambda total, r: total + r) / 12
    factor = F.try_divide(F.element_at("raw", calendar_month), mean)
    return trended.withColumn("raw", raw).withColumn("seasonal_factor", factor).select(
        *SERIES, "year_month", "volume", "trend", "seasonal_factor",
        F.try_divide("volume", "seasonal_factor").alias("adjusted"),
    )


def seasonally_adjusted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly volume per feed and product with its yearly pattern taken out."""
    return seasonally_adjusted(national_monthly_totals(spark, tables_dir))


SEASONALLY_ADJUSTED_SALES_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
nat AS (
  SELECT feed, product, year_month, CAST(sum(CAST(volume AS DECIMAL(38,6))) AS DOUBLE) AS volume
  FROM cur GROUP BY 1, 2, 3
),
trended AS (
  SELECT a.feed, a.product, a.year_month, a.volume,
         CASE WHEN count(b.volume) = 13
              THEN CAST(sum(CAST(b.volume AS DECIMAL(30,6)) * CASE WHEN abs(datediff('month', a.year_month, b.year_month)) = 6 THEN 1 ELSE 2 END) AS DOUBLE) / 24
         END AS trend
  FROM nat a JOIN nat b ON a.feed = b.feed AND a.product = b.product
       AND abs(datediff('month', a.year_month, b.year_month)) <= 6
  GROUP BY 1, 2, 3, 4
),
factors AS (
  SELECT feed, product, month(year_month) AS m, avg(CASE WHEN trend <> 0 THEN volume / trend END) AS raw
  FROM trended GROUP BY 1, 2, 3
),
scaled AS (
  SELECT feed, product, m,
         CASE WHEN count(raw) OVER s = 12 AND avg(raw) OVER s <> 0 THEN raw / avg(raw) OVER s END AS factor
  FROM factors WINDOW s AS (PARTITION BY feed, product)
)
SELECT t.feed, t.product, t.year_month, t.volume, t.trend, s.factor AS seasonal_factor,
       CASE WHEN s.factor <> 0 THEN t.volume / s.factor END AS adjusted
FROM trended t JOIN scaled s ON t.feed = s.feed AND t.product = s.product AND month(t.year_month) = s.m
"""
