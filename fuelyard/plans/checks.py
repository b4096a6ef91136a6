"""Data-quality jobs over the bronze tables and the current sales values."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fuelyard.operators import quality
from fuelyard.plans.history import CLEAN_RECORDS_CTE, current_sales_of
from fuelyard.schemas import BRONZE_SCHEMA, DECIMAL_COMMA_PATTERN, FEEDS, MONTH_CODES, SALE_KEY
from fuelyard.session import run_folder
from fuelyard.sources.files import scan_table, write_table
from fuelyard.sources.tables import bronze

# Expected form of each bronze column, as Java regular expressions matched against whole values.
BRONZE_FORMATS = {
    "ANO": r"\d{4}",
    "MES": "|".join(MONTH_CODES),
    "VENDAS": DECIMAL_COMMA_PATTERN.removeprefix("^").removesuffix(r"\z"),
    "created_at": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}",
}

# Freshness rule: every state's newest load must be at most this old on this day.
FRESHNESS_AS_OF = date(2027, 1, 1)
FRESHNESS_MAX_AGE_DAYS = 30


def _bronze_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {f"bronze_{f}": bronze(spark, tables_dir, f) for f in FEEDS}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows beyond the first for each sale key in each bronze table."""
    return _union([quality.check_duplicates(df, SALE_KEY, name) for name, df in _bronze_tables(spark, tables_dir).items()])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in every feed column of both bronze tables, one pass per table."""
    return _union([quality.check_not_null(df, BRONZE_SCHEMA.names, name) for name, df in _bronze_tables(spark, tables_dir).items()])


def check_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that do not fully match their column's expected pattern in both bronze tables."""
    return _union([quality.check_format(df, BRONZE_FORMATS, name) for name, df in _bronze_tables(spark, tables_dir).items()])


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States whose newest bronze load is missing or older than allowed."""
    return _union([
        quality.check_freshness(df, "load_date", ["UNIDADE_DA_FEDERACAO"], FRESHNESS_MAX_AGE_DAYS, FRESHNESS_AS_OF, name)
        for name, df in _bronze_tables(spark, tables_dir).items()
    ])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate, not-null, format and freshness checks of both bronze tables as one written report."""
    report = _union([
        check_duplicates(spark, tables_dir), check_not_null(spark, tables_dir),
        check_format(spark, tables_dir), check_freshness(spark, tables_dir),
    ])
    path = run_folder(spark, "quality-report")
    write_table(report, path, by=["check_name"])
    return scan_table(spark, path).select("check_name", "subject", "evaluated", "failed", "passed")


def check_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volumes outside Tukey's fences of their feed, state and product (exact quartiles)."""
    return quality.check_anomalies(current_sales_of(spark, tables_dir), "volume", ["feed", "uf", "product"], exact=True)


def check_anomalies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same outlier counts with approximate quartiles, for long histories."""
    return quality.check_anomalies(current_sales_of(spark, tables_dir), "volume", ["feed", "uf", "product"], exact=False)


# Reference SQL (DuckDB dialect) for the jobs above.

_DEC = r"[+-]?([0-9]+|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?"


def _per_table(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=f"bronze_{f}") for f in FEEDS)


CHECK_DUPLICATES_SQL = _per_table(
    "SELECT 'duplicates' AS check_name, '{t}' AS subject, CAST(count(*) AS BIGINT) AS evaluated, "
    "CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO FROM {t})) AS BIGINT) AS failed, "
    "count(*) = (SELECT count(*) FROM (SELECT DISTINCT ANO, MES, UNIDADE_DA_FEDERACAO, PRODUTO FROM {t})) AS passed FROM {t}"
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT 'not_null' AS check_name, 'bronze_{f}.{c}' AS subject, CAST(count(*) AS BIGINT) AS evaluated, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failed, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed "
    f"FROM bronze_{f}"
    for f in FEEDS for c in BRONZE_SCHEMA.names
)

_FORMAT_SQL = {
    "ANO": "regexp_full_match(ANO, '[0-9]{4}')",
    "MES": "MES IN ('JAN','FEV','MAR','ABR','MAI','JUN','JUL','AGO','SET','OUT','NOV','DEZ')",
    "VENDAS": f"regexp_full_match(VENDAS, '{_DEC}')",
    "created_at": r"regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')",
}

CHECK_FORMAT_SQL = "\nUNION ALL\n".join(
    f"SELECT 'format' AS check_name, 'bronze_{f}.{c}' AS subject, CAST(count({c}) AS BIGINT) AS evaluated, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {e}) AS BIGINT) AS failed, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {e}) = 0 AS passed FROM bronze_{f}"
    for f in FEEDS for c, e in _FORMAT_SQL.items()
)

CHECK_FRESHNESS_SQL = _per_table(
    "SELECT 'freshness' AS check_name, '{t}' AS subject, CAST(count(*) AS BIGINT) AS evaluated, "
    "CAST(CASE WHEN count(*) = 0 THEN 1 ELSE count(*) FILTER (WHERE newest IS NULL OR DATE '2027-01-01' - newest > 30) END AS BIGINT) AS failed, "
    "CASE WHEN count(*) = 0 THEN 1 ELSE count(*) FILTER (WHERE newest IS NULL OR DATE '2027-01-01' - newest > 30) END = 0 AS passed "
    "FROM (SELECT UNIDADE_DA_FEDERACAO, max(load_date) AS newest FROM {t} GROUP BY 1)"
)

QUALITY_REPORT_SQL = "\nUNION ALL\n".join([CHECK_DUPLICATES_SQL, CHECK_NOT_NULL_SQL, CHECK_FORMAT_SQL, CHECK_FRESHNESS_SQL])

CHECK_ANOMALIES_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
v AS (SELECT * FROM cur WHERE volume IS NOT NULL),
q AS (
  SELECT feed, uf, product,
         quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3
  FROM v GROUP BY 1, 2, 3
)
SELECT 'anomalies' AS check_name, v.feed || '|' || v.uf || '|' || v.product AS subject,
       CAST(count(*) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE v.volume < q1 - 1.5 * (q3 - q1) OR v.volume > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS failed,
       count(*) FILTER (WHERE v.volume < q1 - 1.5 * (q3 - q1) OR v.volume > q3 + 1.5 * (q3 - q1)) = 0 AS passed
FROM v JOIN q USING (feed, uf, product)
GROUP BY 1, 2
"""
