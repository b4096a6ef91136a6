"""Data-quality checks.

Every check returns rows of ``(check_name, subject, evaluated, failed, passed)`` with
``passed = (failed = 0)``. Each one is a single aggregation over its table (plus, for the
consistency and anomaly checks, one join or window), so checks stay distributed however large
the table grows; only one small row per subject reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _result(df: DataFrame, name: str, subject: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("check_name"),
        subject.alias("subject"),
        F.col("evaluated").cast("bigint").alias("evaluated"),
        F.col("failed").cast("bigint").alias("failed"),
        (F.col("failed") == 0).alias("passed"),
    )


def check_duplicates(df: DataFrame, keys: list[str], subject: str) -> DataFrame:
    """Rows beyond the first for each key; NULL key values group together."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(F.sum("n").alias("evaluated"), F.count(F.lit(1)).alias("keys"))
    totals = totals.select(F.coalesce("evaluated", F.lit(0)).alias("evaluated"),
                           (F.coalesce("evaluated", F.lit(0)) - F.col("keys")).alias("failed"))
    return _result(totals, "duplicates", F.lit(subject))


def check_not_null(df: DataFrame, columns: list[str], subject: str) -> DataFrame:
    """NULLs per column, all columns counted in one scan and reshaped to one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(f"{subject}.{c}").alias("subject"), F.col(f"_null_{i}").alias("failed"))
        for i, c in enumerate(columns)
    ])
    rows = one.select(F.col("_rows").alias("evaluated"), F.inline(pairs))
    return _result(rows, "not_null", F.col("subject"))


def check_format(df: DataFrame, patterns: Mapping[str, str], subject: str) -> DataFrame:
    """Non-NULL values that do not fully match their column's pattern (case-sensitive, no trimming).

    Patterns are Java regular expressions matched against the whole value."""
    aggs = []
    for i, (c, p) in enumerate(patterns.items()):
        anchored = f"^(?:{p})\\z"
        aggs += [F.count(c).alias(f"_n_{i}"), F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(anchored)).alias(f"_bad_{i}")]
    one = df.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(f"{subject}.{c}").alias("subject"), F.col(f"_n_{i}").alias("evaluated"), F.col(f"_bad_{i}").alias("failed"))
        for i, c in enumerate(patterns)
    ])
    return _result(one.select(F.inline(pairs)), "format", F.col("subject"))


def check_freshness(df: DataFrame, column: str, by: list[str], max_age_days: int, as_of: date,
                    subject: str) -> DataFrame:
    """Groups whose newest ``column`` date is NULL or more than ``max_age_days`` before ``as_of``.
    An empty table counts as one failure."""
    newest = df.groupBy(*by).agg(F.max(column).alias("newest"))
    stale = F.col("newest").isNull() | (F.datediff(F.lit(as_of), F.col("newest")) > max_age_days)
    totals = newest.agg(F.count(F.lit(1)).alias("evaluated"), F.count_if(stale).alias("stale"))
    totals = totals.select("evaluated", F.when(F.col("evaluated") == 0, F.lit(1)).otherwise(F.col("stale")).alias("failed"))
    return _result(totals, "freshness", F.lit(subject))


def check_consistency(left: DataFrame, right: DataFrame, keys: list[str], measure: Column,
                      subject: str) -> DataFrame:
    """Key groups (NULL equal to NULL) missing on one side, or differing in row count or in the
    exact total of ``measure``."""

    def groups(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("v"))

    lg, rg = groups(left).alias("l"), groups(right).alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    j = lg.join(rg, cond, "full_outer")
    bad = (F.col("l.n").isNull() | F.col("r.n").isNull() | (F.col("l.n") != F.col("r.n"))
           | ~F.col("l.v").eqNullSafe(F.col("r.v")))
    totals = j.agg(F.count(F.lit(1)).alias("evaluated"), F.count_if(bad).alias("failed"))
    return _result(totals, "consistency", F.lit(subject))


def tukey_outliers(df: DataFrame, column: str, by: list[str], k: float = 1.5, exact: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """Per group: the number of non-NULL values and how many lie outside Tukey's fences
    ``[Q1 - k*IQR, Q3 + k*IQR]`` (a value on a fence passes).

    Exact quartiles interpolate linearly between sorted values (position p*(n-1), 0-based), as a
    window aggregate over the group: one shuffle by group and no join back. A group is one monthly
    series of a state and product, so its size is bounded by the number of months. Approximate
    quartiles come from ``group_quantiles`` (one sketch aggregation per group, each quartile a value
    of the group within 1% of n of its position) and are joined back to the values.
    """
    v = df.filter(F.col(column).isNotNull()).select(*by, F.col(column).alias("_v"))
    if exact:
        w = Window.partitionBy(*by)
        fenced = v.select("*", F.percentile("_v", 0.25).over(w).alias("_q1"), F.percentile("_v", 0.75).over(w).alias("_q3"))
    else:
        from fuelyard.operators.sketches import group_quantiles

        q = group_quantiles(v, "_v", by, [0.25, 0.75], accuracy).select(
            *[F.col(c).alias(f"_g_{c}") for c in by], F.col("q0").alias("_q1"), F.col("q1").alias("_q3")
        )
        cond = None
        for c in by:  # NULL group values form their own group, as in the aggregation
            eq = v[c].eqNullSafe(q[f"_g_{c}"])
            cond = eq if cond is None else cond & eq
        fenced = v.join(q, cond).drop(*[f"_g_{c}" for c in by])
    iqr = F.col("_q3") - F.col("_q1")
    out = (F.col("_v") < F.col("_q1") - k * iqr) | (F.col("_v") > F.col("_q3") + k * iqr)
    return fenced.groupBy(*by).agg(F.count(F.lit(1)).alias("evaluated"), F.count_if(out).alias("failed"))


def within_fences(df: DataFrame, column: str, by: list[str], k: float = 1.5) -> DataFrame:
    """The rows whose non-NULL value lies within Tukey's fences of its group, by exact quartiles."""
    w = Window.partitionBy(*by)
    fenced = df.filter(F.col(column).isNotNull()).withColumns(
        {"_q1": F.percentile(column, 0.25).over(w), "_q3": F.percentile(column, 0.75).over(w)}
    )
    reach = k * (F.col("_q3") - F.col("_q1"))
    return fenced.filter(F.col(column).between(F.col("_q1") - reach, F.col("_q3") + reach)).drop("_q1", "_q3")


def check_anomalies(df: DataFrame, column: str, by: list[str], k: float = 1.5, exact: bool = False,
                    subject_sep: str = "|") -> DataFrame:
    """One row per group with Tukey's-fence outliers counted; the subject joins the group values."""
    counts = tukey_outliers(df, column, by, k, exact)
    parts: list[Column] = []
    for c in by:
        parts += [F.col(c), F.lit(subject_sep)]
    return _result(counts, "anomalies", F.concat(*parts[:-1]))
