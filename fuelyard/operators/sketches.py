"""Approximate distinct counts and quantiles from mergeable sketches.

Both sketches combine map-side: each task summarizes its rows, and only the summaries (a HyperLogLog
register array, a quantile summary) cross the shuffle, so the cost of an estimate does not grow
with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(cols: list[str], rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct tuples of ``cols``, NULL counted as a value.

    The tuple is wrapped in a struct, which is never NULL itself, so rows whose fields are NULL are
    counted rather than skipped. ``rsd`` is the relative standard deviation of the estimate.
    """
    return F.approx_count_distinct(F.struct(*[F.col(c) for c in cols]), rsd)


# Percentages read from every sketch: 0, 1/200, ..., 1.
GRID_STEPS = 200


def group_quantiles(df: DataFrame, column: str, by: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Per group: n and, for each p in ``probs``, a value of the group whose 0-based rank is within
    1% of n of p*(n-1), or within half a rank where 1% of n is less.

    One aggregation, combined map-side, builds a quantile sketch per group and reads a fixed grid of
    percentages from it. The answer is the grid point next above the nearest rank round(p*(n-1)): the
    grid is off by at most 1/200 of n and the sketch by n/accuracy, and for fewer than 200 values
    every rank has a grid point of its own. No group is sorted or gathered in one place.
    """
    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    v = df.filter(F.col(column).isNotNull())
    agg = v.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(column, grid, accuracy).alias("_q"))
    outs = []
    for i, p in enumerate(probs):
        rank = F.round(F.lit(p) * (F.col("n") - 1))
        at = F.floor(rank * GRID_STEPS / F.col("n")).cast("int") + 2
        outs.append(F.element_at("_q", at).alias(f"q{i}"))
    return agg.select(*by, "n", *outs)
