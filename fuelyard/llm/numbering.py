"""Gapless numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: str, spread_by: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: numbers from 0 without gaps within each value of ``group``.

    The rows of a group are dealt over many blocks by a hash of ``spread_by``, numbered inside their
    block, and shifted by the sizes of the blocks before it. ``df`` is read twice and must give the
    same rows both times, as a written table does.
    """
    blocks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*spread_by), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_group", "_of", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*spread_by))
    return (
        dealt.withColumn("_inside", inside)
        .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
        .withColumn(name, F.col("_shift") + F.col("_inside") - 1)
        .drop("_block", "_group", "_of", "_shift", "_inside")
    )
