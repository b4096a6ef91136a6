"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelyard.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` stored in a new folder of the shared scratch space and read again.

    The stored table cuts the lineage: when an executor is lost later, its tasks read this table.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``(node, component)`` for every node of undirected ``edges``; a component is its smallest node.

    Every round each node takes the smallest label among its neighbours, then the label of its label
    (pointer jumping), so the number of rounds grows with the logarithm of a component's diameter.
    Rows with a null end are ignored; an empty edge table gives an empty result.
    """
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    both = written(pairs.union(pairs.select("v", "u")).distinct(), "edges")
    labels = written(both.groupBy(F.col("u").alias("node")).agg(F.least("node", F.min("v")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["v"] == labels["node"])
            .groupBy("u")
            .agg(F.min("component").alias("seen"))
        )
        stepped = labels.join(near, labels["node"] == near["u"]).select(
            "node", F.least("component", "seen").alias("next"), F.col("component").alias("old")
        )
        target = labels.select(F.col("node").alias("at"), F.col("component").alias("jump"))
        moved = written(
            stepped.join(target, stepped["next"] == target["at"]).select(
                "node", F.least("next", "jump").alias("component"), "old"
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels
