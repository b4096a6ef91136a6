"""Exact top-k inner products by reading sorted lists without random access.

Every dimension has a list of the vectors sorted by their component. A query reads each list from its
favourable end, a stretch at a time. What has been read gives every vector a lower and an upper bound
of its score: parts not yet seen lie between the list's last read and its far end. Reading stops
when no vector outside the current best can still qualify; only the scores of vectors whose bounds
reach the k-th best lower bound are then resolved. Reading to the end gives the exact scores.

Bounds and scores of a whole block of queries are matrix products over the parts read so far. Queries
and vectors meet block by block, so no task holds either table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.llm.vectors import QUERY_EVERY, best_rows, matrix, usable_vectors
from fuelyard.sources.tables import read_table

TOP = 20
SCALE = 64
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
# Shares of the lists after which the bounds are looked at; a query stops reading once few vectors stay open.
DEPTHS = (0.25, 0.5, 0.75, 0.9, 0.97, 1.0)
OPEN_SHARE = 1 / 16


def score_bounds(queries: np.ndarray, vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after the first ``depth`` entries of every list."""
    ordered = np.sort(vectors, axis=0)
    least, most = ordered[0], ordered[-1]
    low = np.zeros((len(queries), len(vectors)))
    high = np.zeros((len(queries), len(vectors)))
    for weight, reached, far in ((np.maximum(queries, 0), ordered[-depth], least), (np.minimum(queries, 0), ordered[depth - 1], most)):
        seen = vectors >= reached if far is least else vectors <= reached
        low += weight @ np.where(seen, vectors, far).T
        high += weight @ np.where(seen, vectors, reached).T
    return low, high


def open_vectors(queries: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, float]]:
    """For every query its position, the vectors that may be among its ``k`` best, and the share of the lists it read.

    All queries read on together; each stops at the first depth at which its bounds leave few vectors open. At the
    end of the lists the bounds are the scores themselves.
    """
    n = len(vectors)
    left = np.arange(len(queries))
    for share in DEPTHS:
        low, high = score_bounds(queries[left], vectors, max(1, int(share * n)))
        able = high >= np.partition(low, n - k, axis=1)[:, [n - k]]
        stops = (able.sum(axis=1) <= max(2 * k, OPEN_SHARE * n)) | (share == DEPTHS[-1])
        for at in np.flatnonzero(stops):
            yield int(left[at]), np.flatnonzero(able[at]), share
        left = left[~stops]
        if not len(left):
            return


def _best_of_block(top: int):
    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ids, query_ids = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        if len(ids) and len(query_ids):
            x, q = matrix(vectors.column("vector")), matrix(queries.column("vector"))
            for i, able, _ in open_vectors(q, x, min(top + 1, len(ids))):
                able = able[ids[able] != query_ids[i]]
                found = x[able] @ q[i]
                at = best_rows(found, ids[able], top)
                out.append((np.full(len(at), query_ids[i]), ids[able[at]], found[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return best


def top_inner_products(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    top: int = TOP,
    scale: int = SCALE,
    query_every: int = QUERY_EVERY,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` best vectors for every query, exactly.

    Components become ``floor(scale * x)`` and scores are their integer inner products (exact below
    2**53). Queries are the rows whose id is divisible by ``query_every``; a query's own id is no
    candidate. Ties go to the smaller id; with fewer candidates all are returned. Rows repeated under
    one id count once (the first in vector order). Unusable vectors take no part, other columns are
    ignored, and an empty table gives no rows.
    """
    whole = usable_vectors(vectors, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    cells = written(whole.withColumn("vector", F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double"))), "cells")
    queries = cells.where(F.col("vec_id") % query_every == 0)
    vector_blocks = max(1, ceil(cells.count() / VECTOR_BLOCK))
    query_blocks = max(1, ceil(queries.count() / QUERY_BLOCK))

    def block(n: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def all_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = cells.select("vec_id", "vector", block(vector_blocks, 1).alias("v"), all_of(query_blocks).alias("q"))
    right = queries.select(F.col("vec_id").alias("query_id"), "vector", all_of(vector_blocks).alias("v"), block(query_blocks, 2).alias("q"))
    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInArrow(_best_of_block(top), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best integer inner products of every twentieth embedding."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))
