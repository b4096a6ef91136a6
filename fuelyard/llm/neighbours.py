"""Approximate nearest neighbours with balanced posting lists and an in-memory graph of centroids.

Cluster centres are fitted on a bounded sample; every vector is then indexed. A vector near the border
of several clusters is stored in each of their posting lists. The sample tells how far a query must look to meet
twice as many vectors as wanted. The query walks a graph of the centres, collects those within a ratio of
that distance, and searches only their lists. The ratio is the smallest that finds enough of the true
neighbours of sample vectors, asked as queries are, within the sample. Where these lists hold too few
vectors, as around an outlying one, the next nearest lists are searched too.

A list that is too long is divided into cells around centres of its own, and these again while they are
too long. Queries choose among the cells as they do among lists, so the number of centres grows with the
table and the work of a query does not. Only lists of equal vectors stay long; tasks share them.

Nearness is the largest inner product. One more coordinate gives all vectors the same length, so that
the largest inner product is the smallest distance.

The same sample vectors give each query a score that is reached already. Lists other
than the nearest one report only vectors that reach it, so what the lists send on stays small. Queries
that find too few vectors this way search their lists again without that score.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.llm.vectors import QUERY_EVERY, best_rows, matrix, usable_vectors
from fuelyard.sources.tables import read_table

TOP = 20
SAMPLE = 20_000
LIST_SIZE = 256
SAMPLE_IN_LIST = 4096
COPIES = 2
BORDER = 1.15
TARGET_RECALL = 0.96
GRAPH_DEGREE = 24
BEAM = 48


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more coordinate, so that all have the length ``longest``."""
    rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.hstack([vectors, rest[:, None]]) / (longest or 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class CentreGraph:
    """Cluster centres, each linked with its nearest others and with those it is among the nearest of."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        between = distances(centres, centres)
        degree = min(GRAPH_DEGREE, len(centres))
        self.linked = np.zeros((len(centres), len(centres)), dtype=bool)
        np.put_along_axis(self.linked, np.argsort(between, axis=1, kind="stable")[:, :degree], True, axis=1)
        self.linked |= self.linked.T
        self.starts = np.arange(0, len(centres), 8)

    def near(self, query: np.ndarray, reach: float) -> np.ndarray:
        """The nearest centre found and all others within the distance ``reach``, nearest first.

        The walk also follows the links of the ``BEAM`` nearest centres it has seen, so that it gets past
        those from which no link leads nearer.
        """
        seen = np.full(len(self.centres), np.inf)
        opened = np.zeros(len(self.centres), dtype=bool)
        new = self.starts
        while len(new):
            seen[new] = np.sqrt(np.sum((self.centres[new] - query) ** 2, axis=1))
            edge = np.partition(seen, BEAM - 1)[BEAM - 1] if len(seen) > BEAM else np.inf
            expand = np.flatnonzero((seen <= max(reach, edge)) & np.isfinite(seen) & ~opened)
            opened[expand] = True
            new = np.flatnonzero(self.linked[expand].any(axis=0) & np.isinf(seen))
        found = np.flatnonzero((seen <= max(reach, seen.min())) & np.isfinite(seen))
        return found[np.argsort(seen[found], kind="stable")]

    def filled(self, query: np.ndarray, found: np.ndarray, held: np.ndarray, least: int) -> np.ndarray:
        """``found`` and the next nearest centres, until lists of the sizes ``held`` have ``least`` entries together."""
        if held[found].sum() >= least:
            return found
        order = np.argsort(np.sum((self.centres - query) ** 2, axis=1), kind="stable")
        order = np.concatenate([found, order[~np.isin(order, found)]])
        return order[: np.searchsorted(np.cumsum(held[order]), least) + 1]

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The posting lists that store each vector: the nearest, and others about as near."""
        away = distances(vectors, self.centres)
        order = np.argsort(away, axis=1, kind="stable")[:, :COPIES]
        near = np.take_along_axis(away, order, axis=1)
        return [o[: max(1, int(np.sum(d <= BORDER * d[0])))] for o, d in zip(order, near)]


def fit_centres(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """k-means over the sample; an empty cluster starts again at the vector farthest from its centre."""
    centres = sample[np.linspace(0, len(sample) - 1, n).astype(int)].copy()
    for _ in range(rounds):
        away = distances(sample, centres)
        nearest = away.argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=n)
        empty = np.flatnonzero(counts == 0)
        centres = sums / np.maximum(counts, 1)[:, None]
        if len(empty):
            centres[empty] = sample[np.argsort(-away.min(axis=1), kind="stable")[: len(empty)]]
    return centres


def as_queries(vectors: np.ndarray) -> np.ndarray:
    """Queries of unit length beside levelled vectors; the added coordinate is zero."""
    return np.hstack([vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None], np.zeros((len(vectors), 1))])


def score_floors(queries: np.ndarray, sample: np.ndarray, enough: int) -> np.ndarray:
    """The inner product that ``enough`` vectors of the levelled sample reach with each query of unit length."""
    if len(sample) <= enough:
        return np.full(len(queries), -np.inf)
    return np.partition(queries @ sample.T, len(sample) - enough, axis=1)[:, len(sample) - enough]


def looks(floors: np.ndarray) -> np.ndarray:
    """The distance of levelled vectors that have these inner products with a query of unit length."""
    return np.sqrt(np.maximum(2 - 2 * floors, 1e-12))


def fit_ratio(graph: CentreGraph, sample: np.ndarray, top: int, target: float, tests: int = 400) -> float:
    """How far, in multiples of the distance that ``looks`` tells, queries must search to find ``target`` of their neighbours."""
    k = min(top, len(sample) - 1)
    if k < 1:
        return 1.0
    tested = np.arange(0, len(sample), max(1, len(sample) // tests))
    queries = as_queries(sample[tested, :-1])
    scores = queries @ sample.T
    scores[np.arange(len(tested)), tested] = -np.inf
    true = np.argpartition(scores, len(sample) - k, axis=1)[:, len(sample) - k :]
    stored, where = np.unique(true, return_inverse=True)
    lists = np.array([[own[0], own[-1]] for own in graph.lists_of(sample[stored])])[where.reshape(true.shape)]
    away = distances(queries, graph.centres)
    needed = np.minimum(*(np.take_along_axis(away, lists[:, :, i], axis=1) for i in (0, 1)))
    floors = score_floors(queries, sample, min(2 * top + 1, len(sample) - 1))
    return float(np.quantile(needed / looks(floors)[:, None], target, method="higher"))


CELLS = "list string, parts int, centres array<double>, held array<bigint>"


def _fit_cells(longest: float, list_size: int):
    def fit(rows: pa.Table) -> pa.Table:
        """The centres within one list, and about how many of its vectors each holds; none if it cannot be divided."""
        x, size = level(matrix(rows.column("vector")), longest), rows.column("size")[0].as_py()
        centres = fit_centres(x, min(ceil(size / list_size), ceil(len(x) / 8)))
        counts = np.bincount(distances(x, centres).argmin(axis=1), minlength=len(centres))
        centres, counts = centres[counts > 0], counts[counts > 0]
        row = {"list": rows.column("list")[0].as_py(), "parts": ceil(size / SAMPLE_IN_LIST), "centres": centres.ravel(), "held": counts * size // len(x)}
        kinds = [pa.string(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.int64())]
        return pa.table({k: pa.array([v] if len(counts) > 1 else [], kind) for (k, v), kind in zip(row.items(), kinds)})

    return fit


def _choose_cells(choose):
    """Replaces the list of every row by those of its cells that ``choose(rows, centres, held)`` names, nearest first."""

    def move(rows: pa.Table, cells: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["part"])
        if not rows.num_rows:
            return rows
        held = cells.column("held")[0].values.to_numpy()
        chosen = choose(rows, cells.column("centres")[0].values.to_numpy().reshape(len(held), -1), held)
        moved = rows.take(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]))
        names = [f"{name}/{cell}" for name, cs in zip(rows.column("list").to_pylist(), chosen) for cell in cs]
        moved = moved.set_column(moved.column_names.index("list"), "list", pa.array(names, pa.string()))
        if "place" in moved.column_names:
            later = np.concatenate([np.arange(len(c)) for c in chosen])
            place = moved.column("place").to_numpy() + later
            moved = moved.set_column(moved.column_names.index("place"), "place", pa.array(place, pa.int32()))
        return moved

    return move


def _into_cells(rows: DataFrame, cells: DataFrame, id_col: str, choose) -> DataFrame:
    """``rows`` with every divided list replaced by cells; the rows of a list are dealt over several tasks."""
    part = F.pmod(F.xxhash64(id_col), F.col("parts")).cast("int")
    left = rows.join(cells.select("list", "parts"), "list").select(*rows.columns, part.alias("part"))
    right = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    moved = left.groupBy("list", "part").cogroup(right.groupBy("list", "part")).applyInArrow(_choose_cells(choose), rows.schema)
    return written(rows.join(cells.select("list"), "list", "left_anti").select(*rows.columns).union(moved), "cells")


def divide_lists(stored: DataFrame, asked: DataFrame, longest: float, list_size: int, ratio: float, enough: int) -> tuple[DataFrame, DataFrame]:
    """``stored(vec_id, vector, list)`` and the queries ``asked`` with cells in place of lists that are too long.

    The centres of a list are fitted on about ``SAMPLE_IN_LIST`` of its vectors, chosen by hashed ids. A query
    goes to the cells that are as near as the lists it searches, and on until they hold about ``enough``.
    """

    def nearest(rows: pa.Table, centres: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
        return list(distances(level(matrix(rows.column("vector")), longest), centres).argmin(axis=1)[:, None])

    def near(rows: pa.Table, centres: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
        graph, q = CentreGraph(centres), matrix(rows.column("vector"))
        reach = ratio * looks(rows.column("least").to_numpy() / np.sqrt(np.einsum("ij,ij->i", q, q)) / longest)
        return [graph.filled(x, graph.near(x, r), held, enough) for x, r in zip(as_queries(q), reach)]

    while True:
        long = stored.groupBy("list").agg(F.count("*").alias("size")).where(F.col("size") > 4 * list_size)
        drawn = F.pmod(F.xxhash64("vec_id", "list"), F.lit(1 << 20)) * F.col("size") < F.lit(SAMPLE_IN_LIST << 20)
        sample = stored.join(long, "list").where(drawn).select("list", "size", "vector")
        cells = written(sample.groupBy("list").applyInArrow(_fit_cells(longest, list_size), CELLS), "centres")
        if cells.isEmpty():
            return stored, asked
        stored, asked = _into_cells(stored, cells, "vec_id", nearest), _into_cells(asked, cells, "query_id", near)


def _search(top: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        ids = vectors.column("vec_id").to_numpy()
        if len(ids) and queries.num_rows:
            x, q = matrix(vectors.column("vector")), matrix(queries.column("vector"))
            query_ids, floors = queries.column("query_id").to_numpy(), queries.column("least").to_numpy()
            for at in range(0, len(q), 512):
                rough = q[at : at + 512] @ x.T
                for i, row in enumerate(rough, at):
                    row[ids == query_ids[i]] = -np.inf
                    k = min(top, len(ids))
                    edge = np.partition(row, len(row) - k)[len(row) - k]
                    some = np.flatnonzero((row >= edge - 1e-9 * (1 + abs(edge))) & (row > -np.inf)) if edge > -np.inf else np.flatnonzero(row > -np.inf)
                    some = some[row[some] >= floors[i] - 1e-9 * (1 + abs(floors[i]))] if floors[i] > -np.inf else some
                    exact = np.sum(x[some] * q[i], axis=1)
                    best = best_rows(exact, ids[some], top)
                    out.append((np.full(len(best), query_ids[i]), ids[some[best]], exact[best]))
        a, b, c = (np.concatenate(c) for c in zip(*out)) if out else ([], [], [])
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    return search


def nearest_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    top: int = TOP,
    query_every: int = QUERY_EVERY,
    sample_rows: int = SAMPLE,
    list_size: int = LIST_SIZE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` nearest found for every query.

    Queries are the rows whose id is divisible by ``query_every``; a query's own id is no candidate.
    It has fewer than ``top`` rows only if there are fewer candidates.
    Centres and the search ratio are fitted on at most ``sample_rows`` vectors (those with the smallest
    hashed ids), and the centres of a long list on a sample of that list; all vectors are indexed. ``score`` is the inner product of the original vectors in
    double precision; ties go to the smaller id. Rows repeated under one id count once. Zero and unusable
    vectors take no part, other columns are ignored, and an empty table gives no rows.
    """
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    whole = written(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = whole.agg(F.count("*"), F.sqrt(F.max(square))).first()
    result = "query_id bigint, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    drawn = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    sample = level(matrix(drawn.column("vector")), longest)
    graph = CentreGraph(fit_centres(sample, min(ceil(total / list_size), ceil(len(sample) / 8))))
    ratio = fit_ratio(graph, sample, top, target_recall)

    def index(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                lists = graph.lists_of(level(matrix(part.column("vector")), longest))
                yield pa.record_batch([part.column("vec_id"), part.column("vector"), pa.array(lists, pa.list_(pa.int32()))], names=["vec_id", "vector", "lists"])

    def choose(batches):
        enough = 2 * top + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                q = matrix(part.column("vector"))
                floors = score_floors(as_queries(q), sample, enough)
                reach = ratio * looks(floors)
                lists = pa.array([graph.filled(x, graph.near(x, r), held, COPIES * (top + 1)) for x, r in zip(as_queries(q), reach)], pa.list_(pa.int32()))
                least = pa.array(floors * np.sqrt(np.einsum("ij,ij->i", q, q)) * longest)
                yield pa.record_batch([part.column("vec_id"), part.column("vector"), lists, least], names=["vec_id", "vector", "lists", "least"])

    kind = whole.schema["vector"].dataType.simpleString()
    schema = f"vec_id bigint, vector {kind}, lists array<int>"
    listed = whole.mapInArrow(index, schema).select("vec_id", "vector", F.explode(F.col("lists").cast("array<string>")).alias("list"))
    stored = written(listed, "lists")
    held = np.zeros(len(graph.centres), np.int64)
    for r in stored.groupBy("list").count().collect():
        held[int(r["list"])] = r["count"]
    queries = whole.where(F.col("vec_id") % query_every == 0).mapInArrow(choose, f"{schema}, least double")
    queries = written(queries.withColumnRenamed("vec_id", "query_id"), "queries")

    def search(asked: DataFrame, stored_in: DataFrame) -> DataFrame:
        """The best of the lists named in ``asked``; several tasks share a long list."""
        parts = stored_in.groupBy("list").agg(F.ceil(F.count("*") / (4 * list_size)).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
        left = stored_in.join(parts, "list").withColumn("part", part).drop("parts")
        right = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        found = left.groupBy("list", "part").cogroup(right.groupBy("list", "part")).applyInArrow(_search(top), result)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        ranked = once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        return written(ranked.select("query_id", "rank", "vec_id", "score"), "found")

    placed = queries.select("query_id", "vector", "least", F.posexplode(F.col("lists").cast("array<string>")).alias("place", "list"))
    cells, placed = divide_lists(stored, placed, longest, list_size, ratio, COPIES * (top + 1))
    first = search(placed.withColumn("least", F.when(F.col("place") == 0, float("-inf")).otherwise(F.col("least"))).drop("place"), cells)
    full = first.where(F.col("rank") == top).select("query_id")
    short = written(queries.join(full, "query_id", "left_anti"), "short")
    if short.isEmpty():
        return first
    again = short.select("query_id", "vector", F.lit(float("-inf")).alias("least"), F.explode(F.col("lists").cast("array<string>")).alias("list"))
    second = search(again, stored.join(again.select("list").distinct(), "list", "left_semi"))
    return first.join(full, "query_id", "left_semi").union(second)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth embedding."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))
