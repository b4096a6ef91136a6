"""Near-duplicate groups by SimHash fingerprints, found with a self-join of their binary trie.

A text's fingerprint has a bit for every bit position that is set in more than half of its shingles'
hashes, so texts that share most shingles differ in few bits. Fingerprints are joined as a binary trie
with itself: pairs of nodes are walked down together, a pair's differing bits add up on the way, and a
pair is left as soon as they exceed the allowed distance. Only leaves that are close enough meet.

For a cluster, the trie is cut into independent parts. With at most ``d`` differing bits, two
fingerprints agree in at least one of ``d + 1`` stretches of their bits; ordering the bits so that this
stretch comes first puts both under one node. So there are ``d + 1`` tries, each cut below its first
stretch. A node with more than a task's share of the fingerprints is cut again in the same way over its
remaining bits, whatever the texts look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fuelyard.llm.graph import components, written
from fuelyard.sources.tables import read_table

DISTANCE = 3
WIDTH = 3
SEED = 42
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
LEAST_SHARE = 1024
ROWS_PER_TASK = 1 << 16


def shingle_hashes(text: bytes, width: int = WIDTH) -> Iterator[int]:
    """XXH64 of every run of ``width`` words, repeats included; of all words, if there are fewer."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words] if words else []
    return map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED))


def fingerprint(hashes: Iterator[int]) -> int:
    """The bits set in over half of the hashes; without hashes, zero."""
    ones, total = np.zeros(64, np.int64), 0
    while True:
        some = np.fromiter((h for _, h in zip(range(HASHES_AT_ONCE), hashes)), np.uint64)
        total += len(some)
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        if len(some) < HASHES_AT_ONCE:
            return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; A-Z count as lower case, null texts as empty."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                marks = [fingerprint(shingle_hashes(t or b"", width)) for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                yield pa.record_batch([part.column("doc_id"), pa.array(np.array(marks, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return named.mapInArrow(mark, "doc_id bigint, fingerprint bigint")


class Groups:
    """Groups of positions that grow as links are found; a group is its smallest position."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self._number()

    def _number(self) -> None:
        self.stretch = np.concatenate(([0], np.cumsum(self.of[1:] != self.of[:-1])))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while (up := self.of[self.of]).tobytes() != self.of.tobytes():
                self.of = up
        self._number()

    def hold(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether all positions from ``start`` to ``end`` are in one group."""
        return self.stretch[start] == self.stretch[end - 1]


def join_trie(values: np.ndarray, starts: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """The group of every value, where values of one section link at ``distance`` or fewer differing bits.

    Values are sorted and distinct within each section; ``starts`` has the first position of each. A node of
    the trie is a stretch of positions whose values agree in all bits above ``bit``.
    """
    groups = Groups(len(values))
    if not len(values):
        return groups.of
    ends = np.append(starts[1:], len(values))
    todo = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        bit, pairs = todo.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a, a_end, b, b_end, _ = pairs
        joined = groups.hold(a, a_end) & groups.hold(b, b_end) & (groups.of[a] == groups.of[b])
        a, a_end, b, b_end, apart = pairs[:, ~joined]
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        groups.link(x[near], y[near])
        a, a_end, b, b_end, apart = (v[~leaves] for v in (a, a_end, b, b_end, apart))
        if not len(a) or bit < 0:
            continue
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        itself = a == b
        below = np.concatenate(
            [
                np.stack([a, a_cut, b, b_cut, apart]),
                np.stack([a_cut, a_end, b_cut, b_end, apart]),
                np.stack([a, a_cut, b_cut, b_end, apart + 1]),
                np.stack([a_cut, a_end, b, b_cut, apart + 1])[:, ~itself],
            ],
            axis=1,
        )
        kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)
        todo.append((bit - 1, below[:, kept]))
    return groups.of


def _stretches(mask: int, parts: int) -> list[int]:
    """``mask`` with one more stretch of the bits outside it, for each of ``parts`` stretches."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cut(nodes: DataFrame, masks: list[int], parts: int) -> tuple[DataFrame, list[int]]:
    """Every fingerprint below each node that it has once ``parts`` more stretches can come first."""
    below = {m: _stretches(m, parts) for m in masks}
    options = F.create_map(*[x for m, more in below.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(v)) for v in more]))])
    cut = nodes.select("fingerprint", F.explode(options[F.col("mask")]).alias("mask"))
    node = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return cut.withColumn("node", node).distinct(), sorted({v for more in below.values() for v in more})


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``(a, b)`` links that connect all distinct fingerprints within ``distance`` bits of each other.

    Groups of close fingerprints come as stars around their smallest position, not as all their pairs.
    """
    spark = distinct.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest, masks, found = distinct.withColumn("mask", F.lit(0).cast("bigint")), [0], []
    while True:
        cut, masks = _cut(rest, masks, distance + 1)
        cut = written(cut, "trie-nodes")
        rows = cut.count()
        sizes = cut.groupBy("mask", "node").count()
        large = written(sizes.where(F.col("count") > max(LEAST_SHARE, ceil(rows / tasks))).drop("count"), "large-nodes")
        if large.isEmpty() or min(m.bit_count() for m in masks) >= 56:
            found.append(_joined(cut, rows, tasks, distance))
            break
        found.append(_joined(cut.join(large, ["mask", "node"], "left_anti"), rows, tasks, distance))
        rest = cut.join(large, ["mask", "node"], "left_semi")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _joined(nodes: DataFrame, rows: int, tasks: int, distance: int) -> DataFrame:
    """Links below each node; a task joins many small nodes at once."""

    def join(table: pa.Table) -> pa.Table:
        mask, node, value = (table.column(c).to_numpy().view(np.uint64) for c in ("mask", "node", "fingerprint"))
        order = np.lexsort((value, node, mask))
        mask, node, value = mask[order], node[order], value[order]
        first = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (node[1:] != node[:-1])))) if len(value) else np.empty(0, np.int64)
        group = join_trie(value, first, distance)
        linked = np.flatnonzero(group != np.arange(len(value)))
        return pa.table({"a": value[linked].view(np.int64), "b": value[group[linked]].view(np.int64)})

    buckets = max(tasks, ceil(rows / ROWS_PER_TASK))
    bucket = F.pmod(F.xxhash64("mask", "node"), F.lit(buckets)).alias("bucket")
    return nodes.select(bucket, "mask", "node", "fingerprint").groupBy("bucket").applyInArrow(join, "a bigint, b bigint")


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE, width: int = WIDTH
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row, the fingerprint as a signed 64-bit number.

    A component is the smallest id reachable over links of ``distance`` or fewer differing bits. Null, empty
    and blank texts have fingerprint zero and link like others; equal fingerprints always link, so
    repeated rows do too. A row without an id belongs to its component, but names it never; a component
    without any id has none. Other columns are ignored, and an empty table gives no rows.
    """
    marks = written(with_fingerprints(docs, id_col, text_col, width), "fingerprints")
    nodes = written(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("copies")), "distinct")
    labels = components(fingerprint_links(nodes.select("fingerprint"), distance))
    linked = nodes.join(labels, nodes["fingerprint"] == labels["node"], "left").select("fingerprint", "smallest", "copies", "component")
    shared = linked.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min("smallest").alias("first"))
    named = linked.join(shared, F.col("component") == F.col("of"), "left").select(
        F.col("fingerprint").alias("mark"), F.coalesce("first", "smallest").alias("named")
    ).where((F.col("copies") > 1) | F.col("first").isNotNull())
    joined = marks.join(written(named, "named"), F.col("fingerprint") == F.col("mark"), "left")
    return joined.select("doc_id", "fingerprint", F.coalesce("named", "doc_id").alias("component_id"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document of its near-duplicate class."""
    found = simhash_components(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
