"""Packing token sequences into training windows by large-item matching and best fit.

Every document becomes its token ids and an end token. Only documents longer than a window are cut,
into full windows and one shorter first piece. Pieces longer than a third of a window fit at most
twice, so they are matched greedily, each with the largest partner that still fits, which is the
best possible for such sizes; smaller pieces then go where they leave the smallest gap.

The plan depends only on how many pieces have each length, at most one count per length up to the
window. It is made from that histogram, whatever the number of documents, and describes runs of
equal windows; the pieces are then numbered within their length and find their place by range.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.llm.numbering import numbered
from fuelyard.llm.tokens import default_folder, encoder
from fuelyard.sources.tables import read_table

WINDOW = 2048
END_ID = 0

_PLAN = "size int, from_rank bigint, to_rank bigint, first_sequence bigint, per_sequence int, first_offset int"


class _Windows:
    """Runs of equally filled windows by the gap they leave, and where each run of pieces goes."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.gaps: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.opened = 0
        self.ranks: dict[int, int] = {}
        self.plan: list[tuple[int, int, int, int, int, int]] = []

    def _keep(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.runs:
                insort(self.gaps, gap)
            self.runs.setdefault(gap, []).append((first, count))

    def _take(self, gap: int) -> tuple[int, int]:
        run = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap]
            self.gaps.remove(gap)
        return run

    def _place(self, size: int, gap: int, first: int, count: int, each: int) -> None:
        rank = self.ranks.get(size, 0)
        self.ranks[size] = rank + count * each
        self.plan.append((size, rank, rank + count * each, first, each, self.capacity - gap))
        self._keep(gap - size * each, first, count)

    def open(self, size: int, count: int, each: int = 1) -> None:
        """New windows, each with ``each`` pieces of a size."""
        if count:
            self._place(size, self.capacity, self.opened, count, each)
            self.opened += count

    def fit(self, size: int, count: int, at_most: int) -> int:
        """Puts pieces where they leave the smallest gap; returns how many are left over."""
        while count and (at := bisect_left(self.gaps, size)) < len(self.gaps):
            gap = self.gaps[at]
            first, windows = self._take(gap)
            each = min(gap // size, at_most)
            if count < each:
                each, used = count, 1
            else:
                used = min(windows, count // each)
            self._keep(gap, first + used, windows - used)
            self._place(size, gap, first, used, each)
            count -= used * each
        return count


def packing_plan(histogram: dict[int, int], capacity: int = WINDOW) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as runs ``(size, from_rank, to_rank, first_sequence, per_sequence, first_offset)``."""
    windows = _Windows(capacity)
    large = {s: n for s, n in histogram.items() if 3 * s > capacity and n}
    sizes = sorted(large)
    while sizes:
        size = sizes[-1]
        partner = bisect_left(sizes, capacity - size + 1) - 1
        if partner < 0:
            windows.open(size, large[size])
            sizes.pop()
        elif sizes[partner] == size:
            windows.open(size, large[size] // 2, 2)
            large[size] %= 2
            if large[size] and partner == 0:
                windows.open(size, 1)
                large[size] = 0
            elif large[size]:
                other = sizes[partner - 1]
                windows.open(size, 1)
                windows.fit(other, 1, 1)
                large[size], large[other] = 0, large[other] - 1
                if not large[other]:
                    sizes.pop(partner - 1)
            sizes.pop()
        else:
            other, pairs = sizes[partner], min(large[size], large[sizes[partner]])
            first = windows.opened
            windows.open(size, pairs)
            windows._take(capacity - size) if capacity > size else None
            windows._place(other, capacity - size, first, pairs, 1)
            for s in (size, other):
                large[s] -= pairs
                if not large[s]:
                    sizes.remove(s)
    for size in sorted((s for s in histogram if 3 * s <= capacity), reverse=True):
        left = windows.fit(size, histogram[size], capacity)
        each = capacity // size
        windows.open(size, left // each, each)
        if left % each:
            windows.open(size, 1, left % each)
    return windows.plan


def _pieces(folder: str, window: int, end_id: int, keep_ids: bool):
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc, text in zip(part.column("doc").to_pylist(), part.column("text")):
                    ids = encode(text.as_py()) + end
                    total = len(ids) // 4
                    begin, stop = 0, total % window or window
                    piece = 0
                    while begin < total:
                        some = ids[4 * begin : 4 * stop]
                        rows.append((doc, piece, begin, stop - begin, zlib.crc32(some), some if keep_ids else None))
                        begin, stop, piece = stop, stop + window, piece + 1
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "piece", "start", "length", "ids_crc32", "ids"])

    return cut


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
    tokenizer_dir: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """Every piece of every document with its sequence and the offset there.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, with ``keep_ids``, the
    piece's ``ids`` as little-endian unsigned 32-bit integers. Sequences hold at most ``window`` tokens;
    offsets have no gaps. A null or empty text is its end token alone, repeated rows are packed each on
    their own, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    cut = _pieces(tokenizer_dir or default_folder(), window, end_id, keep_ids)
    pieces = written(named.mapInArrow(cut, "doc bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(histogram, window), _PLAN)
    ranked = numbered(pieces, "length", [F.col("doc"), F.col("piece"), F.col("ids_crc32")], "rank")
    at = F.col("rank") - F.col("from_rank")
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    return placed.select(
        F.col("doc").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(at, F.col("per_sequence")) * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def packed_sequences(docs: DataFrame, **options) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every window, ready for training."""
    pieces = pack_documents(docs, keep_ids=True, **options)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda out, part: F.concat(out, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
