"""Ranked full-text search of a set of items over all documents, exact, with short lists summed first.

For an item, every term has a list of the documents that hold it. Rare terms have short lists and most of the
score; common terms have long lists and little of it. So the short lists are read term at a time and summed
into accumulators, which then serve as one more list with a known largest score. The documents of this list
and of the long ones are taken up in order, and a long list is only looked into for documents that can
still reach the item's best ones: lists whose largest scores together stay below the score of the last of the
best are skipped over. No document is left out that could rank.

The corpus is indexed in blocks of documents that carry their own lists, so a search reads blocks one by one
in parallel, and only the best rows of each task meet. Items are searched in passes of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.sources.tables import read_table

TOP = 20
BLOCK_DOCUMENTS = 1 << 14
BLOCK_POSTINGS = 1 << 22
PASS_BYTES = 8 << 20
SHORT_SHARE = 1 / 16
UNIT = 1_000_000_000

# Bytes of terms: digits, letters (A-Z as a-z) and everything beyond ASCII; all others separate terms.
_TERM_BYTES = re.sub(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())

_INDEX = "terms array<int>, counts array<int>, n_docs bigint, n_terms bigint, ids binary, lengths binary, docs binary, times binary"
_FOUND = "item_id bigint, doc_id bigint, score bigint"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class Item(NamedTuple):
    """A searched item: its distinct terms by number, each with its number of repeats."""

    item_id: int
    terms: np.ndarray
    repeats: np.ndarray


def _pack(x: np.ndarray) -> bytes:
    return x.astype(np.min_scalar_type(int(x.max()) if len(x) else 0)).tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size if size else 1}").astype(np.int64)


def _index_blocks(numbers: dict[bytes, int]):
    """Batches of documents to index rows: the lists of the known terms, for each block of documents."""

    def block(ids: list[int], lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term, times = np.concatenate(found).T if found else np.empty((2, 0), np.int64)
        order = np.argsort(term, kind="stable")
        own, counts = np.unique(term, return_counts=True)
        row = [own.astype(np.int32), counts.astype(np.int32), sum(n > 0 for n in lengths), sum(lengths), np.array(ids, np.int64).tobytes(),
               _pack(np.array(lengths)), _pack(doc[order]), _pack(times[order])]
        kinds = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in _INDEX.split(", ")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, postings = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                    words = terms(text or b"")
                    own = np.array([(numbers[t], n) for t, n in Counter(words).items() if t in numbers], np.int64).reshape(-1, 2)
                    ids.append(doc_id)
                    lengths.append(len(words))
                    found.append(own)
                    postings += len(own)
                    if len(ids) >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                        yield block(ids, lengths, found)
                        ids, lengths, found, postings = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return index


def _summed(docs: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document once, in order, with the sum of its scores."""
    if not len(docs):
        return docs, scores
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))
    return docs[first], np.add.reduceat(scores[order], first)


class Block:
    """The lists of a block of documents, with the score of each entry before its term's weight."""

    def __init__(self, row: dict, n_terms: int, documents: int, length: int):
        own, counts = np.array(row["terms"], np.int64), np.array(row["counts"], np.int64)
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.size = np.zeros(n_terms, np.int64)
        self.start = np.zeros(n_terms, np.int64)
        self.most = np.zeros(n_terms, np.int64)
        self.size[own] = counts
        self.start[own] = np.cumsum(counts) - counts
        total = int(counts.sum())
        self.docs, times = _unpack(row["docs"], total), _unpack(row["times"], total)
        norm = 75 + 25 * _unpack(row["lengths"], len(self.ids)) * documents // max(length, 1)
        self.scores = UNIT * times // (1000 * times + 12 * norm[self.docs])
        if total:
            self.most[own] = np.maximum.reduceat(self.scores, self.start[own])

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.start[term], self.start[term] + self.size[term])
        return self.docs[at], self.scores[at]

    def best(self, item: Item, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, scores)`` of all that may be among the item's ``top``, given that ``least`` must be reached."""
        held = (self.size[item.terms] > 0) & (weights[item.terms] > 0)
        own, factor = item.terms[held], (weights[item.terms] * item.repeats)[held]
        short = self.size[own] <= SHORT_SHARE * len(self.ids)
        lists = [(d, s * w) for t, w in zip(own[short], factor[short]) for d, s in [self.list_of(t)]]
        docs, scores = _summed(*map(np.concatenate, zip(*lists))) if lists else (np.empty(0, np.int64),) * 2
        if len(scores) >= top:
            least = max(least, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
        long = [(int(self.most[t] * w), t, w) for t, w in zip(own[~short], factor[~short])]
        bounds = sorted([*long, (int(scores.max()), -1, 1)] if len(scores) else long, key=lambda x: x[0])
        reach = np.cumsum([b for b, _, _ in bounds])
        skipped = int(np.searchsorted(reach, least, side="left"))
        taken = [(docs, scores) if t < 0 else (d, s * w) for _, t, w in bounds[skipped:] for d, s in [self.list_of(max(t, 0))]]
        if not taken:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        found, total = _summed(*map(np.concatenate, zip(*taken)))
        for at in range(skipped - 1, -1, -1):
            able = total + reach[at] >= least
            found, total = found[able], total[able]
            _, t, w = bounds[at]
            others, more = (docs, scores) if t < 0 else self.list_of(t)
            place = np.minimum(np.searchsorted(others, found), len(others) - 1)
            total = total + np.where(others[place] == found, more[place] * w, 0)
        able = total >= max(least, 1)
        return self.ids[found[able]], total[able]


def _search_blocks(items: list[Item], weights: np.ndarray, documents: int, length: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
        for batch in batches:
            for at in range(batch.num_rows):
                block = Block(batch.slice(at, 1).to_pylist()[0], len(weights), documents, length)
                for i, item in enumerate(items):
                    ids, scores = best[i]
                    more = block.best(item, weights, top, int(scores[-1]) if len(scores) == top else 0)
                    if len(more[0]):
                        ids, scores = np.concatenate((ids, more[0])), np.concatenate((scores, more[1]))
                        first = np.lexsort((ids, -scores))[:top]
                        best[i] = ids[first], scores[first]
        columns = [np.repeat([i.item_id for i in items], [len(b[0]) for b in best]), *map(np.concatenate, zip(*best))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return search


def _passes(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items in passes whose texts fit in memory together."""
    held, size = [], 0
    for row in items.toLocalIterator():
        text = (row["text"] or "").encode()
        if held and size + len(text) > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((row["item_id"], text))
        size += len(text)
    if held:
        yield held


def _search(docs: DataFrame, items: list[tuple[int, bytes]], top: int) -> DataFrame:
    counted = [(item_id, Counter(terms(text))) for item_id, text in items]
    numbers = {t: n for n, t in enumerate(dict.fromkeys(t for _, own in counted for t in own))}
    listed = [Item(i, np.array([numbers[t] for t in own], np.int64), np.array([*own.values()], np.int64)) for i, own in counted if own]
    index = written(docs.mapInArrow(_index_blocks(numbers), _INDEX), "lexical-index")
    sums = index.agg(F.sum("n_docs").alias("documents"), F.sum("n_terms").alias("length")).first()
    documents, length = sums["documents"] or 0, sums["length"] or 0
    holding = np.zeros(len(numbers), np.int64)
    entries = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("e")).groupBy("e.terms").agg(F.sum("e.counts").alias("holding"))
    for row in entries.collect():
        holding[row["terms"]] = row["holding"]
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    if not listed:
        return docs.sparkSession.createDataFrame([], _FOUND)
    return index.mapInArrow(_search_blocks(listed, weights, documents, length, top), _FOUND)


def ranked_matches(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id", item_text: str = "text", top: int = TOP
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents with the highest score above 0 for every item.

    A term counts more the fewer documents hold it and the more often a document repeats it, less so in long
    documents; repeated terms of an item count again. Equal scores go to the smaller id, and with fewer
    matches all are returned. Null and empty texts match nothing. Documents or items without an id take no
    part; an item id on several rows stands for the first of their texts in order, while documents that
    share an id are ranked each. Other columns are ignored, and an empty table gives no rows.
    """
    corpus = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(doc_text).cast("string").alias("text")).where("doc_id IS NOT NULL")
    asked = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).cast("string").alias("text")).where("item_id IS NOT NULL")
    asked = asked.groupBy("item_id").agg(F.min("text").alias("text"))
    found = [_search(corpus, some, top) for some in _passes(asked)]
    every = reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _FOUND)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
