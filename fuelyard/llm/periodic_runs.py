"""Periodic stretches of words in whole texts, found with string synchronising sets.

A run is a stretch of words that repeats itself with some period and cannot be extended. To find all runs
without trying every period at every word, each doubling scale ``t`` selects a few positions by hashes of the
``t`` words that follow: equal surroundings always select the same positions. Two selected positions with
equal contexts propose their distance as a period, and extending the match both ways gives the run.

Words that repeat with a much smaller period than the scale select no positions. Their regions are known from
the scales before, and where two such regions touch, the shifts that fit them together are proposed too.
Periods below the first scale come from comparing the words with themselves, shifted.

Many short texts are searched at once, parted by words that match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelyard.llm.shingles import mix

SHORTEST = 12
FIRST_SCALE = 4
WORDS_AT_ONCE = 1 << 18
PRIMES = (2147483629, 2147483587)
BASE = 1000003
_LAST = np.uint64((1 << 64) - 1)

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Matcher:
    """Fingerprints of any stretch of words, to tell how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.sums, self.powers = [], []
        for prime in map(np.uint64, PRIMES):
            powers = np.ones(1, np.uint64)
            step = np.uint64(BASE)
            while len(powers) <= self.n:
                powers = np.concatenate((powers, powers * step % prime))
                step = step * step % prime
            values = mix(words.astype(np.uint64) + np.uint64(1)) % prime
            self.powers.append(powers)
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers[: self.n] % prime))))

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` equal those from ``b``, where ``a <= b``."""
        equal = np.ones(len(a), bool)
        for prime, sums, powers in zip(map(np.uint64, PRIMES), self.sums, self.powers):
            left, right = (sums[a + length] - sums[a]) % prime, (sums[b + length] - sums[b]) % prime
            equal &= left * powers[b - a] % prime == right
        return equal

    def reach(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on, or before them, are equal."""
        low, high = np.zeros(len(a), np.int64), (self.n - b if forward else a.copy())
        while (low < high).any():
            half = (low + high + 1) // 2
            equal = self.same(a, b, half) if forward else self.same(a - half, b - half, half)
            low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
        return low


def _small_periods(words: np.ndarray, most: int) -> list[np.ndarray]:
    """Runs of every period up to ``most``, as rows of start, end and period."""
    found = []
    for q in range(1, min(most, len(words) // 2) + 1):
        at = np.flatnonzero(words[q:] == words[:-q])
        if len(at):
            breaks = np.flatnonzero(np.diff(at) > 1)
            start, last = at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]
            long = last - start + 1 >= q
            found.append(np.stack([start[long], last[long] + 1 + q, np.full(long.sum(), q)], axis=1))
    return found


def _distinct(runs: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and end."""
    every = np.concatenate([np.empty((0, 3), np.int64), *runs])
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    return every[np.concatenate(([True], (every[1:, :2] != every[:-1, :2]).any(axis=1)))[: len(every)]]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    full = -len(values) % width
    blocks = np.concatenate((values, np.full(full, _LAST))).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _selected(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising positions of a scale: where the least hash of ``scale + 1`` neighbours is at an end.

    ``names`` identify the ``scale`` words from each position on; ``periodic`` are runs of a period of at most a
    third of the scale, whose inner positions have no say.
    """
    hashes = mix(names ^ np.uint64(0xA24BAED4963EE407)) >> np.uint64(1)
    if len(periodic):
        inside = np.zeros(len(names) + 1, np.int64)
        np.add.at(inside, periodic[:, 0], 1)
        np.add.at(inside, periodic[:, 1] - scale + 1, -1)
        hashes[np.cumsum(inside[:-1]) > 0] = _LAST
    if len(hashes) <= scale:
        return np.empty(0, np.int64)
    least = _least(hashes, scale + 1)
    return np.flatnonzero((least != _LAST) & ((least == hashes[:-scale]) | (least == hashes[scale:])))


def _equal_contexts(contexts: np.ndarray, at: np.ndarray, nearest: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions with equal contexts, ``nearest`` to ``farthest`` words apart."""
    order = np.argsort(contexts[at], kind="stable")
    own, at = contexts[at][order], at[order]
    first = np.arange(len(at))
    for step in count(1):
        first = first[first + step < len(at)]
        first = first[(own[first + step] == own[first]) & (at[first + step] - at[first] <= farthest)]
        if not len(first):
            return
        apart = at[first + step] - at[first]
        yield at[first[apart >= nearest]], apart[apart >= nearest]


def _touching_regions(matcher: Matcher, periodic: np.ndarray, nearest: int, farthest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which two touching regions of the same small period repeat each other."""
    long = periodic[periodic[:, 1] - periodic[:, 0] >= nearest]
    pairs = np.flatnonzero((long[1:, 0] <= long[:-1, 1]) & (long[1:, 2] == long[:-1, 2]))
    for (a, a_end, p), (b, b_end, _) in zip(long[pairs].tolist(), long[pairs + 1].tolist()):
        shifts = np.arange(p)
        fit = np.flatnonzero(matcher.same(a + shifts, np.full(p, b), np.full(p, p)))
        if len(fit):
            periods = np.arange(nearest + (b - a - int(fit[0]) - nearest) % p, min(farthest, a_end - a, b_end - b) + 1, p)
            yield np.maximum(a, b - periods), periods


def all_runs(words: np.ndarray) -> np.ndarray:
    """All runs that hold their period at least twice, as rows of start, end and smallest period, in order.

    ``words`` are small numbers, equal for equal words. Stretches are compared by 62-bit fingerprints.
    """
    runs = _distinct(_small_periods(words, 3 * FIRST_SCALE - 2))
    names, matcher, scale = mix(words.astype(np.uint64)), None, 1
    while 2 * (3 * scale - 1) <= len(words):
        if scale >= FIRST_SCALE:
            nearest, farthest = 3 * scale - 1, 6 * scale - 2
            periodic = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
            at = _selected(names, scale, periodic)
            contexts = _doubled(names, scale)
            matcher = matcher or Matcher(words)
            proposed = [*_equal_contexts(contexts, at[at < len(contexts)], nearest, farthest), *_touching_regions(matcher, periodic, nearest, farthest)]
            if proposed:
                place, period = map(np.concatenate, zip(*proposed))
                start = place - matcher.reach(place, place + period, forward=False)
                end = place + period + matcher.reach(place, place + period, forward=True)
                runs = _distinct([runs, np.stack([start, end, period], axis=1)[end - start >= 2 * period]])
        names = _doubled(names, scale)
        scale *= 2
    return runs


def _doubled(names: np.ndarray, scale: int) -> np.ndarray:
    """Names of twice as many words, from the names of ``scale`` words."""
    return mix(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:] + np.uint64(scale))


def _of_texts(texts: list[list[bytes]], shortest: int) -> Iterator[np.ndarray]:
    """The runs of every text, from its first word."""
    numbers: dict[bytes, int] = {}
    fresh = count()
    parts = []
    for words in texts:
        parts.append(np.fromiter(map(numbers.setdefault, words, fresh), np.int64, len(words)))
        parts.append(np.array([next(fresh)]))
    runs = all_runs(np.concatenate(parts))
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    starts = np.cumsum([0, *(len(w) + 1 for w in texts)])
    bounds = np.searchsorted(runs[:, 0], starts)
    for i, start in enumerate(starts[:-1]):
        own = runs[bounds[i] : bounds[i + 1]] - [start, start, 0]
        yield own[np.lexsort((own[:, 2], own[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that a run repeats, joined by blanks."""
    if len(runs):
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every row: its runs and its text without their repetitions.

    A run has at least ``shortest`` words and twice its smallest period; ``runs`` lists start (from word 0),
    length and period by start, then period. ``collapsed`` joins by blanks the words that no run holds beyond its
    first period. Words are parted by blanks and control white space and compared exactly. Null, empty and
    blank texts have no runs and an empty ``collapsed``; repeated rows and rows without an id are treated like
    any other, other columns are ignored, and an empty table gives no rows.
    """

    def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = list(_of_texts(texts, shortest))
        rows = np.concatenate(runs)
        parts = [rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2]]
        listed = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs)]).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(p, pa.int64()) for p in parts], names=["start", "length", "period"]),
        )
        return pa.record_batch([pa.array(ids, pa.int64()), listed, pa.array(map(_collapsed, texts, runs), pa.string())], names=["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                    words = (text or b"").split()
                    if texts and size + len(words) > WORDS_AT_ONCE:
                        yield found(ids, texts)
                        ids, texts, size = [], [], 0
                    ids.append(doc_id)
                    texts.append(words)
                    size += len(words) + 1
        if texts:
            yield found(ids, texts)

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return named.mapInArrow(search, f"doc_id bigint, runs {_RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest one, and digests of all runs and of the text without repetitions.

    Of equally long runs the one that starts first counts, then the one with the smaller period. The digest of
    the runs is over lines of ``start,length,period``.
    """
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.shortness) div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
