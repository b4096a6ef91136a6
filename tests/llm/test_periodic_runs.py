"""Runs found with synchronising sets against every stretch and period tried in turn."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fuelyard.llm.periodic_runs import all_runs, periodic_runs, run_digests


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """All maximal stretches with their smallest period that hold it twice: start, end, period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def fibonacci(n: int) -> list[int]:
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def hard_texts() -> list[list[int]]:
    """Invented word numbers that are rich in nested, touching and barely repeated periods."""
    rng = np.random.default_rng(1)
    texts = [[0] * 150, [0, 1] * 80, fibonacci(400), [int(i).bit_count() % 2 for i in range(400)]]
    for m in range(3, 60, 7):
        texts += [([0, 1] * m + [0]) * 2, [0, 1] * m + [1, 0] * m, ([0, 0, 1] * m + [0]) * 3 + [0, 1] * m, [0] * m + [1] + [0] * m + [1] + [0] * (m // 2)]
    for letters in (2, 3, 8, 40):
        for n in (12, 60, 300):
            texts += [rng.integers(0, letters, n).tolist() for _ in range(12)]
            for _ in range(12):
                period = rng.integers(0, letters, rng.integers(1, n // 2)).tolist()
                texts.append((rng.integers(0, letters, 5).tolist() + period * 9)[:n] + rng.integers(0, letters, 9).tolist())
    return texts


def test_every_run_is_found():
    for text in hard_texts():
        assert [tuple(r) for r in all_runs(np.array(text)).tolist()] == slow_runs(text), text


@pytest.mark.parametrize("seed", range(3))
def test_repeats_within_repeats(seed):
    rng = np.random.default_rng(seed)
    for _ in range(150):
        text = rng.integers(0, 2, 3).tolist()
        while len(text) < 250:
            at = rng.integers(0, len(text), 2)
            text = text + text[min(at) : max(at) + 1] * int(rng.integers(1, 5)) + rng.integers(0, 2, rng.integers(0, 2)).tolist()
        assert [tuple(r) for r in all_runs(np.array(text)).tolist()] == slow_runs(text), text


def slow_digests(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = sorted((a, b - a, q) for a, b, q in slow_runs(words) if b - a >= 12)
    dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
    kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
    lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()
    top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    best = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
    return len(runs), *best, hashlib.sha256(lines).hexdigest(), hashlib.sha256(kept).hexdigest()


def digests_of(df) -> dict:
    return {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256) for r in df.collect()}


def test_digests_of_odd_rows(spark):
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "É b c d e f " * 2, "A a " * 6, "x " * 12 + "y " * 12, " ".join("abcdefg" * 3), "one two"]
    rows = [(i, t, [1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs array<int>").repartition(3)
    assert digests_of(run_digests(docs)) == {i: slow_digests(t) for i, t in enumerate(texts)}
    assert run_digests(docs.limit(0)).count() == 0


def test_very_long_texts_and_repeated_rows(spark):
    line = " ".join(f"w{i}" for i in range(70_000))
    docs = spark.createDataFrame([(1, f"{line} {line} tail"), (1, f"{line} {line} tail"), (None, "w " * 600_000), (3, line)], "doc_id bigint, text string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], len(r.collapsed.split())) for r in periodic_runs(docs).collect()), key=str)
    assert got == [(1, [(0, 140_000, 70_000)], 70_001)] * 2 + [(3, [], 70_000), (None, [(0, 600_000, 1)], 1)]


def test_documents_against_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 6000")
    want = {r.doc_id: slow_digests(r.text) for r in docs.select("doc_id", "text").collect()}
    assert digests_of(run_digests(docs)) == want
