"""SimHash fingerprints and their trie join against brute force over all pairs."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fuelyard.llm.simhash import fingerprint_links, join_trie, simhash_classes, simhash_components


def slow_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate({ord(c): c.lower() for c in string.ascii_uppercase})
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(marks: list[int], distance: int) -> list[int]:
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def close_marks(rng: np.random.Generator, n: int, flips: int) -> list[int]:
    """Invented fingerprints around a few centres, so that many lie near the allowed distance."""
    centres = [int(x) for x in rng.integers(0, 1 << 63, 6)]
    marks = {0, (1 << 64) - 1}
    while len(marks) < n:
        m = centres[rng.integers(len(centres))]
        for b in rng.integers(0, 64, rng.integers(flips)):
            m ^= 1 << int(b)
        marks.add(m)
    return sorted(marks)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_trie_join_finds_every_group(distance):
    rng = np.random.default_rng(distance)
    for flips in (3, 6, 12):
        marks = close_marks(rng, 250, flips)
        assert join_trie(np.array(marks, np.uint64), np.array([0]), distance).tolist() == slow_groups(marks, distance)


def test_sections_do_not_link():
    marks = np.array([1, 2, 1, 2], np.uint64)
    assert join_trie(marks, np.array([0, 2])).tolist() == [0, 0, 2, 2]


def test_large_nodes_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("fuelyard.llm.simhash.LEAST_SHARE", 20)
    marks = close_marks(np.random.default_rng(9), 900, 7)
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint")).collect()
    at = {m: i for i, m in enumerate(signed)}
    group = list(range(len(marks)))
    for a, b in ((at[r.a], at[r.b]) for r in links):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == slow_groups(marks, 3)


def test_components_of_odd_rows(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(200_000))
    texts = [None, "", " \t\n", "One", "one", "ONE two", "É é", "a b c d e", long_text, long_text + " more", "x y z " * 40, "x y z " * 41]
    rows = [(i + 5, t, "same") for i, t in enumerate(texts)] + [(5, None, "same"), (None, "ONE two", "same"), (None, "no id", "same")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string").repartition(3)
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash_components(docs).collect()), key=str)
    marks = [slow_fingerprint(t) for _, t, _ in rows]
    group = slow_groups(marks, 3)
    ids = [min((r[0] for r, g in zip(rows, group) if g == own and r[0] is not None), default=None) for own in group]
    want = [(r[0], m - (1 << 64) if m >> 63 else m, c) for r, m, c in zip(rows, marks, ids)]
    assert got == sorted(want, key=str)
    assert simhash_components(docs.limit(0)).count() == 0


def test_documents_against_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    marks = [slow_fingerprint(r.text) for r in rows]
    group = slow_groups(marks, 3)
    want = {r.doc_id: (f"{m:016x}", rows[g].doc_id) for r, m, g in zip(rows, marks, group)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_classes(spark, sf0001).collect()} == want
