"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from fuelyard.llm.jaccard_join import _meetings, jaccard_components


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(rows: list[tuple]) -> dict:
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[find(i)] = find(j)
    least: dict[int, int] = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)}


def invented_corpus(seed: int) -> list[tuple]:
    """Made-up texts: chains and groups of edited copies, a passage many share, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(30)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three four five", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 120, 300]))]
        texts.append(" ".join(base))
        chain = base
        for _ in range(rng.randrange(12)):
            chain = list(chain if rng.random() < 0.5 else base)
            for _ in range(rng.randrange(1, 1 + max(2, len(base) // 60))):
                chain[rng.randrange(len(chain))] = rng.choice(words)
            texts.append("  ".join(chain))
    for _ in range(40):
        own = [rng.choice(words) for _ in range(rng.choice([3, 20, 60]))]
        texts.append("\n".join(own + passage))
    texts += rng.sample(texts, 15)
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_classes_match_all_pairs(spark):
    for seed in (1, 2):
        rows = invented_corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
        assert got == brute_force(rows)


def test_a_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(5)
    base = [f"v{i}" for i in range(200)]
    rows = []
    for i in range(2500):
        copy = list(base)
        copy[rng.randrange(200)] = f"edit{i}"
        copy[rng.randrange(200)] = f"other{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in jaccard_components(docs).collect()} == {0}


def test_unlike_texts_that_share_a_line_are_not_compared(spark):
    short = [(1, 1, 20, 13, True, 1), (1, 2, 21, 13, True, 2)]
    long = [(1, i, 350, 13, False, i) for i in range(3, 3000)]
    members = spark.createDataFrame(short + long, "pivot long, set_id long, n long, held long, at_home boolean, component long")
    assert {r.set_id for r in _meetings(members, 80).collect()} == {1, 2}


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_components(empty).count() == 0
    rows = [(1, "a b c d e f", 9, "x"), (2, "a b c d e f", 8, "y"), (2, "a b c d e f", 8, "y"), (None, "q", 7, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n bigint, set_id string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard_components(docs).collect())
    assert got == [(0, 1, 0), (1, 2, 1), (2, 2, 1), (2, 2, 1)]
