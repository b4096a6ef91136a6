"""Ranked lexical search against scores computed for every pair of item and document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from fuelyard.llm.lexical_search import benchmark_matches, ranked_matches


def slow_terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def slow_ranking(docs: list[tuple], items: list[tuple], top: int = 20) -> list[tuple]:
    held = [(doc_id, Counter(slow_terms(text))) for doc_id, text in docs]
    documents, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, own in held:
            m = 100 - 25 + (25 * own.total() * documents) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
                for t in slow_terms(text) if t in own
            )
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def rows_of(df) -> list[tuple]:
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in df.collect())


def invented_texts(n: int, rng: np.random.Generator) -> list[str]:
    """Texts over words of very uneven frequency, some of them copies."""
    words = np.array([f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "0x1f", "A_b"])
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 90), p=odds / odds.sum())) for _ in range(n)]
    texts[10:40] = [texts[9]] * 30
    return texts


def test_every_block_and_item_agrees_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fuelyard.llm.lexical_search.PASS_BYTES", 2000)
    rng = np.random.default_rng(4)
    docs = [*enumerate(invented_texts(1500, rng)), (5000, None), (5001, ""), (5002, " .,;-\n"), (5003, "w299 " * 30_000)]
    items = [*enumerate(invented_texts(60, rng)), (70, None), (71, ""), (72, "w0 w0 w0 w299"), (73, "unseen"), (74, "w0")]
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, rank int")
    got = rows_of(ranked_matches(left, right))
    assert got == slow_ranking(docs, items)
    assert len({r[0] for r in got}) > 50


def test_small_blocks_raise_the_bar_for_later_ones(spark):
    from fuelyard.llm.lexical_search import Block, Item, _index_blocks, terms
    import pyarrow as pa

    rng = np.random.default_rng(5)
    texts = invented_texts(800, rng)
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for x in texts for t in terms(x.encode())))}
    batch = pa.record_batch([pa.array(range(800), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    row = next(_index_blocks(numbers)(iter([batch]))).to_pylist()[0]
    block = Block(row, len(numbers), 800, sum(len(terms(x.encode())) for x in texts))
    weights = np.arange(1, len(numbers) + 1)
    for text in texts[:40]:
        own = Counter(terms(text.encode()))
        item = Item(0, np.array([numbers[t] for t in own]), np.array([*own.values()]))
        every = dict(zip(*(x.tolist() for x in block.best(item, weights, 800, 0))))
        for least in (1, int(np.median([*every.values()])), max(every.values())):
            some = dict(zip(*(x.tolist() for x in block.best(item, weights, 5, least))))
            best = sorted(every.items(), key=lambda x: (-x[1], x[0]))[:5]
            assert some.items() <= every.items()
            assert {d: s for d, s in best if s >= least}.items() <= some.items()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "a")], "item_id bigint, text string")
    assert rows_of(ranked_matches(docs, items)) == slow_ranking([(1, "a b"), (1, "a b"), (2, "c")], [(1, "a")])
    assert ranked_matches(docs.limit(0), items).count() == 0
    assert ranked_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_against_brute_force(spark, sf0001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert rows_of(benchmark_matches(spark, sf0001)) == slow_ranking(docs, items)
