"""Packing: the plan against its rules, and a round trip through the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fuelyard.llm.packing import pack_documents, packed_sequences, packing_plan
from fuelyard.llm.tokens import TextEncoder, default_folder

TEXTS = [None, "", " ", "  two  blanks ", "It's fine, isn't it?\n\nYes.", "a\tb \n c", "tail ", "<|endoftext|> spelled out", "Ünï cödé 𝔘 ½ ² x"]


def reference_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(default_folder(), "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_the_full_tokenizer(sf0001):
    import pyarrow.parquet as pq

    encoder = TextEncoder(default_folder())
    texts = TEXTS + pq.read_table(f"{sf0001}/documents.parquet", columns=["text"])["text"].to_pylist()
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference_ids(text)


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once_without_overlap(seed):
    rng = random.Random(seed)
    histogram = {s: rng.choice([1, 2, 3, 50]) for s in rng.sample(range(1, 101), rng.randrange(1, 60))}
    filled: dict[int, list] = defaultdict(list)
    placed: dict[int, int] = defaultdict(int)
    for size, low, high, first, each, offset in packing_plan(histogram, 100):
        assert low == placed[size]
        placed[size] = high
        for r in range(high - low):
            filled[first + r // each].append((offset + r % each * size, size))
    assert dict(placed) == histogram
    for parts in filled.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 100
    total = sum(s * n for s, n in histogram.items())
    large = sum(n for s, n in histogram.items() if 2 * s > 100)
    assert len(filled) <= 1.25 * max(total / 100, large) + 2


def test_round_trip(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(90, "word and more " * 1700), (91, "x" * 50), (91, "x" * 50)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id bigint, text string, length string, rank int")
    pieces = pack_documents(docs, window=64, keep_ids=True).collect()
    by_doc = defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length <= 256
        by_doc[p.doc_id].append(p)
    for doc, text in rows:
        ids = reference_ids(text) + [0]
        parts = sorted(by_doc[doc], key=lambda p: p.piece)
        joined = np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts]).tolist()
        assert joined == ids * (2 if doc == 91 else 1)
        if len(ids) <= 64 and doc != 91:
            assert len(parts) == 1
    windows = {r.sequence_id: r.ids for r in packed_sequences(docs, window=64).collect()}
    assert sum(map(len, windows.values())) == sum(4 * p.length for p in pieces)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
