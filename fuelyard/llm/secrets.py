"""Secrets in whole texts: named credentials, access keys, hex strings and token-inefficient strings.

A vocabulary trained on natural text needs few tokens for words, names and paths, but about one token
for every one or two characters of a random string. Long unbroken strings with few characters per
token are therefore reported as ``random``, unless they are known digests or identifiers (hex of a
usual digest length, UUIDs, numbers), which look random without being secret.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelyard.llm.tokens import default_folder, encoding
from fuelyard.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(
    r"[0-9_=+/-]+|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
)
# Hex of a usual digest length that stands within a longer string.
DIGEST = re.compile(r"(?<![0-9a-fA-F])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})(?![0-9a-fA-F])")
MIN_RANDOM = 20
MIN_ASSIGNED, MIN_ACCESS = 12, 18
CHARS_PER_TOKEN = 2.0


class Span(NamedTuple):
    """A finding in code points, the end exclusive; ``value_start`` is where the secret itself begins."""

    start: int
    kind: int
    end: int
    value_start: int


def find_secrets(text: str, folder: str, chars_per_token: float = CHARS_PER_TOKEN) -> list[Span]:
    """All findings of a text by start, then kind.

    A string is ``random`` as a whole, also around a hex string in it, but not where a named credential or an
    access key was found already.
    """
    found = []
    if ASSIGN_HINT.search(text):
        found = [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found.sort()
    starts = [s.start for s in found]
    ends = list(accumulate((s.end for s in found), max))
    found += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    for m in UNBROKEN.finditer(text):
        word = m[0]
        before = bisect_left(starts, m.end())
        if IDENTIFIER.fullmatch(word) or before and ends[before - 1] > m.start():
            continue
        rest = DIGEST.sub("", word)
        if len(rest) >= MIN_RANDOM and len(rest) < chars_per_token * len(encoding(folder).encode_ordinary(rest)):
            found.append(Span(m.start(), 3, m.end(), m.start()))
    return sorted(found)


def scan_secrets(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None, keep_known: bool = True) -> DataFrame:
    """``docs`` with ``secrets`` and ``redacted``.

    ``secrets`` lists ``(kind, start, end)`` by start, in code points; ``redacted`` is the text with the
    secret part of every finding replaced by ``[secret]``. With ``keep_known``, hex strings that are digests
    or identifiers by their form stay, which also spares card numbers. Null and empty texts have no secrets (a null text stays null). Repeated rows are scanned
    each, columns with the names of the new ones are replaced, and an empty table gives no rows.
    """
    folder = tokenizer_dir or default_folder()
    kept = docs.drop("secrets", "redacted")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                listed, clean = [], []
                for value in part.column(text_col):
                    text = value.as_py()
                    spans = find_secrets(text or "", folder)
                    listed.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans])
                    clean.append(redact(text, spans, keep_known) if spans else text)
                columns = [*part.columns, pa.array(listed, kind), pa.array(clean, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "secrets", "redacted"])

    found = "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted string"
    return kept.mapInArrow(scan, StructType([*kept.schema, *StructType.fromDDL(found)]))


def redact(text: str, spans: list[Span], keep_known: bool = True, mask: str = "[secret]") -> str:
    """The text with every secret masked; with ``keep_known``, digests and identifiers on their own stay."""
    parts, end = [], 0
    for s in sorted(spans, key=lambda s: s.value_start):
        if keep_known and s.kind == 2 and IDENTIFIER.fullmatch(text[s.start : s.end]) or s.end <= end:
            continue
        if s.value_start >= end:
            parts += [text[end : s.value_start], mask]
        end = s.end
    return "".join(parts) + text[end:]


def secret_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where, as text and digest."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
