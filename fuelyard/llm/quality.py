"""Text quality from compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts. A text like the good ones compresses better
with the good dictionary, a text like the bad ones with the other; the difference of the compressed
sizes, divided by the text's own size, tells them apart. A logistic curve fitted on labelled texts that
the dictionaries have not seen turns the difference into the probability of good quality.

Long texts are compressed in windows, so that the dictionaries count throughout and not only at the
start; the sizes of all windows add up and no part of a text is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fuelyard.llm.graph import written
from fuelyard.sources.tables import read_table

SAMPLE_PER_CLASS = 3000
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 128
WINDOW_BYTES = 2048
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries and the fitted curve; small and the same size for any corpus."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Scores texts in one process."""

    def __init__(self, model: QualityModel) -> None:
        kind = zstandard.DICT_TYPE_RAWCONTENT
        options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        dictionaries = [zstandard.ZstdCompressionDict(d, dict_type=kind) for d in (model.good, model.bad)]
        for d in dictionaries:
            d.precompute_compress(level=LEVEL)
        good, bad = (zstandard.ZstdCompressor(dict_data=d, **options) for d in dictionaries)
        self.pack = good.compress, bad.compress, zstandard.ZstdCompressor(**options).compress
        self.weights = np.array(model.weights)

    def features(self, text: str | None) -> tuple[float, ...]:
        """The normalised difference of the compressed sizes, its damped form, and the plain ratio."""
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return 1.0, 0.0, 0.0, 0.0
        good = bad = plain = 0
        for at in range(0, len(data), WINDOW_BYTES):
            part = data[at : at + WINDOW_BYTES]
            good, bad, plain = (n + len(pack(part)) for n, pack in zip((good, bad, plain), self.pack))
        gain = (bad - good) / len(data)
        return 1.0, 10 * gain, 10 * (bad - good) / (len(data) + 300), plain / len(data)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def _fit_curve(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, rows.T @ (p - labels) + ridge * weights)
    return tuple(weights.tolist())


def pieces(text: str, size: int) -> bytes:
    """About ``size`` bytes of a text, in short pieces from places all over it that a hash of the text chooses."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= size:
        return data
    each = min(size, PIECE_BYTES)
    draw = np.random.default_rng(crc32(data))
    starts = draw.integers(0, len(data) - each + 1, ceil(size / each))
    return b"\n".join(data[s : s + each] for s in sorted(starts.tolist()))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """A model from at most ``per_class`` labelled documents of either quality, none of them held out.

    The sample is the labelled ids with the smallest hashes, so it does not depend on row order. Half of them fill
    the dictionaries, each text with pieces from all over it; the curve is fitted on the other half, whole texts.
    Texts stay on the executors. Without two labelled documents of both qualities, one in each half, there is no
    model. Of rows that repeat an id, one text is used.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    ids = usable.select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    chosen = [ids.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_class) for q in (0, 1)]
    texts = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    half = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("teaches")
    found = written(texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("doc_id", "quality", half, "text"), "labelled-texts")
    counts = {(r["quality"], r["teaches"]): r["count"] for r in found.groupBy("quality", "teaches").count().collect()}
    if len(counts) < 4:
        return None

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pieces(t.as_py(), ceil(DICTIONARY_BYTES / counts[q.as_py(), True])) for q, t in zip(batch["quality"], batch["text"])]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(parts, pa.binary())], names=["doc_id", "quality", "piece"])

    taken = found.where("teaches").select("doc_id", F.col("quality").cast("int"), "text").mapInArrow(take, "doc_id long, quality int, piece binary")
    rows = taken.orderBy(order, "doc_id").collect()
    good, bad = (b"\n".join(bytes(r["piece"]) for r in rows if r["quality"] == q)[:DICTIONARY_BYTES] for q in (1, 0))
    blank = QualityModel(good, bad, (0.0,) * 4)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = blank.scorer()
        for batch in batches:
            features = pa.array([scorer.features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.record_batch([batch["quality"], features], names=["quality", "features"])

    measured = found.where("NOT teaches").select(F.col("quality").cast("int"), "text").mapInArrow(measure, "quality int, features array<double>").collect()
    weights = _fit_curve(np.array([r["features"] for r in measured]), np.array([float(r["quality"]) for r in measured]))
    return QualityModel(good, bad, weights)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality (0 to 1).

    Empty and null texts get the score of no evidence; without a model every score is 0.5. Repeated rows
    are scored each, a column named ``score`` is replaced, and an empty table gives no rows.
    """
    kept = docs.drop("score")
    if model is None:
        return kept.withColumn("score", F.lit(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())]))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
