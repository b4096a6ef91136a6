"""A training corpus from raw documents: good quality, no near copies, no secrets, mixed and packed.

Every stage reads what the one before it kept and returns the columns of ``documents``; the last one
returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.llm.jaccard_join import BROADCAST_BYTES, jaccard_components
from fuelyard.llm.mixing import mixing_rates, repeat_by_rate
from fuelyard.llm.packing import pack_documents
from fuelyard.llm.quality import THRESHOLD, score_quality, train_quality
from fuelyard.llm.secrets import scan_secrets
from fuelyard.sources.tables import read_table


def kept_apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """The stage's rows with the columns of ``docs``; own columns that are named like the stage's keep their values."""
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    rows = stage(docs.withColumnsRenamed(own)).select(*(own.get(c, c) for c in docs.columns))
    return rows.withColumnsRenamed({new: c for c, new in own.items()})


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    Null and empty texts have a score like any other, repeated rows share theirs, and without labels all stay.
    """
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return kept_apart(docs, lambda d: score_quality(d, model).where(F.col("score") >= THRESHOLD), "score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of every near-duplicate class; texts decide, whatever ids the rows have.

    Every row gets a number of its own in a written table, so that each later read sees the same numbers.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    classes = jaccard_components(rows, id_col="_row")
    extra = written(classes.where("_row <> component_id").select("_row"), "extra")
    listed = F.broadcast(extra) if extra.count() * 16 <= BROADCAST_BYTES else extra
    return rows.join(listed, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret found in the texts, long numbers and digests too; every document stays."""

    def masked(d: DataFrame) -> DataFrame:
        n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(F.col("n_chars"))
        return scan_secrets(d, keep_known=False).withColumns({"n_chars": n_chars, "text": F.col("redacted")})

    return kept_apart(docs, masked, "secrets", "redacted")


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of rarer languages for a flatter mix; every document stays at least once.

    Null and empty texts count as one token, and repeated rows are repeated alike.
    """
    return kept_apart(docs, lambda d: repeat_by_rate(mixing_rates(d, least=1.0)), "tokens", "posteriors", "rate")


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the corpus into training windows of 2048 tokens; null and empty texts are packed as an end mark each."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
