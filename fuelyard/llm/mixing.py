"""Mixing a corpus to target weights when documents belong to several domains in part.

A classifier learned from labelled rows gives every document a probability for each domain. The corpus
then holds a number of expected tokens per domain, and every document gets a rate, the number of times
it is to be read, such that the expected totals match the targets. The rates are the non-negative least
squares solution by projected gradient steps: each step aggregates one row of totals over all documents,
scales the gradient by the inverse of the aggregated domain overlaps, and projects every rate back to
its bound. A rate depends on its own document and these few vectors alone, so rates need not be stored.

All work on documents is done with DataFrame expressions.
"""

from __future__ import annotations

import logging
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.sources.tables import read_table

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 20_000
MARKERS = 50
FLATTENING = 0.7
STEPS_WITHOUT_GAIN = 4
TOLERANCE = 1e-4


def words_of(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), " ")


def _marker_counts(markers: list[list[str]], words: Column) -> list[Column]:
    """How many marker words of each domain a document holds."""
    return [F.size(F.array_intersect(words, F.array(*map(F.lit, m)))) if m else F.lit(0) for m in markers]


class DomainModel:
    """Marker words of every domain, and how many of them documents of each domain hold on average."""

    def __init__(self, labelled: DataFrame, domain_col: str, text_col: str, sample_rows: int, markers: int) -> None:
        """Counts domains over all labelled rows, and learns words from about ``sample_rows`` rows of each at most.

        A hash of the row chooses them, so that copies of one text are sampled like other rows.
        """
        whole_row = F.xxhash64(F.to_json(F.struct(*(c for c in labelled.columns if c != text_col))), text_col)
        known = labelled.where(F.col(domain_col).isNotNull()).select(
            F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text"), whole_row.alias("draw")
        )
        self.sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().orderBy("domain").collect()}
        self.domains = list(self.sizes)
        total = sum(self.sizes.values())

        def by_domain(values: dict) -> Column:
            return F.element_at(F.create_map(*(F.lit(x) for d in values.items() for x in d)), F.col("domain")) if values else F.lit(1)

        words = F.array_distinct(words_of("text")).alias("words")
        share = by_domain({d: min(1.0, sample_rows / n) for d, n in self.sizes.items()})
        sample = written(known.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).select("domain", words), "labelled")
        drawn = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
        missed = [d for d in self.domains if d not in drawn]
        if missed:  # large domains of very few different rows
            few = written(known.where(F.col("domain").isin(missed)).dropDuplicates(["domain", "draw"]).select("domain", words), "labelled")
            drawn |= {r["domain"]: r["count"] for r in few.groupBy("domain").count().collect()}
            sample = sample.union(few)
        size = by_domain(self.sizes)
        stands_for = by_domain({d: n / drawn[d] for d, n in self.sizes.items()})
        held = sample.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("domain", "word").count()
        held = held.withColumn("count", F.col("count") * stands_for)
        common = held.withColumn("all", F.sum("count").over(Window.partitionBy("word"))).where(F.col("count") * 100 >= size)
        lead = F.col("count") / size - (F.col("all") - F.col("count")) / F.greatest(F.lit(total) - size, F.lit(1))
        best = Window.partitionBy("domain").orderBy(F.desc("lead"), "word")
        top = common.withColumn("lead", lead).where("lead > 0").withColumn("place", F.row_number().over(best)).where(F.col("place") <= markers)
        found = top.select("domain", "word").orderBy("domain", "word").collect()
        self.markers = [[r["word"] for r in found if r["domain"] == d] for d in self.domains]
        means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(_marker_counts(self.markers, F.col("words")))]
        held_by = {r["domain"]: r for r in sample.groupBy("domain").agg(*means).collect()} if means else {}
        self.means = [[held_by[d][f"m{i}"] + 0.1 for i in range(len(self.domains))] for d in self.domains]

    def posteriors(self, words: Column) -> Column:
        """The probability of every domain, as an array in the order of ``domains``."""
        if not self.domains:
            return F.array().cast("array<double>")
        counts = F.array(*_marker_counts(self.markers, words))
        priors = [log(n / sum(self.sizes.values())) for n in self.sizes.values()]

        def shares(c: Column) -> Column:
            fits = [sum((c[e] * log(m) - m for e, m in enumerate(row)), F.lit(p)) for row, p in zip(self.means, priors)]
            return F.transform(F.array(F.array(*fits)), lambda f: F.transform(f, lambda x: F.exp(x - F.array_max(f))))[0]

        raw = F.transform(F.array(counts), shares)[0]
        return F.transform(F.array(raw), lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda s, y: s + y)))[0]


def _rate(posteriors: str, steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given gradient steps."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(least), rate - sum((F.col(posteriors)[i] * float(c) for i, c in enumerate(step)), F.lit(0.0)))
    return rate


def fit_rates(members: DataFrame, n_domains: int, targets: list[float] | None, least: float) -> list[list[float]]:
    """The gradient steps whose rates bring ``members(tokens, posteriors)`` to the target shares.

    Without ``targets`` the present shares are flattened towards equal ones. The corpus grows as far as
    needed for no domain to lose tokens. Steps go on while they bring the shares closer; a gap that remains is an
    error for given targets, and a warning for flattened shares, which are no promise.
    """
    p = F.col("posteriors")
    pairs = [(i, j) for i in range(n_domains) for j in range(i + 1)]
    total = members.agg(F.sum("tokens")).first()[0]
    if not total or not n_domains:
        return []
    steps: list[list[float]] = []
    wanted, least_gap, idle = None, float("inf"), 0
    while True:
        rated = members.select("tokens", "posteriors", _rate("posteriors", steps, least).alias("rate"))
        free = F.when((F.col("rate") > least) | F.lit(not steps), F.col("tokens")).otherwise(0)
        sums = rated.agg(
            *(F.sum(F.col("tokens") * F.col("rate") * p[i] / total).alias(f"t{i}") for i in range(n_domains)),
            *(F.sum(free * p[i] * p[j] / total).alias(f"g{i}_{j}") for i, j in pairs),
        ).first()
        held = np.array([sums[f"t{i}"] for i in range(n_domains)])
        if wanted is None:
            shares = np.array(targets, dtype=float) if targets else held**FLATTENING
            shares = shares / shares.sum()
            wanted = shares * max(h / s for h, s in zip(held, shares) if s > 0)
        gap = float(np.abs(held - wanted).max())
        if gap < TOLERANCE:
            break
        idle = 0 if gap < 0.9 * least_gap else idle + 1
        least_gap = min(gap, least_gap)
        if idle >= STEPS_WITHOUT_GAIN:
            if targets:
                raise ValueError(f"the target shares are out of reach: {gap:.2%} of the tokens remain misplaced")
            logger.warning("mixing: the flattened shares are missed by %.2f%% of the tokens", 100 * gap)
            break
        overlap = np.zeros((n_domains, n_domains))
        for i, j in pairs:
            overlap[i, j] = overlap[j, i] = sums[f"g{i}_{j}"]
        steps.append(np.linalg.solve(overlap + 1e-6 * np.eye(n_domains), held - wanted).tolist())
    return steps


def mixing_rates(
    docs: DataFrame,
    targets: dict[str, float] | None = None,
    domain_col: str = "lang",
    text_col: str = "text",
    labelled: DataFrame | None = None,
    least: float = 0.0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``docs`` with ``tokens``, ``posteriors`` (a map from domain to probability) and ``rate``.

    ``labelled`` (by default ``docs``) has the rows with a known ``domain_col`` that the classifier learns
    from: domains and their frequencies from all of them, words from about ``sample_rows`` of each domain at
    most. ``targets`` are shares of the expected tokens; a domain not named gets none. Rates are at least
    ``least``. Null and empty texts count one token and belong to domains by their frequency; without any
    labelled row all rates are 1. Columns with the names of the new ones are replaced, repeated rows are
    rated alike, and an empty table gives no rows.
    """
    model = DomainModel(docs if labelled is None else labelled, domain_col, text_col, sample_rows, MARKERS)
    split = docs.drop("tokens", "posteriors", "rate").withColumn("_words", words_of(text_col))
    rated = split.withColumn("tokens", F.size("_words")).withColumn("posteriors", model.posteriors(F.col("_words"))).drop("_words")
    members = written(rated.select("tokens", "posteriors"), "members")
    shares = [targets.get(d, 0.0) for d in model.domains] if targets else None
    steps = fit_rates(members, len(model.domains), shares, least)
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return rated.withColumn("rate", _rate("posteriors", steps, least)).withColumn("posteriors", F.map_from_arrays(names, "posteriors"))


def repeat_by_rate(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row as often as its ``rate`` says; the fraction decides about one more by a hash of the row."""
    draw = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) / (1 << 20)
    times = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    copies = F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))
    return rated.withColumn("_copy", F.explode(copies)).drop("_copy", "rate", "tokens", "posteriors")


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and domain probabilities of every document, for a flatter mix of languages."""
    docs = read_table(spark, tables_dir, "documents")
    rated = mixing_rates(docs.select("doc_id", "lang", "text"))
    return rated.select("doc_id", "tokens", "posteriors", "rate")
