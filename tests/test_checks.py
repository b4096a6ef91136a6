"""Quality jobs against their reference SQL, plus planted faults the checks must catch."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fuelyard.operators import quality
from fuelyard.plans import checks
from oracle import assert_same_rows

CASES = [
    (checks.check_duplicates, checks.CHECK_DUPLICATES_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_format, checks.CHECK_FORMAT_SQL),
    (checks.check_freshness, checks.CHECK_FRESHNESS_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
    (checks.check_anomalies, checks.CHECK_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_tukey_fences_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [10, 11, 12, 13, 100]], "g string, v double")
    row = quality.check_anomalies(df, "v", ["g"], exact=True).first()
    assert (row.subject, row.evaluated, row.failed, row.passed) == ("g", 5, 1, False)
    nulls = df.withColumn("g", F.lit(None).cast("string"))
    for exact in (True, False):
        counts = quality.tukey_outliers(nulls, "v", ["g"], exact=exact).first()
        assert (counts.evaluated, counts.failed) == (5, 1)


def _allowed_failures(values: list[float], k: float = 1.5) -> tuple[int, int]:
    """Smallest and largest outlier count over quartile pairs that are group values whose rank is
    within 1% of n of p*(n-1) (the nearest rank when no rank is that close)."""
    xs = sorted(values)
    n = len(xs)

    def ranks(p):
        pos = p * (n - 1)
        ok = [r for r in range(n) if abs(r - pos) <= 0.01 * n]
        return ok or [min(range(n), key=lambda r: abs(r - pos))]

    counts = []
    for r1 in ranks(0.25):
        for r3 in ranks(0.75):
            q1, q3 = xs[r1], xs[r3]
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            counts.append(sum(1 for x in xs if x < lo or x > hi))
    return min(counts), max(counts)


def test_approximate_quartiles_meet_rank_bound(spark, sf001):
    from fuelyard.plans.history import current_sales_of

    cur = current_sales_of(spark, sf001).filter("volume IS NOT NULL")
    groups = {}
    for r in cur.select("feed", "uf", "product", "volume").collect():
        groups.setdefault(f"{r.feed}|{r.uf}|{r.product}", []).append(r.volume)
    approx = {r.subject: r for r in checks.check_anomalies_approx(spark, sf001).collect()}
    assert approx.keys() == groups.keys()
    for s, values in groups.items():
        lo, hi = _allowed_failures(values)
        assert approx[s].evaluated == len(values)
        assert lo <= approx[s].failed <= hi, (s, approx[s].failed, lo, hi)


def test_checks_catch_planted_faults(spark):
    rows = [("a", "2021", None, date(2022, 6, 4)), ("a", "2021", "x", date(2022, 6, 4)),
            ("b", "21", "y", date(2020, 1, 1)), (None, None, "z", None)]
    df = spark.createDataFrame(rows, "k string, y string, v string, d date")
    dup = quality.check_duplicates(df, ["k"], "t").first()
    assert (dup.evaluated, dup.failed, dup.passed) == (4, 1, False)
    nn = {r.subject: r.failed for r in quality.check_not_null(df, ["v", "d"], "t").collect()}
    assert nn == {"t.v": 1, "t.d": 1}
    fmt = quality.check_format(df, {"y": r"\d{4}"}, "t").first()
    assert (fmt.evaluated, fmt.failed) == (3, 1)
    fresh = quality.check_freshness(df, "d", ["k"], 1, date(2022, 6, 5), "t").first()
    assert (fresh.evaluated, fresh.failed) == (3, 2)
    empty = quality.check_freshness(df.filter(F.lit(False)), "d", ["k"], 1, date(2022, 6, 5), "t").first()
    assert (empty.evaluated, empty.failed, empty.passed) == (0, 1, False)


def test_group_quantiles_pick_the_nearest_rank_in_small_groups(spark):
    from fuelyard.operators.sketches import group_quantiles

    rows = [("a", float(v)) for v in [5, 1, 4, 2, 3]] + [("b", 7.0)] + [("c", float(v)) for v in range(1, 11)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in group_quantiles(df, "v", ["g"], [0.5, 0.9, 0.25]).collect()}
    assert (out["a"].n, out["a"].q0, out["a"].q1, out["a"].q2) == (5, 3.0, 5.0, 2.0)
    assert (out["b"].q0, out["b"].q1) == (7.0, 7.0)
    # n = 10: positions 4.5, 8.1 and 2.25 round to ranks 5, 8 and 2.
    assert out["c"].q0 == 6.0 and out["c"].q1 == 9.0 and out["c"].q2 == 3.0


def test_group_quantiles_follow_one_rule_at_every_size(spark):
    from fuelyard.operators.sketches import group_quantiles

    sizes = [1, 2, 50, 99, 100, 101, 199, 200, 1000, 4001]
    df = spark.createDataFrame([(n, float(i * 7919 % n)) for n in sizes for i in range(n)], "g int, v double")
    probs = [0.25, 0.5, 0.9, 0.99]
    for r in group_quantiles(df, "v", ["g"], probs).collect():
        values = sorted(float(i * 7919 % r.g) for i in range(r.g))
        for i, p in enumerate(probs):
            rank = values.index(r[f"q{i}"])
            assert abs(rank - p * (r.g - 1)) <= max(0.01 * r.g, 0.5), (r.g, p, rank)
