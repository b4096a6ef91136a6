"""Plan shapes and properties that must hold at any scale."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from fuelyard.functions.expressions import volume_decimal_comma
from fuelyard.plans import layers
from fuelyard.schemas import FEEDS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_need_no_shuffle_and_no_python(spark, sf0001):
    from fuelyard.sources.tables import bronze

    tables = {f: bronze(spark, sf0001, f) for f in FEEDS}
    silver = layers.silver_rows(tables, layers.FIRST_LOAD)
    for df in (silver, layers.gold_rows(silver)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_silver_and_gold_keep_every_bronze_row(spark, odd):
    from fuelyard.sources.tables import bronze

    tables = {f: bronze(spark, odd, f) for f in FEEDS}
    n = sum(t.count() for t in tables.values())
    silver = layers.silver_rows(tables, layers.FIRST_LOAD)
    assert silver.count() == n and layers.gold_rows(silver).count() == n


def test_current_sales_filters_reach_the_scan(spark, sf0001):
    from fuelyard.plans.history import current_sales

    plan = _plan(current_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)" in plan


def _brazilian(value: int, decimals: int, scale: int, dots: bool) -> str:
    sign = "-" if value < 0 else ""
    digits = f"{abs(value):d}"
    if dots:
        groups = []
        while len(digits) > 3:
            groups.insert(0, digits[-3:])
            digits = digits[:-3]
        digits = ".".join([digits] + groups)
    return f"{sign}{digits}" + (f",{decimals:0{scale}d}" if scale else "")


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**9, 10**9), st.integers(0, 999), st.sampled_from([0, 3]), st.booleans()),
        min_size=1, max_size=20,
    )
)
def test_decimal_comma_inverts_brazilian_formatting(spark, items):
    rows = [(_brazilian(v, d if s else 0, s, dots), v + (d / 1000 if v >= 0 else -d / 1000) if s else float(v))
            for v, d, s, dots in items]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(volume_decimal_comma("t")).collect()]
    assert got == [float(x) for _, x in rows]


def test_gold_formats_unrecognized_months_as_null(spark):
    b = spark.createDataFrame([("2021", "FEB", "R", "U", "P", "1", "x", dt.date(2022, 6, 4))], layers.BRONZE_SCHEMA)
    row = layers.gold_rows(layers.silver_rows({"oil": b}, layers.FIRST_LOAD)).first()
    assert row.year_month is None and row.volume == 1.0
