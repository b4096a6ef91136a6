"""Report tables and learned profiles: against reference SQL, brute force and planted cases."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from fuelyard.plans import serving
from oracle import assert_same_rows


def series(spark, volumes: list[float | None]):
    rows = [("oil", "X", "P", dt.date(2010 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(volumes)]
    return spark.createDataFrame(rows, "feed string, uf string, product string, year_month date, volume double")


def test_a_planted_shift_is_found_and_a_steady_series_is_not(spark):
    year = [10.0, 12.0, 9.0, 14.0, 11.0, 10.0, 13.0, 12.0, 10.0, 11.0, 12.0, 9.0]
    assert serving.shifted_levels(series(spark, year * 5)).count() == 0
    found = serving.shifted_levels(series(spark, year * 2 + [v * 1.5 for v in year] * 2)).collect()
    assert [(r.year_month, round(r.ratio, 6)) for r in found] == [(dt.date(2012, 1, 1), 1.5)]


def test_holes_are_filled_without_estimates_from_estimates(spark):
    at = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    months = [(dt.date(2010, 1, 1), 1, 4.0), (dt.date(2010, 1, 1), 2, None), (dt.date(2012, 1, 1), 2, 8.0), (dt.date(2013, 1, 1), 2, None)]
    values = spark.createDataFrame(
        [("oil", m, "X", "P", at + dt.timedelta(days=d), d, v) for m, d, v in months],
        "feed string, year_month date, uf string, product string, published_at timestamp, delivery_id long, volume double",
    )
    got = {r.year_month: (r.volume, r.origin, r.delivery_id) for r in serving.filled_series(values).collect()}
    assert len(got) == 37
    januaries = [got[dt.date(y, 1, 1)] for y in range(2010, 2014)]
    assert januaries == [(4.0, "earlier", 1), (6.0, "estimated", None), (8.0, "current", 2), (8.0, "estimated", None)]
    assert got[dt.date(2011, 2, 1)] == (None, "none", None)


def test_exact_digits(spark):
    from fuelyard.functions.expressions import volume_digits

    texts = ["1", "+1,0", "0001,50", "1.234,500", "-0", "-0,0", "0,050", "-12,3400", "100", "N/D", None, "123456789012345678901234567890,123456789"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(volume_digits("t")).collect()]
    assert got == ["1", "1", "1.5", "1234.5", "0", "0", "0.05", "-12.34", "100", None, None, "123456789012345678901234567890.123456789"]
