"""Seasonal adjustment, repaired records, consolidated bronze and current gold."""

from __future__ import annotations

import datetime as dt

import pytest

from fuelyard.plans import repair, seasonal
from fuelyard.schemas import BRONZE_SCHEMA
from fuelyard.sources.files import scan_table, write_table
from oracle import assert_same_rows


def test_a_constant_pattern_is_taken_out(spark):
    # Three made-up years in which every December sells double.
    rows = [("oil", "X", dt.date(2000 + i // 12, i % 12 + 1, 1), 200.0 if i % 12 == 11 else 100.0) for i in range(36)]
    rows.append(("oil", "SHORT", dt.date(2000, 1, 1), 5.0))
    out = seasonal.seasonally_adjusted(spark.createDataFrame(rows, "feed string, product string, year_month date, volume double")).collect()
    assert {round(r.adjusted, 6) for r in out if r["product"] == "X"} == {round(1300 / 12, 6)}
    assert [(r.trend, r.adjusted) for r in out if r["product"] == "SHORT"] == [(None, None)]


def test_repairs_are_named(spark):
    garbled = "SÃO BENTO".encode().decode("latin-1")
    # Made-up lines: clean, repairable in every field, and beyond repair.
    rows = [
        (1, 1, "2021", "FEV", "R", "SÃO BENTO", "ETANOL", "1.234,5"),
        (1, 2, " 2021.0", "feb ", "R", garbled, "ETANOL", "12.5 M3"),
        (1, 2, " 2021.0", "feb ", "R", garbled, "ETANOL", "12.5 M3"),
        (1, 3, "21", None, "R", " ", None, "m3"),
    ]
    names = ["delivery_id bigint", "line_no int", *(f"{n} string" for n in repair.RAW_FIELDS)]
    out = repair.repair_lines(spark.createDataFrame(rows, ", ".join(names))).orderBy("line_no").collect()
    month = dt.date(2021, 2, 1)
    assert [(r.year_month, r.uf, r["product"], r.volume, r.repairs) for r in out] == [
        (month, "SÃO BENTO", "ETANOL", 1234.5, []),
        (month, "SÃO BENTO", "ETANOL", 12.5, ["year_month", "uf", "volume"]),
        (None, None, None, None, []),
    ]
