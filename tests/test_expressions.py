"""Column expressions on the edge cases of the feeds: volumes, months, headers and names."""

from __future__ import annotations

import datetime as dt

import pytest

from fuelyard.functions import expressions as X

VOLUMES = [
    ("1234,567", 1234567.0, 1234.567),
    ("1.234.567,8", 12345678.0, 1234567.8),
    ("1.234", 1234.0, 1234.0),
    ("1.5", 15.0, None),
    ("0.125", 125.0, None),
    ("-3", 3.0, -3.0),
    (" 42 ", 42.0, 42.0),
    ("12 m3", 123.0, None),
    ("1,5E-3", 15000.0, None),
    ("N/D", None, None),
    ("", None, None),
    (None, None, None),
    ("42\n", 42.0, None),
    ("+1.000,25", 100025.0, 1000.25),
]


def test_volume_parsers(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VOLUMES], "v string")
    got = df.select("v", X.volume_stripped("v").alias("s"), X.volume_decimal_comma("v").alias("c")).collect()
    assert [(r.v, r.s, r.c) for r in got] == VOLUMES


MONTHS = [
    ("2020", "AGO", "08", dt.date(2020, 8, 1)),
    ("2020", "ago", "MONTH-NOT-RECOGNIZED", None),
    ("2020", None, "MONTH-NOT-RECOGNIZED", None),
    (None, "JAN", "01", None),
    ("2020.0", "JAN", "01", None),
    ("2020", " JAN", "MONTH-NOT-RECOGNIZED", None),
    ("2020", "FEB", "MONTH-NOT-RECOGNIZED", None),
]


def test_month_codes_and_periods(spark):
    rows = MONTHS + [("2021", m, f"{i:02d}", dt.date(2021, i, 1)) for i, m in enumerate(X.MONTH_CODES, 1)]
    df = spark.createDataFrame([(y, m) for y, m, _, _ in rows], "y string, m string")
    got = df.select(X.month_code("m").alias("c"), X.parse_period("y", "m").alias("p")).collect()
    assert [(r.c, r.p) for r in got] == [(c, p) for _, _, c, p in rows]


HEADERS = [
    ("UNIDADE DA FEDERAÇÃO", "UNIDADE_DA_FEDERACAO"),
    ("Vendas (m³)", "Vendas_(m3)"),
    (" MÊS", "_MES"),
    ("A B", "A B"),
    ("﻿ANO", "ANO"),
    ("MÊS", "MES"),
]


def test_canonical_names(spark):
    df = spark.createDataFrame([("são paulo ",), ("SÃO PAULO",), ("SÃO PAULO",), (None,)], "n string")
    assert [r[0] for r in df.select(X.canonical_name("n")).collect()] == ["SÃO PAULO"] * 3 + [None]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 4, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(X.utc_date("t")).first()[0] == dt.date(2022, 6, 4)
        assert df.select(X.stamp_text(df.t)).first()[0] == "2022-06-04 23:30:00.000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
