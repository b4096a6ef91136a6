"""Runs that skip unchanged stages, and alerts for overdue feeds over several batches and a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from fuelyard.plans import incremental
from fuelyard.plans.layers import backfill
from fuelyard.schemas import Layout
from fuelyard.sources.buckets import read_buckets
from fuelyard.streaming import overdue
from oracle import assert_same_rows

HEADER = "ANO;MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;VENDAS"


def made_files(spark, *items):
    """Made-up feed files: id, feed and lines."""
    at = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, feed, at + dt.timedelta(days=i), "\n".join([HEADER, *lines])) for i, feed, lines in items]
    return spark.createDataFrame(rows, "file_id long, feed string, landed_at timestamp, content string")


def ran_in(runs, run: int) -> set[str]:
    return {r.stage for r in runs.collect() if r.run == run and r.ran}


def test_only_stages_with_changed_input_run(spark, tmp_path, monkeypatch):
    layout = Layout(str(tmp_path / "lake"))
    files = [(1, "oil", ["2021;JAN;R;X;ETANOL;1", "2021;FEV;R;X;ETANOL;2"]), (2, "diesel", ["2021;JAN;R;X;S10;3"])]
    every = {"staging_oil", "bronze_oil", "staging_diesel", "bronze_diesel", "silver", "gold"}
    assert ran_in(incremental.refresh_changed(spark, made_files(spark, *files), layout), 1) == every
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "lake").rglob("part-*") if "runs" not in p.parts}
    assert ran_in(incremental.refresh_changed(spark, made_files(spark, *reversed(files)), layout), 2) == set()
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "lake").rglob("part-*") if "runs" not in p.parts} == before

    more = [*files, (3, "oil", ["2021;FEV;R;X;ETANOL;5"])]
    with monkeypatch.context() as m:
        m.setattr(incremental, "silver_rows", lambda *a: (_ for _ in ()).throw(RuntimeError("made to fail")))
        with pytest.raises(RuntimeError):
            incremental.refresh_changed(spark, made_files(spark, *more), layout)
    runs = incremental.refresh_changed(spark, made_files(spark, *more), layout)
    assert ran_in(runs, 3) == {"staging_oil", "bronze_oil"} and ran_in(runs, 4) == {"silver", "gold"}
    whole = backfill(spark, made_files(spark, *more), Layout(str(tmp_path / "whole"))).gold.drop("created_at")
    got = spark.read.parquet(layout.path("gold")).select(*whole.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_three_runs_over_the_sources(spark, sf0001):
    runs = incremental.refresh_changed_only(spark, sf0001)
    assert ran_in(runs, 2) == set() and {"staging_oil"} <= ran_in(runs, 3) <= {"staging_oil", "bronze_oil", "silver", "gold"}


def test_alerts_match_reference_sql(spark, odd):
    assert_same_rows(overdue.streaming_overdue_feeds(spark, odd), odd, overdue.STREAMING_OVERDUE_FEEDS_SQL)


def test_each_alert_stands_once_across_restarts(spark, tmp_path):
    # Made-up log: oil comes every day, pauses from day 3 to 20 and then for good; diesel only fails later on.
    source, path, checkpoint = (str(tmp_path / n) for n in ("log", "alerts", "checkpoint"))
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

    def arrive(*attempts):
        rows = [(d * 10 + (feed == "oil"), feed, start + dt.timedelta(days=d), status) for d, feed, status in attempts]
        spark.createDataFrame(rows, "delivery_id long, feed string, downloaded_at timestamp, http_status int").coalesce(1).write.mode("append").parquet(source)
        overdue.stream_overdue_feeds(spark, source, path, checkpoint).awaitTermination()
        found = read_buckets(spark, path)
        return sorted((r.delivery_id, r.due_at.day, r.next_at and r.next_at.day) for r in found.collect()) if found is not None else []

    assert arrive((0, "oil", 200), (1, "oil", 200), (2, "oil", 200), (2, "diesel", 200)) == []
    assert arrive((3, "oil", 500), (4, "diesel", 500)) == []
    assert arrive((9, "diesel", 500)) == [(21, 5, None)]
    assert arrive((19, "oil", 200)) == [(21, 5, 20)]
    assert arrive((60, "diesel", 500)) == [(21, 5, 20), (191, 1, None)]
