"""Bucketed tables: only touched buckets are rewritten, and a stop at any point loses nothing."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from fuelyard.sources import buckets
from fuelyard.sources.buckets import change_buckets, merge_buckets, read_buckets
from oracle import assert_same_rows


def files_of(path: str) -> dict[str, int]:
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def rows_of(spark, path: str) -> dict:
    rows = read_buckets(spark, path).collect()
    assert len(rows) == len({r.k for r in rows})
    return {r.k: r.v for r in rows}


def table(spark, rows: dict):
    return spark.createDataFrame(list(rows.items()), "k long, v string")


def test_a_merge_leaves_other_buckets_untouched(spark, tmp_path):
    path = str(tmp_path / "t")
    first = {k: "old" for k in range(200)} | {None: "none"}
    assert read_buckets(spark, path) is None
    assert len(merge_buckets(spark, table(spark, first), path, ["k"], buckets=16)) == 16
    before = files_of(path)
    touched = merge_buckets(spark, table(spark, {3: "new", None: "known", 999: "more"}), path, ["k"])
    after = files_of(path)
    assert rows_of(spark, path) == first | {3: "new", None: "known", 999: "more"}
    same = {f for f in before if f.split("=")[1].split("/")[0] not in touched}
    assert 0 < len(touched) <= 3 and len(same) == 16 - len(touched)
    assert all(after[f] == before[f] for f in same)
    assert merge_buckets(spark, table(spark, {1: "x"}).limit(0), path, ["k"]) == []
    assert sorted(os.listdir(tmp_path)) == ["t"]


def test_a_bucket_can_lose_all_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_buckets(spark, table(spark, {1: "a", 2: "b"}), path, ["k"], buckets=64)
    change_buckets(spark, path, table(spark, {1: ""}), ["k"], lambda rows: rows.where("k <> 1"))
    assert rows_of(spark, path) == {2: "b"}
    merge_buckets(spark, table(spark, {1: "c"}), path, ["k"])
    assert rows_of(spark, path) == {1: "c", 2: "b"}


def test_a_stop_while_buckets_move_in_is_mended(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    old, new = ({k: v for k in range(40)} for v in ("old", "new"))
    merge_buckets(spark, table(spark, old), path, ["k"], buckets=8)
    move, moves = buckets.TableFolder.move, []

    def stopping(self, source, target):
        moves.append(source)
        if len(moves) == 6:
            raise KeyboardInterrupt
        move(self, source, target)

    monkeypatch.setattr(buckets.TableFolder, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        merge_buckets(spark, table(spark, new), path, ["k"])
    monkeypatch.undo()
    assert rows_of(spark, path) == new


def test_a_failed_change_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_buckets(spark, table(spark, {1: "a", 2: "b"}), path, ["k"])
    with pytest.raises(Exception, match="made to fail"):
        change_buckets(spark, path, table(spark, {1: ""}), ["k"], lambda r: r.withColumn("v", F.raise_error(F.lit("made to fail")).cast("string")))
    assert rows_of(spark, path) == {1: "a", 2: "b"}
