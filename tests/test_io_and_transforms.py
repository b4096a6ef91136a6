"""File readers, the whole pipeline from a landing folder, generic upserts and the row transforms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fuelyard.operators import quality
from fuelyard.plans import layers
from fuelyard.schemas import Layout
from fuelyard.sources import files as io


def test_read_delimited_cleans_headers_decodes_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up feed text in ISO-8859-1, as some publishers send it.
    path.write_bytes("ANO;MÊS;UNIDADE DA FEDERAÇÃO;VENDAS\n2021;JAN;SÃO PAULO;NA\n2021;FEV;PARÁ;1,5\n".encode("latin-1"))
    df = io.read_delimited(spark, str(path), encoding="ISO-8859-1", na_values=("NA", "N/D"))
    assert df.columns == ["ANO", "MES", "UNIDADE_DA_FEDERACAO", "VENDAS"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("2021", "FEV", "PARÁ", "1,5"), ("2021", "JAN", "SÃO PAULO", None)]


def test_read_delimited_rejects_reordered_columns_against_a_schema(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text("B;A\n1;2\n", encoding="utf-8")
    with pytest.raises(Exception):
        io.read_delimited(spark, str(path), schema=spark.createDataFrame([], "A string, B string").schema).collect()


def test_run_pipeline_from_a_landing_folder(spark, tmp_path):
    from test_pipeline import DIESEL, GOLDEN, OIL

    for feed, text in (("oil", OIL), ("diesel", DIESEL)):
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / f"{feed}.csv").write_text(text, encoding="utf-8")
    files = io.read_landed_files(spark, str(tmp_path / "landing"))
    assert sorted(r.feed for r in files.collect()) == ["diesel", "oil"]
    result = layers.run_pipeline(spark, str(tmp_path / "landing"), Layout(str(tmp_path / "lake")), layers.FIRST_LOAD)
    assert {(r.year_month, r.uf, r.product, r.volume) for r in result.gold.collect()} == GOLDEN
    stripped = layers.run_pipeline(spark, str(tmp_path / "landing"), Layout(str(tmp_path / "lake2")),
                                   layers.FIRST_LOAD, volume="stripped")
    assert sorted(r.volume for r in stripped.gold.collect() if r.volume is not None)[:2] == [0.0, 125.0]


def test_create_or_upsert(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1, dt.date(2022, 1, 1))], "k string, v int, load_date date")
    io.create_or_upsert(spark, first, path, ["k"])
    second = spark.createDataFrame([("a", 2, dt.date(2022, 1, 2)), ("b", 3, dt.date(2022, 1, 2))], "k string, v int, load_date date")
    got = sorted((r.k, r.v, r.load_date) for r in io.create_or_upsert(spark, second, path, ["k"]).collect())
    assert got == [("a", 2, dt.date(2022, 1, 2)), ("b", 3, dt.date(2022, 1, 2))]


def test_writing_tasks_hold_whole_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(0, 6000, 1, 8).withColumn("load_date", F.expr("date_add(DATE'2022-01-01', int(id % 3))"))
    io.write_table(rows, path)
    assert {len(list(d.glob("*.parquet"))) for d in (tmp_path / "t").glob("load_date=*")} == {1}
    assert io.scan_table(spark, path).agg(F.count("*"), F.sum("id")).first()[:] == (6000, 5999 * 3000)


def test_consistency_check_example(spark):
    rows = [("SÃO PAULO", 1234.5), ("SÃO PAULO", 1000.25), ("PARÁ", 0.0), ("PARANÁ", None),
            ("CEARÁ", 800.0), ("CEARÁ", -12.5), ("CEARÁ", 7.125)]
    silver = spark.createDataFrame(rows, "uf string, volume double")
    gold = spark.createDataFrame(rows[1:], "uf string, volume double")
    r = quality.check_consistency(silver, gold, ["uf"], F.col("volume").cast("decimal(38,6)"), "silver-gold").first()
    assert (r.evaluated, r.failed, r.passed) == (4, 1, False)


def test_command_line_lists_and_runs_reports(spark, sf0001, tmp_path, capsys):
    from fuelyard.__main__ import main, reports

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "current_sales" in listed and "load_gold" in listed and "current_sales_of" not in listed
    assert set(listed) == set(reports())
    assert main(["report", "download_failures", sf0001, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
