"""The layer pipeline on hand-written feeds: staging rules, golden silver and gold rows, reloads,
backfill, and the file operations the layers rely on."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fuelyard.plans import layers
from fuelyard.schemas import Layout
from fuelyard.sources import files as io

# Made-up feed files in the publisher's format.
OIL = (
    "ANO;MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;VENDAS\n"
    "2021;JAN;REGIÃO SUDESTE;SÃO PAULO;GASOLINA C;1234,5\n"
    "2021;FEV;REGIÃO SUDESTE;SÃO PAULO;GASOLINA C;1.000,25\n"
    "2021;DEZ;REGIÃO NORTE;PARÁ;GLP;0\n"
    "2022;MAR;REGIÃO SUL;PARANÁ;ETANOL HIDRATADO;\n"
)
DIESEL = (
    "ANO;MÊS;PRODUTO;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;VENDAS\n"
    "2021;SET;ÓLEO DIESEL S-10;REGIÃO NORDESTE;CEARÁ;800\n"
    "2021;OUT;ÓLEO DIESEL S-10;REGIÃO NORDESTE;CEARÁ;-12,5\n"
    "2021;FEB;ÓLEO DIESEL S-500;REGIÃO NORDESTE;CEARÁ;7,125\n"
)
RELOAD_OIL = (
    "ANO;MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;VENDAS\n"
    "2021;JAN;REGIÃO SUDESTE;SÃO PAULO;GASOLINA C;1300\n"
    "2021;MAR;REGIÃO SUDESTE;SÃO PAULO;GASOLINA C;1100\n"
)

GOLDEN = {
    ("2021-01", "SÃO PAULO", "GASOLINA C", 1234.5),
    ("2021-02", "SÃO PAULO", "GASOLINA C", 1000.25),
    ("2021-12", "PARÁ", "GLP", 0.0),
    ("2022-03", "PARANÁ", "ETANOL HIDRATADO", None),
    ("2021-09", "CEARÁ", "ÓLEO DIESEL S-10", 800.0),
    ("2021-10", "CEARÁ", "ÓLEO DIESEL S-10", -12.5),
    (None, "CEARÁ", "ÓLEO DIESEL S-500", 7.125),
}


@pytest.fixture()
def layout(tmp_path):
    return Layout(str(tmp_path / "lake"))


def test_stripped_parser_keeps_original_values(spark):
    bronze = {
        "oil": spark.createDataFrame([("2021", "JAN", "R", "SP", "G", "1234,5", "x", dt.date(2022, 6, 4)),
                                      ("2021", "OUT", "R", "CE", "D", "-12,5", "x", dt.date(2022, 6, 4))],
                                     layers.BRONZE_SCHEMA),
    }
    got = sorted(r.volume for r in layers.silver_rows(bronze, layers.FIRST_LOAD, volume="stripped").collect())
    assert got == [125.0, 12345.0]


# Made-up landed file exercising the raw-text faults the staging rules must handle.
MESSY = (
    "﻿ANO;MÊS;PRODUTO;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;Vendas\r\n"
    '2021;JAN;GLP;REGIÃO SUL;"SÃO PAULO";10\r\n'
    "\r\n"
    "2021;FEV;GLP;REGIÃO SUL; PARANÁ ;\r\n"
    "2021;MAR;GLP;REGIÃO SUL;PARANÁ;1;\r\n"
    "2021;ABR;GLP;REGIÃO SUL;PARANÁ\r\n"
    "2021;FEV;GLP;REGIÃO SUL; PARANÁ ;\r\n"
    "TOTAL GERAL;;;;;\r\n"
    "2021;MAI;GLP;REGIÃO SUL;PARANÁ;N/D"
)
BAD_HEADER = "ANO;MES;REGIAO;UF;PRODUTO;VENDAS\n2021;JAN;R;U;P;1\n"


def test_replace_table_keeps_old_contents_when_write_fails(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, dt.date(2022, 1, 1))], "x int, load_date date")
    io.write_table(df, path)
    bad = io.scan_table(spark, path).withColumn("x", F.expr("raise_error('boom')").cast("int"))
    with pytest.raises(Exception):
        io.replace_table(spark, bad, path)
    assert [r.x for r in io.scan_table(spark, path).collect()] == [1]


def test_replacing_deletes_only_what_this_process_wrote(spark, tmp_path):
    path = str(tmp_path / "t")
    earlier = spark.createDataFrame([(1, dt.date(2022, 1, 1))], "x int, load_date date")
    earlier.write.partitionBy("load_date").parquet(path)  # stands for a table of an earlier run
    for x in (2, 3, 4):
        io.write_table(earlier.withColumn("x", F.lit(x)), path)
    assert [r.x for r in io.scan_table(spark, path).collect()] == [4]
    beside = [n for n in os.listdir(tmp_path) if n != "t"]
    assert len(beside) == 1 and beside[0].startswith("t.before-")
    assert [r.x for r in io.scan_table(spark, str(tmp_path / beside[0])).collect()] == [1]


def test_a_table_can_be_written_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    io.write_table(spark.createDataFrame([(1, dt.date(2022, 1, 1))], "x int, load_date date"), path)
    io.write_table(io.scan_table(spark, path).withColumn("x", F.col("x") + 1), path)
    assert [r.x for r in io.scan_table(spark, path).collect()] == [2]


def test_compact_output_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(1000).select((F.col("id") % 3).alias("p"), "id").repartition(8)
    path = str(tmp_path / "c")
    io.compact_output(df, ["p"]).write.partitionBy("p").parquet(path)
    counts = {r.p: (r.n_rows, r.n_files) for r in io.partition_file_counts(spark.read.parquet(path), "p").collect()}
    assert counts == {0: (334, 1), 1: (333, 1), 2: (333, 1)}


def test_dynamic_overwrite_replaces_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "d")
    io.write_table(spark.createDataFrame([(1, dt.date(2022, 1, 1)), (2, dt.date(2022, 1, 2))], "x int, load_date date"), path)
    io.write_table(spark.createDataFrame([(9, dt.date(2022, 1, 2))], "x int, load_date date"), path, overwrite="dynamic")
    assert sorted(r.x for r in io.scan_table(spark, path).collect()) == [1, 9]
    io.write_table(spark.createDataFrame([(7, dt.date(2022, 1, 3))], "x int, load_date date"), path)
    assert sorted(r.x for r in io.scan_table(spark, path).collect()) == [7]


def test_jdbc_round_trip(spark):
    from fuelyard.sources.files import write_jdbc

    url = "jdbc:derby:memory:fuelyard_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("2021-01", 1.5), ("2021-02", None)], "ym string, v double")
    write_jdbc(df, url, "T_GOLD", "overwrite", props)
    back = spark.read.jdbc(url, "T_GOLD", properties=props).collect()
    assert sorted((r[0], r[1]) for r in back) == [("2021-01", 1.5), ("2021-02", None)]


def test_fetch_reads_file_urls(spark, tmp_path):
    from fuelyard.sources.fetch import fetch_urls

    src = tmp_path / "published.csv"
    src.write_text(OIL, encoding="utf-8")
    urls = spark.createDataFrame(
        [("oil", src.as_uri(), "oil.csv"), ("diesel", (tmp_path / "missing.csv").as_uri(), "diesel.csv")],
        "feed string, url string, file_name string",
    )
    out = {r.feed: r for r in fetch_urls(urls, str(tmp_path / "landing"), parallelism=2).collect()}
    assert out["oil"].n_bytes == len(OIL.encode()) and out["oil"].error is None
    assert open(out["oil"].path, encoding="utf-8").read() == OIL
    assert out["diesel"].path is None and out["diesel"].error


def stopped_move(path):
    """Leaves a table as a stop between the two moves of its replacement does."""
    os.rename(path, f"{path}.old-0123456789ab")
    assert not os.path.exists(path)


def test_union_refuses_tables_with_different_columns(spark):
    from fuelyard.schemas import BRONZE_SCHEMA

    plain = spark.createDataFrame([], BRONZE_SCHEMA)
    with pytest.raises(ValueError):
        layers.silver_rows({"oil": plain, "diesel": plain.withColumn("EXTRA", F.lit(1))}, "2022-06-04 12:00:00")


def test_from_urls_to_gold(spark, tmp_path, layout):
    from fuelyard.sources.fetch import fetch_urls

    items = []
    for host, feed, text in (("a", "oil", OIL), ("b", "oil", RELOAD_OIL), ("c", "diesel", DIESEL)):
        (tmp_path / host).mkdir()
        (tmp_path / host / "sales.csv").write_text(text, encoding="utf-8")
        items.append((feed, (tmp_path / host / "sales.csv").as_uri(), "sales.csv"))
    landing = f"file:{tmp_path}/landing"
    fetched = fetch_urls(spark.createDataFrame(items, "feed string, url string, file_name string"), landing).collect()
    assert len({r.path for r in fetched}) == 3 and not any(r.error for r in fetched)
    assert io.read_landed_files(spark, landing).count() == 3
    result = layers.run_pipeline(spark, landing, layout, "2022-06-04 12:00:00")
    assert result.loads["oil"].status == result.loads["diesel"].status == "created" and result.gold.count() >= 5


def test_late_downloads_and_whether_they_were_overtaken(spark, tmp_path):
    from fuelyard.plans.deliveries import late_downloads

    def day(n: int) -> dt.datetime:
        return dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    rows = [(1, "oil", day(0), day(9), 200), (2, "oil", day(5), day(6), 200), (3, "oil", day(5), day(12), 200),
            (4, "oil", day(7), day(13), 200), (5, "diesel", day(8), day(8), 200), (6, "oil", day(8), day(8), 500)]
    log = spark.createDataFrame(rows, "delivery_id bigint, feed string, published_at timestamp, downloaded_at timestamp, http_status int")
    log.write.parquet(f"{tmp_path}/feed_deliveries.parquet")
    assert {r.delivery_id: r.overtaken for r in late_downloads(spark, str(tmp_path)).collect()} == {1: True, 3: False, 4: False}


# Made-up state names with characters that delimited files treat specially.
ODD_NAMES = ["SÃO\rPAULO", '"PARÁ', 'PA"RÁ', "PARÁ\\", "A,B", "\tX\t", "\\", "#1", "''"]
