"""From file addresses to gold, with separators and encodings of the sources' own."""

from __future__ import annotations

import datetime as dt

from fuelyard.plans.published import sources_to_gold
from fuelyard.schemas import Layout

HEADER = "ANO;MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;VENDAS"


def test_sources_reach_gold_whatever_their_format(spark, tmp_path):
    # Made-up feed files: name, feed, separator, encoding and lines after the header.
    made = [
        (1, "oil", ";", "UTF-8", ["2021;JAN;R;SÃO BENTO;ETANOL;1,5", "too;short"]),
        (2, "oil", ";", "UTF-16", ["2021;JAN;R;SÃO BENTO;ETANOL;2,5"]),
        (3, "asphalt", "|", "ISO-8859-1", ["2021|FEV|R|PARANAÍ;SUL|ASFALTO|3"]),
        (4, "asphalt", "|", "no-such-encoding", ["2021|FEV|R|X|ASFALTO|4"]),
        (5, "diesel", ";", "UTF-8", None),
        (6, "oil", ";", "UTF-8", ["2021;MAR;R;X;ETANOL;1", "2021;MAR;R;X;ETANOL;2"]),
    ]
    rows = []
    for source, feed, sep, encoding, lines in made:
        path = tmp_path / str(source) / "vendas.csv"
        path.parent.mkdir()
        if lines is not None:
            text = "\n".join([HEADER.replace(";", sep), *lines])
            path.write_bytes(text.encode("UTF-8" if source == 4 else encoding))
        rows.append((source, feed, path.as_uri(), sep, encoding, dt.datetime(2022, 1, source, tzinfo=dt.timezone.utc)))
    sources = spark.createDataFrame(rows, "source_id long, feed string, url string, separator string, encoding string, published_at timestamp")
    layout = Layout(str(tmp_path / "lake"))
    result = sources_to_gold(spark, sources, layout)
    assert sorted((r.year_month, r.uf, r["product"], r.volume, r.load_date.day) for r in result.gold.collect()) == [
        ("2021-01", "SÃO BENTO", "ETANOL", 2.5, 2),
        ("2021-02", "PARANAÍ;SUL", "ASFALTO", 3.0, 3),
    ]
    assert [r.file_id for r in result.skipped.collect()] == [6]
    assert spark.read.parquet(layout.path("downloads")).where("error IS NOT NULL").count() == 2
    assert [r.line for r in spark.read.parquet(layout.path("quarantined_lines")).collect()] == ["too;short"]
    assert sources_to_gold(spark, sources.limit(0), Layout(str(tmp_path / "none"))).gold.count() == 0


def test_fetching_again_from_a_new_address_brings_the_new_value(spark, tmp_path):
    layout = Layout(str(tmp_path / "lake"))
    for day, volume in ((1, "1,5"), (2, "2,5")):
        path = tmp_path / f"day{day}" / "vendas.csv"
        path.parent.mkdir()
        path.write_text(f"{HEADER}\n2021;JAN;R;X;ETANOL;{volume}\n", encoding="utf-8")
        row = (1, "oil", path.as_uri(), ";", "UTF-8", dt.datetime(2022, 1, day, tzinfo=dt.timezone.utc))
        sources = spark.createDataFrame([row], "source_id long, feed string, url string, separator string, encoding string, published_at timestamp")
        gold = sources_to_gold(spark, sources, layout).gold
        assert [r.volume for r in gold.collect()] == [float(volume.replace(",", "."))]
