"""Jobs without reference SQL, checked against brute-force answers over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fuelyard.plans import history, layers
from fuelyard.sources.tables import bronze, landed_files


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    from fuelyard.operators.sales import successful_records
    from fuelyard.sources.tables import feed_deliveries, feed_records

    r = successful_records(feed_records(spark, sf001), feed_deliveries(spark, sf001))
    exact = {row.feed: (row.n, row.rows) for row in r.groupBy("feed").agg(
        F.count_distinct(F.struct("ano", "mes", "unidade_da_federacao", "produto")).alias("n"),
        F.count(F.lit(1)).alias("rows")).collect()}
    # count_distinct of a struct counts NULL fields as values, as the estimate must.
    for row in history.approx_distinct_keys(spark, sf001).collect():
        n, rows = exact[row.feed]
        assert abs(row.n_keys_approx - n) <= 0.05 * n and row.n_rows == rows


def test_approx_volume_quantiles_are_group_values_near_their_rank(spark, sf001):
    cur = history.current_sales_of(spark, sf001).filter("volume IS NOT NULL")
    groups = {}
    for r in cur.select("feed", "product", "volume").collect():
        groups.setdefault((r.feed, r.product), []).append(r.volume)
    out = {(r.feed, r.product): r for r in history.approx_volume_quantiles(spark, sf001).collect()}
    assert out.keys() == groups.keys()
    for key, values in groups.items():
        xs, n = sorted(values), len(values)
        row = out[key]
        assert row.n == n
        for p, q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, x in enumerate(xs) if x == q]
            assert ranks, (key, p, q)
            assert min(abs(i - p * (n - 1)) for i in ranks) <= max(0.01 * n, 0.5)


def test_compact_output_round_trip(spark, sf001):
    out = history.compact_output_job(spark, sf001).collect()
    assert all(r.n_files == 1 for r in out)
    assert sum(r.n_rows for r in out) == spark.read.parquet(f"{sf001}/feed_records.parquet").count()


def test_dynamic_overwrite_keeps_other_load_days(spark, sf001):
    src = bronze(spark, sf001, "oil")
    latest = src.agg(F.max("load_date")).first()[0]
    out = layers.dynamic_partition_overwrite(spark, sf001)

    def others(df):
        return sorted(map(tuple, df.filter(F.col("load_date") != F.lit(latest)).collect()), key=str)

    assert others(out) == others(src.select(*out.columns))
    newest = out.filter(F.col("load_date") == F.lit(latest))
    assert newest.count() == src.filter(F.col("load_date") == F.lit(latest)).count()
    assert newest.filter(F.col("VENDAS").isNotNull()).count() == 0


def test_reload_stamps_revised_rows_with_the_new_day(spark, sf001):
    gold = layers.reload_revised_feed(spark, sf001)
    assert {r[0] for r in gold.select("created_at").distinct().collect()} == {dt.datetime(2022, 6, 5, 12)}
    days = {r[0] for r in gold.select("load_date").distinct().collect()}
    assert dt.date(2022, 6, 5) in days
    total_bronze = sum(bronze(spark, sf001, f).count() for f in ("oil", "diesel"))
    assert gold.count() >= total_bronze


def test_backfill_keeps_one_row_per_key_stamped_by_its_file(spark, sf001):
    gold = layers.backfill_landed_files(spark, sf001)
    latest = landed_files(spark, sf001).agg(F.max("landed_at")).first()[0]
    assert {r[0] for r in gold.select("created_at").distinct().collect()} == {latest}
    landed_days = {r[0] for r in landed_files(spark, sf001).select(F.to_date("landed_at")).collect()}
    assert {r[0] for r in gold.select("load_date").distinct().collect()} <= landed_days
