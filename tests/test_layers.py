"""Layer jobs against reference SQL over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from fuelyard.plans import layers
from oracle import assert_same_rows

CASES = [
    (layers.load_silver_job, layers.LOAD_SILVER_SQL),
    (layers.silver_parity_volumes, layers.SILVER_PARITY_VOLUMES_SQL),
    (layers.load_gold_job, layers.LOAD_GOLD_SQL),
    (layers.annual_sales, layers.ANNUAL_SALES_SQL),
    (layers.union_feeds_tagged, layers.UNION_FEEDS_TAGGED_SQL),
    (layers.parser_difference_summary, layers.PARSER_DIFFERENCE_SUMMARY_SQL),
    (layers.load_bronze_job, layers.LOAD_BRONZE_SQL),
    (layers.upsert_plain, layers.UPSERT_PLAIN_SQL),
    (layers.check_consistency, layers.CHECK_CONSISTENCY_SQL),
    (layers.scan_delimited_job, layers.SCAN_DELIMITED_SQL),
    (layers.load_staging_job, layers.LOAD_STAGING_SQL),
    (layers.quarantine_malformed_lines, layers.QUARANTINE_MALFORMED_LINES_SQL),
    (layers.scan_typed_with_na_tokens, layers.SCAN_TYPED_WITH_NA_TOKENS_SQL),
    (layers.dynamic_partition_overwrite, layers.DYNAMIC_PARTITION_OVERWRITE_SQL),
    (layers.publish_gold_jdbc, layers.PUBLISH_GOLD_JDBC_SQL),
    (layers.refresh_all_layers_job, layers.REFRESH_ALL_LAYERS_SQL),
    (layers.reload_revised_feed, layers.RELOAD_REVISED_FEED_SQL),
    (layers.backfill_landed_files, layers.BACKFILL_LANDED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sf001, sql) > 0


ODD_CASES = [c for c in CASES if c[0] is not layers.upsert_plain]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
