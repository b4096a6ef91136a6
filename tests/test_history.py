"""History reports against their reference SQL, over the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from fuelyard.operators.sales import current_sales_from_records, download_chain
from fuelyard.plans import checks, deliveries, history, serving
from fuelyard.sources.tables import feed_deliveries, feed_records
from oracle import assert_same_rows

CASES = [
    (history.current_sales, history.CURRENT_SALES_SQL),
    (history.clean_annual_sales, history.CLEAN_ANNUAL_SALES_SQL),
    (history.monthly_sales_by_region, history.MONTHLY_SALES_BY_REGION_SQL),
    (history.national_monthly_totals, history.NATIONAL_MONTHLY_TOTALS_SQL),
    (history.product_share_by_state, history.PRODUCT_SHARE_BY_STATE_SQL),
    (history.year_over_year_growth, history.YEAR_OVER_YEAR_GROWTH_SQL),
    (history.rolling_12_month_sales, history.ROLLING_12_MONTH_SALES_SQL),
    (history.year_to_date_sales, history.YEAR_TO_DATE_SALES_SQL),
    (history.missing_periods, history.MISSING_PERIODS_SQL),
    (history.top_states_by_product, history.TOP_STATES_BY_PRODUCT_SQL),
    (history.seasonal_profile, history.SEASONAL_PROFILE_SQL),
    (history.diesel_double_count_check, history.DIESEL_DOUBLE_COUNT_CHECK_SQL),
    (history.revision_history, history.REVISION_HISTORY_SQL),
    (history.key_version_history, history.KEY_VERSION_HISTORY_SQL),
    (history.delivery_diff, history.DELIVERY_DIFF_SQL),
    (history.revision_impact, history.REVISION_IMPACT_SQL),
    (history.feed_coverage, history.FEED_COVERAGE_SQL),
    (history.dedupe_repeated_records, history.DEDUPE_REPEATED_RECORDS_SQL),
    (history.unicode_canonical_names, history.UNICODE_CANONICAL_NAMES_SQL),
    (history.state_region_consistency, history.STATE_REGION_CONSISTENCY_SQL),
    (history.compact_output_job, history.COMPACT_OUTPUT_SQL),
    (history.mojibake_report, history.MOJIBAKE_REPORT_SQL),
    (deliveries.download_failures, deliveries.DOWNLOAD_FAILURES_SQL),
    (deliveries.late_downloads, deliveries.LATE_DOWNLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_mojibake_report_finds_misdecoded_states(spark, tmp_path):
    # Made-up records: one download whose state names were UTF-8 bytes read as ISO-8859-1.
    garbled = "SÃO BENTO".encode("utf-8").decode("latin-1")
    records = spark.createDataFrame(
        [(1, 1, garbled), (1, 2, "CAMPINA REAL"), (1, 3, garbled + "  "), (2, 1, "SÃO BENTO"), (2, 2, None)],
        "delivery_id bigint, line_no int, unidade_da_federacao string",
    )
    records.write.parquet(str(tmp_path / "feed_records.parquet"))
    rows = history.mojibake_report(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.delivery_id, r.n_rows, r.n_garbled) == (1, 3, 2)
    assert r.sample == garbled and r.repaired == "SÃO BENTO"


def test_header_drift_flags(spark, tmp_path):
    # Made-up download log rows with the header variants the publisher is known to send.
    rows = [
        (1, "oil", "ANO;MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;VENDAS"),
        (2, "oil", "\ufeffANO;MÊS;PRODUTO;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;VENDAS"),
        (3, "oil", "ANO; MÊS;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;Vendas (m³)"),
        (4, "oil", "ANO;ME\u0302S;GRANDE REGIÃO;UNIDADE DA FEDERAÇÃO;PRODUTO;vendas"),
        (5, "oil", "ANO;MES;mes;;PRODUTO;VENDAS"),
    ]
    df = spark.createDataFrame(rows, "delivery_id bigint, feed string, header_line string")
    df.write.parquet(str(tmp_path / "feed_deliveries.parquet"))
    out = {r.delivery_id: r for r in deliveries.header_drift_report(spark, str(tmp_path)).collect()}
    assert (out[1].same_set, out[1].same_order, out[1].collision) == (True, True, False)
    assert (out[2].same_set, out[2].same_order) == (True, False) and out[2].names[0] == "ANO"
    assert out[3].names[1] == "_MES" and out[3].names[5] == "Vendas_(m3)" and not out[3].same_set
    assert out[4].names[1] == "MES" and out[4].same_order
    assert out[5].collision and not out[5].same_set


def test_mojibake_report_matches_sql_where_downloads_were_misdecoded(spark):
    from conftest import data_root

    tables = str(data_root() / "sf0.1")
    assert assert_same_rows(history.mojibake_report(spark, tables), tables, history.MOJIBAKE_REPORT_SQL) >= 1


def test_download_chain_within_and_across_days(spark):
    start = datetime(2022, 1, 1, tzinfo=timezone.utc)
    hours = [0, 5, 5, 30, 31, 200, None]
    rows = [(i, "oil" if i % 3 else "diesel", start + timedelta(hours=h) if h is not None else None, 200) for i, h in enumerate(hours * 3)]
    rows.append((99, "oil", start, 503))
    log = spark.createDataFrame(rows, "delivery_id bigint, feed string, published_at timestamp, http_status int")
    expected = set()
    for feed in ("oil", "diesel"):
        order = sorted((r for r in rows if r[1] == feed and r[3] == 200), key=lambda r: (r[2] is not None, r[2] or start, r[0]))
        ids = [None, *(r[0] for r in order), None]
        expected |= {(ids[i], feed, ids[i - 1], ids[i + 1]) for i in range(1, len(ids) - 1)}
    assert {tuple(r) for r in download_chain(log).collect()} == expected


REPORTS = [
    history.current_sales,
    history.approx_volume_quantiles,
    checks.check_anomalies,
    checks.check_anomalies_approx,
    history.clean_annual_sales,
    serving.level_shifts,
    history.monthly_sales_by_region,
    history.national_monthly_totals,
    history.product_share_by_state,
    history.rolling_12_month_sales,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS)
def test_current_values_never_sort_the_raw_records(spark, sf0001, report):
    plan = plan_of(report(spark, sf0001))
    raw = [line for line in plan.splitlines() if "Aggregate(key" in line and "ano#" in line]
    assert raw and all("HashAggregate" in line for line in raw)


def test_texts_kept_with_current_values_need_no_sort_either(spark, sf0001):
    kept = current_sales_from_records(feed_records(spark, sf0001), feed_deliveries(spark, sf0001), keep=("vendas",))
    raw = [line for line in plan_of(kept).splitlines() if "Aggregate(key" in line and "ano#" in line]
    assert raw and all("HashAggregate" in line for line in raw)


CHANGES = [
    history.revision_history,
    history.revision_impact,
    history.key_version_history,
    history.delivery_diff,
]


@pytest.mark.parametrize("report", CHANGES)
def test_download_values_cross_the_network_once(spark, sf0001, report):
    plan = plan_of(report(spark, sf0001)).splitlines()
    values = [line for line in plan if "Exchange hashpartitioning(" in line and "product#" in line]
    assert values and len({line.partition("plan_id")[0].strip(" :+-") for line in values}) == 1
