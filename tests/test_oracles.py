"""Each job against its DuckDB reference SQL on the small and odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from basketlens.operators import campaigns, cleaning, forecast, historical, lifetime, offers, profiling, rfm
from basketlens.plans import jobs, pipelines, upserts

TABLES = ("invoice_lines", "rfm_metrics", "customer_totals", "lifetime_summary", "model_params")

CASES = {
    "table_shape": (jobs.table_shape_job, profiling.TABLE_SHAPE_SQL),
    "null_counts": (jobs.null_counts_job, profiling.NULL_COUNTS_SQL),
    "distinct_counts": (jobs.distinct_counts_job, profiling.DISTINCT_COUNTS_SQL),
    "product_line_counts": (jobs.product_line_counts_job, profiling.PRODUCT_LINE_COUNTS_SQL),
    "product_quantities": (jobs.product_quantities_job, profiling.PRODUCT_QUANTITIES_SQL),
    "top_products": (jobs.top_products_job, profiling.TOP_PRODUCTS_SQL),
    "invoice_totals": (jobs.invoice_totals_job, profiling.INVOICE_TOTALS_SQL),
    "latest_invoice_date": (jobs.latest_invoice_date_job, profiling.LATEST_INVOICE_DATE_SQL),
    "preview_lines": (jobs.preview_lines_job, profiling.PREVIEW_LINES_SQL),
    "describe_columns": (jobs.describe_columns_job, profiling.DESCRIBE_COLUMNS_SQL),
    "describe_rfm_metrics": (jobs.describe_rfm_metrics_job, profiling.DESCRIBE_RFM_METRICS_SQL),
    "line_quality_report": (jobs.line_quality_report_job, profiling.LINE_QUALITY_REPORT_SQL),
    "rfm_clean_lines": (jobs.rfm_clean_lines_job, cleaning.RFM_CLEAN_LINES_SQL),
    "historical_clean_lines": (jobs.historical_clean_lines_job, cleaning.HISTORICAL_CLEAN_LINES_SQL),
    "predicted_clean_lines": (jobs.predicted_clean_lines_job, cleaning.PREDICTED_CLEAN_LINES_SQL),
    "outlier_fences": (jobs.outlier_fences_job, cleaning.OUTLIER_FENCES_SQL),
    "rfm_metrics": (jobs.rfm_metrics_job, rfm.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores_job, rfm.RFM_SCORES_SQL),
    "rfm_segments": (jobs.rfm_segments_job, rfm.RFM_SEGMENTS_SQL),
    "rfm_csv_export": (jobs.rfm_csv_export_job, rfm.RFM_SEGMENTS_SQL),
    "segment_campaign_export": (jobs.segment_campaign_export_job, rfm.SEGMENT_CAMPAIGN_EXPORT_SQL),
    "rfm_segments_from_metrics": (jobs.rfm_segments_from_metrics_job, rfm.RFM_SCORES_FROM_METRICS_SQL),
    "positive_spenders": (jobs.positive_spenders_job, rfm.POSITIVE_SPENDERS_SQL),
    "frequency_rank": (jobs.frequency_rank_job, rfm.FREQUENCY_RANK_SQL),
    "recency_score": (jobs.recency_score_job, rfm.RECENCY_SCORE_SQL),
    "frequency_score": (jobs.frequency_score_job, rfm.FREQUENCY_SCORE_SQL),
    "monetary_score": (jobs.monetary_score_job, rfm.MONETARY_SCORE_SQL),
    "customers_by_score": (jobs.customers_by_score_job, rfm.CUSTOMERS_BY_SCORE_SQL),
    "customers_by_segment": (jobs.customers_by_segment_job, rfm.CUSTOMERS_BY_SEGMENT_SQL),
    "segment_customer_ids": (jobs.segment_customer_ids_job, rfm.SEGMENT_CUSTOMER_IDS_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary_job, rfm.RFM_SEGMENT_SUMMARY_SQL),
    "customer_totals": (jobs.customer_totals_job, historical.CUSTOMER_TOTALS_SQL),
    "customer_totals_upsert": (jobs.customer_totals_upsert_job, upserts.CUSTOMER_TOTALS_AFTER_MERGES_SQL),
    "repeat_churn_rate": (jobs.repeat_churn_rate_job, historical.REPEAT_CHURN_RATE_SQL),
    "historical_value": (jobs.historical_value_job, historical.HISTORICAL_VALUE_SQL),
    "historical_value_from_totals": (jobs.historical_value_from_totals_job, historical.HISTORICAL_VALUE_FROM_TOTALS_SQL),
    "value_tiers": (jobs.value_tiers_job, historical.VALUE_TIERS_SQL),
    "historical_tier_summary": (jobs.historical_tier_summary_job, historical.HISTORICAL_TIER_SUMMARY_SQL),
    "top_historical_value": (jobs.top_historical_value_job, historical.TOP_HISTORICAL_VALUE_SQL),
    "bottom_historical_value": (jobs.bottom_historical_value_job, historical.BOTTOM_HISTORICAL_VALUE_SQL),
    "lifetime_summary": (jobs.lifetime_summary_job, lifetime.LIFETIME_SUMMARY_SQL),
    "historical_csv_export": (jobs.historical_csv_export_job, historical.HISTORICAL_VALUE_SQL),
    "lines_without_resent": (jobs.lines_without_resent_job, cleaning.LINES_WITHOUT_RESENT_SQL),
    "first_purchase_products": (jobs.first_purchase_products_job, campaigns.FIRST_PURCHASE_PRODUCTS_SQL),
    "customer_product_offers": (jobs.customer_product_offers_job, offers.CUSTOMER_PRODUCT_OFFERS_SQL),
    "cohort_value": (jobs.cohort_value_job, pipelines.COHORT_VALUE_SQL),
    "active_customer_probability": (jobs.active_customer_probability_job, forecast.ACTIVE_PROBABILITY_SQL),
    "repeat_customers": (jobs.repeat_customers_job, lifetime.REPEAT_CUSTOMERS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def run_duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, [tuple(_norm(v) for v in r) for r in result.fetchall()]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_tables, odd_tables, folder, name):
    tables_dir = small_tables if folder == "small" else odd_tables
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, expected = run_duckdb(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
