"""Runnable jobs over a folder of tables.

Each job takes a session and the folder holding the input tables
(``invoice_lines.parquet``, ``rfm_metrics.parquet`` and so on), runs one
analysis with its documented defaults and returns the result. Jobs whose
result is a data product write it under the output root (see
:mod:`basketlens.session`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import approx, campaigns, cleaning, clusters, forecast, historical, lifetime, offers, profiling, returns, rfm
from basketlens.operators.models import fit_purchase_model, fit_spend_model
from basketlens.operators.ranking import with_row_number
from basketlens.plans import io
from basketlens.plans.pipelines import (
    customer_scorecard,
    forecast_backtest,
    historical_value_pipeline,
    monthly_segment_counts,
    predicted_value_pipeline,
    rfm_scores_pipeline,
    cohort_value,
    predicted_value_by_purchase_days,
    segment_history,
    segment_migration,
    segment_top_products,
    segment_value_crosstab,
)
from basketlens.plans.upserts import customer_totals_upsert, rfm_segment_upsert
from basketlens.session import materialize, new_output_path, output_path, stored
from basketlens.sources import lines as src


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_invoice_lines(spark, io.table_path(tables_dir, "invoice_lines"))


def _rfm_metrics(spark, tables_dir):
    return src.read_rfm_metrics(spark, io.table_path(tables_dir, "rfm_metrics"))


def _totals(spark, tables_dir):
    return src.read_customer_totals(spark, io.table_path(tables_dir, "customer_totals"))


def _summary(spark, tables_dir):
    return src.read_lifetime_summary(spark, io.table_path(tables_dir, "lifetime_summary"))


def _params(spark, tables_dir):
    return src.read_model_params(spark, io.table_path(tables_dir, "model_params"))


# --------------------------------------------------------------------------
# End-to-end jobs on invoice lines


def rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM segment of every paying customer, written as a table."""
    scored = rfm_scores_pipeline(_lines(spark, tables_dir))
    return io.write_job_table(spark, rfm.segments(scored), "rfm_segments")


def rfm_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM metrics, the three scores, the score code and the segment."""
    return rfm_scores_pipeline(_lines(spark, tables_dir))


def historical_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical lifetime value and tier of every customer, written."""
    return io.write_job_table(
        spark, historical_value_pipeline(_lines(spark, tables_dir)), "historical_value"
    )


def predicted_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts, discounted value and tier of repeat customers, written."""
    predicted, _, _ = predicted_value_pipeline(_lines(spark, tables_dir))
    return io.write_job_table(spark, predicted, "predicted_value")


def predicted_value_by_purchase_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast that counts days with purchases, not invoices; written."""
    predicted, _, _ = predicted_value_by_purchase_days(_lines(spark, tables_dir))
    return io.write_job_table(spark, predicted, "predicted_value_by_purchase_days")


def lines_without_resent_job(spark, tables_dir):
    """Invoice lines without those that were delivered again later, which go
    to a table of their own."""
    marked = stored(cleaning.mark_resent(_lines(spark, tables_dir)), "marked-lines")
    io.write_stored(marked.where("resent").drop("resent"), output_path(spark, "resent_lines"))
    return io.write_stored(marked.where("not resent").drop("resent"), output_path(spark, "lines_without_resent"))


def rfm_clean_lines_job(spark, tables_dir):
    return io.write_job_table(spark, cleaning.rfm_lines(_lines(spark, tables_dir)), "rfm_clean_lines")


def historical_clean_lines_job(spark, tables_dir):
    return io.write_job_table(
        spark, cleaning.historical_lines(_lines(spark, tables_dir)), "historical_clean_lines"
    )


def predicted_clean_lines_job(spark, tables_dir):
    capped, _ = cleaning.capped_lines(_lines(spark, tables_dir))
    return io.write_job_table(spark, capped, "predicted_clean_lines")


def rfm_csv_export_job(spark, tables_dir):
    """The RFM customer table as a CSV folder with a header."""
    scored = rfm_scores_pipeline(_lines(spark, tables_dir))
    return io.write_csv(rfm.segments(scored), output_path(spark, "rfm_csv_export"))


def historical_csv_export_job(spark, tables_dir):
    """Historical value and tier of every customer as a CSV folder."""
    return io.write_csv(historical_value_pipeline(_lines(spark, tables_dir)), output_path(spark, "historical_csv_export"))


def predicted_csv_export_numbered_job(spark, tables_dir):
    """The predicted value table as CSV, led by a 0-based row number in
    customer order."""
    predicted, _, _ = predicted_value_pipeline(_lines(spark, tables_dir))
    predicted = materialize(predicted)
    numbered = with_row_number(predicted, ["customer_id"], "_pos")
    numbered = numbered.select(
        (F.col("_pos") - 1).alias("row_id"), *forecast.PREDICTED_COLUMNS
    )
    return io.write_csv(numbered, output_path(spark, "predicted_csv_export_numbered"))


def segment_campaign_export_job(spark, tables_dir):
    """One folder of customer ids per RFM segment."""
    scored = rfm_scores_pipeline(_lines(spark, tables_dir))
    ids = scored.select("segment", F.col("customer_id").alias("new_customer_id"))
    written = io.write_partitioned(ids, output_path(spark, "segment_campaign_export"), "segment")
    return written.select("segment", "new_customer_id")


def line_quality_report_job(spark, tables_dir):
    return io.write_job_table(
        spark, profiling.line_quality_report(_lines(spark, tables_dir)), "line_quality_report"
    )


# --------------------------------------------------------------------------
# Profiles of the raw lines


def table_shape_job(spark, tables_dir):
    return profiling.table_shape(spark.read.parquet(io.table_path(tables_dir, "invoice_lines")))


def null_counts_job(spark, tables_dir):
    return profiling.null_counts(spark.read.parquet(io.table_path(tables_dir, "invoice_lines")))


def describe_columns_job(spark, tables_dir):
    return profiling.describe(_lines(spark, tables_dir), profiling.LINE_NUMERIC_COLUMNS)


def approx_describe_columns_job(spark, tables_dir):
    return profiling.approx_describe(_lines(spark, tables_dir), profiling.LINE_NUMERIC_COLUMNS)


def describe_rfm_metrics_job(spark, tables_dir):
    return profiling.describe(_rfm_metrics(spark, tables_dir), ("recency", "frequency", "monetary"))


def distinct_counts_job(spark, tables_dir):
    return profiling.distinct_counts(_lines(spark, tables_dir))


def approx_distinct_counts_job(spark, tables_dir):
    return profiling.approx_distinct_counts(_lines(spark, tables_dir))


def product_line_counts_job(spark, tables_dir):
    return profiling.product_line_counts(_lines(spark, tables_dir))


def approx_top_products_job(spark, tables_dir):
    return approx.approx_top_products(_lines(spark, tables_dir))


def product_quantities_job(spark, tables_dir):
    return profiling.product_quantities(_lines(spark, tables_dir))


def top_products_job(spark, tables_dir):
    return profiling.top_products(_lines(spark, tables_dir))


def invoice_totals_job(spark, tables_dir):
    return profiling.invoice_totals(_lines(spark, tables_dir))


def latest_invoice_date_job(spark, tables_dir):
    return profiling.latest_invoice_date(_lines(spark, tables_dir))


def preview_lines_job(spark, tables_dir):
    return profiling.preview_lines(_lines(spark, tables_dir))


# --------------------------------------------------------------------------
# Customer tables from lines


def rfm_metrics_job(spark, tables_dir):
    return rfm.rfm_metrics(cleaning.rfm_lines(_lines(spark, tables_dir)))


def customer_totals_job(spark, tables_dir):
    return historical.customer_totals(cleaning.historical_lines(_lines(spark, tables_dir)))


def lifetime_summary_job(spark, tables_dir):
    capped, _ = cleaning.capped_lines(_lines(spark, tables_dir))
    return lifetime.lifetime_summary(capped)


def _fence_rows(spark, fences: dict) -> DataFrame:
    schema = T.StructType(
        [T.StructField("variable", T.StringType())]
        + [T.StructField(n, T.DoubleType()) for n in ("p1", "p99", "lower", "upper")]
    )
    rows = [(name, *(fences[name][k] for k in ("p1", "p99", "lower", "upper"))) for name in ("quantity", "price")]
    return spark.createDataFrame(rows, schema)


def outlier_fences_job(spark, tables_dir):
    kept = cleaning.positive_lines(_lines(spark, tables_dir))
    return _fence_rows(spark, cleaning.outlier_fences(kept))


def approx_outlier_fences_job(spark, tables_dir):
    kept = cleaning.positive_lines(_lines(spark, tables_dir))
    return _fence_rows(spark, approx.approx_outlier_fences(kept, ("quantity", "price")))


# --------------------------------------------------------------------------
# Jobs on the customer RFM table


def rfm_segments_from_metrics_job(spark, tables_dir):
    return rfm.score_rfm(_rfm_metrics(spark, tables_dir))


def positive_spenders_job(spark, tables_dir):
    return rfm.positive_spenders(_rfm_metrics(spark, tables_dir))


def frequency_rank_job(spark, tables_dir):
    metrics = materialize(_rfm_metrics(spark, tables_dir).select("customer_id", "frequency"))
    return with_row_number(metrics, ["frequency", "customer_id"], "frequency_rank")


def recency_score_job(spark, tables_dir):
    return rfm.score_rfm(_rfm_metrics(spark, tables_dir)).select(
        "customer_id", "recency", "recency_score"
    )


def frequency_score_job(spark, tables_dir):
    return rfm.score_rfm(_rfm_metrics(spark, tables_dir)).select(
        "customer_id", "frequency", "frequency_score"
    )


def monetary_score_job(spark, tables_dir):
    return rfm.score_rfm(_rfm_metrics(spark, tables_dir)).select(
        "customer_id", "monetary", "monetary_score"
    )


def customers_by_score_job(spark, tables_dir):
    return rfm.customers_by_score(rfm.score_rfm(_rfm_metrics(spark, tables_dir)), "55")


def customers_by_segment_job(spark, tables_dir):
    return rfm.customers_by_segment(rfm.score_rfm(_rfm_metrics(spark, tables_dir)), "need_attention")


def segment_customer_ids_job(spark, tables_dir):
    return rfm.segment_customer_ids(rfm.score_rfm(_rfm_metrics(spark, tables_dir)), "new_customers")


def rfm_segment_summary_job(spark, tables_dir):
    return rfm.segment_summary(rfm.score_rfm(_rfm_metrics(spark, tables_dir)))


def approx_rfm_scores_job(spark, tables_dir):
    return approx.approx_rfm_scores(_rfm_metrics(spark, tables_dir))


# --------------------------------------------------------------------------
# Jobs on the customer totals table


def historical_value_from_totals_job(spark, tables_dir):
    return historical.historical_value(_totals(spark, tables_dir))


def repeat_churn_rate_job(spark, tables_dir):
    return historical.repeat_churn_rate(_totals(spark, tables_dir))


def value_tiers_job(spark, tables_dir):
    return historical.value_tiers(_totals(spark, tables_dir))


def historical_tier_summary_job(spark, tables_dir):
    valued = historical.historical_value(_totals(spark, tables_dir))
    return historical.tier_summary(valued, historical.HISTORICAL_MEASURES)


def top_historical_value_job(spark, tables_dir):
    valued = historical.historical_value(_totals(spark, tables_dir))
    return historical.top_by(valued, "cltv", 5, ["customer_id", "total_price", "cltv"])


def bottom_historical_value_job(spark, tables_dir):
    valued = historical.historical_value(_totals(spark, tables_dir))
    return historical.top_by(valued, "cltv", 5, ["customer_id", "total_price", "cltv"], descending=False)


# --------------------------------------------------------------------------
# Jobs on the lifetime summary


def repeat_customers_job(spark, tables_dir):
    return lifetime.repeat_customers(_summary(spark, tables_dir))


def purchase_model_fit_job(spark, tables_dir):
    repeat = materialize(lifetime.repeat_customers(_summary(spark, tables_dir)))
    m = fit_purchase_model(repeat)
    return spark.createDataFrame(
        [(m.r, m.alpha, m.a, m.b, m.customers)],
        "r double, alpha double, a double, b double, customers bigint",
    )


def spend_model_fit_job(spark, tables_dir):
    repeat = materialize(lifetime.repeat_customers(_summary(spark, tables_dir)))
    m = fit_spend_model(repeat)
    return spark.createDataFrame(
        [(m.p, m.q, m.v, m.customers)], "p double, q double, v double, customers bigint"
    )


def predicted_value_from_summary_job(spark, tables_dir):
    predicted, _, _ = forecast.predicted_value_from_summary(_summary(spark, tables_dir))
    return predicted


PREDICTED_MEASURES = {
    "recency": "double",
    "T": "double",
    "frequency": "long",
    "monetary": "double",
    "expected_purc_1_week": "double",
    "expected_purc_1_month": "double",
    "expected_purc_3_month": "double",
    "expected_average_profit": "double",
    "clv": "double",
}


def predicted_tier_summary_job(spark, tables_dir):
    predicted, _, _ = forecast.predicted_value_from_summary(_summary(spark, tables_dir))
    return historical.tier_summary(predicted, PREDICTED_MEASURES)


def top_predicted_value_job(spark, tables_dir, k: int = 10):
    predicted, _, _ = forecast.predicted_value_from_summary(_summary(spark, tables_dir))
    return historical.top_by(predicted, "clv", k, ["customer_id", "frequency", "monetary", "clv"])


def expected_purchases_job(spark, tables_dir):
    return forecast.expected_purchases_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))


def purchase_model_calibration_job(spark, tables_dir):
    return forecast.purchase_model_calibration(_summary(spark, tables_dir), _params(spark, tables_dir))


def expected_order_value_job(spark, tables_dir):
    return forecast.expected_order_value_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))


def discounted_clv_job(spark, tables_dir):
    return forecast.discounted_clv_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))


def total_expected_purchases_job(spark, tables_dir):
    return forecast.total_expected_purchases_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))


def top_expected_purchases_job(spark, tables_dir):
    scored = forecast.expected_purchases_by_set(
        _summary(spark, tables_dir), _params(spark, tables_dir),
        {"expected_purc_1_week": 1.0}, repeat_only=True,
    )
    return forecast.top_per_set(scored, "expected_purc_1_week", 10)


def top_expected_order_value_job(spark, tables_dir):
    scored = forecast.expected_order_value_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))
    return forecast.top_per_set(scored, "expected_average_profit", 10)


# --------------------------------------------------------------------------
# Campaigns


def products_bought_together_job(spark, tables_dir):
    return campaigns.products_bought_together(_lines(spark, tables_dir))


def first_purchase_products_job(spark, tables_dir):
    return campaigns.first_purchase_products(_lines(spark, tables_dir))


def campaign_control_groups_job(spark, tables_dir):
    """Control groups in every RFM segment, written to be looked up after the campaign."""
    segments = rfm_scores_pipeline(_lines(spark, tables_dir))
    return io.write_job_table(spark, campaigns.campaign_control_groups(segments), "campaign_control_groups")


# --------------------------------------------------------------------------
# Combined views


def customer_scorecard_job(spark, tables_dir):
    return customer_scorecard(_lines(spark, tables_dir))


def segment_value_crosstab_job(spark, tables_dir):
    return segment_value_crosstab(_lines(spark, tables_dir))


def segment_migration_job(spark, tables_dir):
    return segment_migration(_lines(spark, tables_dir))


def monthly_segment_counts_job(spark, tables_dir):
    return monthly_segment_counts(_lines(spark, tables_dir))


def segment_history_job(spark, tables_dir):
    return io.write_job_table(spark, segment_history(_lines(spark, tables_dir)), "segment_history")


def segment_top_products_job(spark, tables_dir):
    return segment_top_products(_lines(spark, tables_dir))


def cohort_value_job(spark, tables_dir):
    return cohort_value(_lines(spark, tables_dir))


def active_customer_probability_job(spark, tables_dir):
    return forecast.active_probability_by_set(_summary(spark, tables_dir), _params(spark, tables_dir))


def forecast_backtest_job(spark, tables_dir):
    return forecast_backtest(_lines(spark, tables_dir))


def rfm_segment_summary_from_lines_job(spark, tables_dir):
    """Customers, mean recency, frequency and spend per RFM segment, from raw
    invoice lines: the flagship question of the library."""
    return rfm.segment_summary(rfm_scores_pipeline(_lines(spark, tables_dir)))


# --------------------------------------------------------------------------
# Daily merges


def customer_totals_upsert_job(spark, tables_dir):
    """Merge the history of the lines, then the latest day, into a customer table."""
    return customer_totals_upsert(_lines(spark, tables_dir), new_output_path(spark, "customer_totals"))


def rfm_segment_upsert_job(spark, tables_dir):
    """Merge the history of the lines, then the latest day, into a segment table."""
    folder, lines = new_output_path(spark, "rfm_segments_daily"), _lines(spark, tables_dir)
    last_day = F.to_date(F.lit(lines.agg(F.max("loaded_at")).first()[0]))
    rfm_segment_upsert(lines.where(F.to_date("loaded_at") < last_day), folder)
    return rfm_segment_upsert(lines, folder)


# --------------------------------------------------------------------------
# Workbooks


def workbook_ingest_job(spark, tables_dir):
    """Type raw sheet rows into invoice lines; unreadable rows go to a
    quarantine table with their position and reason."""
    from basketlens.sources.workbook import mark_sheet_rows, split_marked

    rows = spark.read.parquet(io.table_path(tables_dir, "sheet_rows"))
    lines, quarantine = split_marked(materialize(mark_sheet_rows(rows)))
    io.write_job_table(spark, quarantine, "workbook_quarantine")
    return io.write_job_table(spark, lines, "workbook_lines")


def customer_product_offers_job(spark, tables_dir):
    return offers.customer_product_offers(_lines(spark, tables_dir))


def customer_clusters_job(spark, tables_dir):
    return clusters.customer_clusters(_rfm_metrics(spark, tables_dir))


def sales_after_returns_job(spark, tables_dir):
    """Sales less returned units; returned units without a sale go to their own table."""
    sales, unmatched = returns.sales_after_returns(_lines(spark, tables_dir))
    io.write_stored(unmatched, output_path(spark, "returns_without_sale"))
    return io.write_stored(sales, output_path(spark, "sales_after_returns"))
