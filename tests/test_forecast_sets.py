"""Forecasts under given parameter sets."""

from __future__ import annotations

import math
import os

import pytest

from basketlens.operators import forecast
from basketlens.plans import jobs
from basketlens.sources.lines import read_lifetime_summary, read_model_params


def test_calibration_expected_sums_to_customers(spark, small_tables):
    summary = read_lifetime_summary(spark, os.path.join(small_tables, "lifetime_summary.parquet"))
    params = read_model_params(spark, os.path.join(small_tables, "model_params.parquet"))
    rows = forecast.purchase_model_calibration(summary, params).collect()
    customers = summary.where("frequency > 1").count()
    by_set = {}
    for r in rows:
        by_set.setdefault(r["param_set_id"], []).append(r)
    assert len(by_set) == params.count()
    for bins in by_set.values():
        assert len(bins) == 8
        assert sum(b["expected"] for b in bins) == pytest.approx(customers, rel=1e-9)
        assert sum(b["actual"] for b in bins) == customers
        assert {b["purchases"] for b in bins if b["actual"]} <= {"2", "3", "4", "5", "6", "7+"}


def test_expected_purchases_grow_with_horizon(spark, small_tables):
    summary = read_lifetime_summary(spark, os.path.join(small_tables, "lifetime_summary.parquet"))
    params = read_model_params(spark, os.path.join(small_tables, "model_params.parquet"))
    rows = forecast.expected_purchases_by_set(summary, params).collect()
    assert len(rows) == summary.count() * params.count()
    for r in rows:
        assert 0 <= r["expected_purc_1_week"] <= r["expected_purc_1_month"] <= r["expected_purc_3_month"]
    clv = forecast.discounted_clv_by_set(summary, params, months=3).collect()
    longer = {(r["param_set_id"], r["customer_id"]): r["clv"]
              for r in forecast.discounted_clv_by_set(summary, params, months=6).collect()}
    for r in clv:
        if r["clv"] is not None:
            assert longer[(r["param_set_id"], r["customer_id"])] >= r["clv"]


def test_reports_on_forecasts_match_their_tables(spark, small_tables):
    """Tiers, top customers and the numbered export against plain sorting and sums."""
    predicted = jobs.predicted_value_from_summary_job(spark, small_tables).collect()
    tiers = {row["segment"]: row for row in jobs.predicted_tier_summary_job(spark, small_tables).collect()}
    assert set(tiers) == {"A", "B", "C", "D"}
    for tier, row in tiers.items():
        members = [x for x in predicted if x["segment"] == tier]
        assert row["customers"] == len(members)
        for measure in ("expected_purc_1_week", "clv"):
            total = math.fsum(x[measure] for x in members)
            assert row[f"{measure}_sum"] == pytest.approx(total) and row[f"{measure}_mean"] == pytest.approx(total / len(members))

    best = sorted(predicted, key=lambda x: (-x["clv"], x["customer_id"]))[:10]
    assert sorted(x["customer_id"] for x in jobs.top_predicted_value_job(spark, small_tables).collect()) == sorted(x["customer_id"] for x in best)

    values = {}
    for row in jobs.expected_order_value_job(spark, small_tables).collect():
        if row["expected_average_profit"] is not None:
            values.setdefault(row["param_set_id"], []).append((-row["expected_average_profit"], row["customer_id"]))
    top = {}
    for row in jobs.top_expected_order_value_job(spark, small_tables).collect():
        top.setdefault(row["param_set_id"], set()).add(row["customer_id"])
    assert top == {name: {customer for _, customer in sorted(rows)[:10]} for name, rows in values.items()}

    numbered = jobs.predicted_csv_export_numbered_job(spark, small_tables).collect()
    assert sorted(row["row_id"] for row in numbered) == list(range(len(numbered)))
    assert [row["customer_id"] for row in sorted(numbered, key=lambda x: x["row_id"])] == sorted(row["customer_id"] for row in numbered)
