"""Snapshot-grouped RFM scoring equals scoring each date on its own."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import as_timestamp
from basketlens.operators.snapshots import score_snapshots, snapshot_metrics
from basketlens.operators import cleaning, rfm
from basketlens.plans.pipelines import (
    month_starts,
    monthly_segment_counts,
    rfm_scores_pipeline,
    segment_history,
    segment_migration,
)
from basketlens.session import materialize
from basketlens.sources.lines import LINE_SCHEMA, read_invoice_lines


def _lines(spark, tables):
    return read_invoice_lines(spark, os.path.join(tables, "invoice_lines.parquet"))


def test_grouped_scores_match_single_dates(spark, small_tables):
    lines = _lines(spark, small_tables)
    dates = [dt.datetime(2024, 9, 1), dt.datetime(2025, 3, 15, 12), dt.datetime(2025, 12, 21)]
    grouped = score_snapshots(snapshot_metrics(cleaning.rfm_lines(lines), dates), block_rows=17)
    got = {(r["snapshot"], r["customer_id"]): (r["recency"], r["frequency"], r["monetary"],
                                              r["recency_score"], r["frequency_score"], r["segment"])
           for r in grouped.collect()}
    expected = {}
    for i, d in enumerate(dates):
        earlier = lines.where(F.col("invoice_date") < as_timestamp(d))
        for r in rfm_scores_pipeline(earlier, d).collect():
            expected[(i, r["customer_id"])] = (r["recency"], r["frequency"], r["monetary"],
                                               r["recency_score"], r["frequency_score"], r["segment"])
    assert set(got) == set(expected)
    for key, row in expected.items():
        g = got[key]
        assert g[:2] == row[:2] and math.isclose(g[2], row[2], rel_tol=1e-9) and g[3:] == row[3:], key


def counts_by_snapshot(lines: DataFrame, snapshots=None) -> DataFrame:
    """The same counts, one snapshot at a time with the single-date job."""
    snapshots = snapshots or month_starts()
    clean = materialize(cleaning.rfm_lines(lines))
    parts = []
    for d in snapshots:
        earlier = clean.where(F.col("invoice_date") < as_timestamp(d))
        scored = rfm.score_rfm(rfm.rfm_metrics(earlier, d))
        parts.append(
            scored.groupBy("segment").agg(
                F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
            ).select(as_timestamp(d).alias("as_of"), "segment", "customers", "monetary")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_monthly_counts_match_loop(spark, small_tables):
    lines = _lines(spark, small_tables)
    fast = sorted((r["as_of"], r["segment"], r["customers"], round(r["monetary"], 6))
                  for r in monthly_segment_counts(lines).collect())
    slow = sorted((r["as_of"], r["segment"], r["customers"], round(r["monetary"], 6))
                  for r in counts_by_snapshot(lines).collect())
    assert fast == slow


def test_migration_matches_two_single_dates(spark, small_tables):
    lines = _lines(spark, small_tables)
    first, second = "2025-06-21 00:00:00", "2025-12-21 00:00:00"

    def segs(as_of):
        earlier = lines.where(F.col("invoice_date") < as_timestamp(as_of))
        return {r["customer_id"]: r["segment"] for r in rfm_scores_pipeline(earlier, as_of).collect()}

    a, b = segs(first), segs(second)
    expected = {}
    for cid in set(a) | set(b):
        key = (a.get(cid), b.get(cid))
        expected[key] = expected.get(key, 0) + 1
    got = {(r["from_segment"], r["to_segment"]): r["customers"]
           for r in segment_migration(lines, first, second).collect()}
    assert got == expected


def test_extreme_and_cancelled_out_amounts(spark):
    at = dt.datetime(2025, 11, 3)
    row = lambda invoice, price, customer: (invoice, "1", "MUG", 1, at, price, customer, "France", at)
    rows = [row("1", 0.1, 1), row("2", 0.2, 1), row("3", -0.3, 1), row("4", 1e21, 2), row("5", float("inf"), 3), row("6", 1.0, 4)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    spent = {row["customer_id"]: row["monetary"] for row in rfm_scores_pipeline(lines).collect()}
    assert spent == {2: 1e21, 3: math.inf, 4: 1.0}  # the first spent 0 in all
    dates = [dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 21)]
    assert counts_of(monthly_segment_counts(lines, dates)) == 6
    assert counts_of(segment_migration(lines)) == 3
    assert {row[0] for row in segment_history(lines).select("customer_id").collect()} == {2, 3, 4}


def counts_of(table) -> int:
    return table.agg(F.sum("customers")).first()[0]
