"""Approximate jobs stay within their stated error of the exact ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketlens.operators import approx, cleaning, profiling, rfm
from basketlens.sources.lines import read_invoice_lines, read_rfm_metrics


def test_approx_rfm_scores_close_to_exact(spark, medium_tables):
    metrics = read_rfm_metrics(spark, os.path.join(medium_tables, "rfm_metrics.parquet"))
    exact = {r["customer_id"]: (r["recency_score"], r["frequency_score"])
             for r in rfm.score_rfm(metrics).collect()}
    got = {r["customer_id"]: (r["recency_score"], r["frequency_score"], r["recency"])
           for r in approx.approx_rfm_scores(metrics).collect()}
    assert set(got) == set(exact)
    differ = 0
    for cid, (r, f, _) in got.items():
        er, ef = exact[cid]
        assert abs(r - er) <= 1 and abs(f - ef) <= 1
        differ += (r, f) != (er, ef)
    assert differ <= 0.02 * len(got)
    by_recency = {}
    for r, _, rec in got.values():
        by_recency.setdefault(rec, set()).add(r)
    assert all(len(s) == 1 for s in by_recency.values())


def test_approx_fences_within_rank_error(spark, small_tables):
    lines = read_invoice_lines(spark, os.path.join(small_tables, "invoice_lines.parquet"))
    kept = cleaning.positive_lines(lines)
    fences = approx.approx_outlier_fences(kept)
    for c in ("quantity", "price"):
        values = sorted(r[0] for r in kept.select(F.col(c).cast("double")).collect())
        n = len(values)

        def q(f):
            pos = (n - 1) * f
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            return values[lo] + (pos - lo) * (values[hi] - values[lo])

        assert q(0.005) <= fences[c]["p1"] <= q(0.015)
        assert q(0.985) <= fences[c]["p99"] <= q(0.995)


def test_approx_counts_and_describe(spark, small_tables):
    lines = read_invoice_lines(spark, os.path.join(small_tables, "invoice_lines.parquet"))
    exact = profiling.distinct_counts(lines).collect()[0]
    est = profiling.approx_distinct_counts(lines).collect()[0]
    for c in ("distinct_descriptions", "distinct_invoices"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]
    approx_rows = {r["column"]: r for r in profiling.approx_describe(lines, ("quantity", "price")).collect()}
    exact_rows = {r["column"]: r for r in profiling.describe(lines, ("quantity", "price")).collect()}
    for c in ("quantity", "price"):
        values = sorted(r[0] for r in lines.select(F.col(c).cast("double")).where(
            F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).collect())
        n = len(values)
        assert approx_rows[c]["count"] == exact_rows[c]["count"] == n
        for name, f in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = approx_rows[c][name]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - (n - 1) * f) for i in ranks) <= 0.01 * n + 1
