"""Jobs that write their output, forecasts from raw lines, and views over segments."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketlens.operators import approx, cleaning, forecast, historical, lifetime, rfm
from basketlens.plans import io, jobs, pipelines
from basketlens.sources.lines import read_invoice_lines
from basketlens.sources.workbook import parse_invoice_date

LINES = "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string, loaded_at timestamp_ntz"


def line(invoice: str, day: str, customer: int, price: float = 1.0, quantity: int = 1, code: str = "10001", loaded: str = "2025-12-20"):
    at = dt.datetime.fromisoformat
    return (invoice, code, "MUG", quantity, at(day), price, customer, "France", at(loaded))


@pytest.mark.parametrize("job", ["rfm_segments", "rfm_csv_export", "historical_csv_export", "segment_campaign_export"])
def test_second_run_replaces_the_first(spark, tmp_path, job):
    found = []
    for name, customers in (("one", range(1, 9)), ("two", range(20, 24))):
        rows = [line(f"5{i}", "2025-11-03 10:00", i, price=float(i)) for i in customers]
        spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / name / "invoice_lines.parquet"))
        table = getattr(jobs, f"{job}_job")(spark, str(tmp_path / name))
        files = table.inputFiles()
        column = "new_customer_id" if "new_customer_id" in table.columns else "customer_id"
        found.append(sorted(x[0] for x in table.select(column).collect()))
    assert found == [list(range(1, 9)), list(range(20, 24))]
    folder = files[0].removeprefix("file://").split(job)[0] + job
    reader = spark.read.option("header", True).csv if "csv" in job else spark.read.parquet
    assert reader(folder).count() == 4


def test_failed_run_keeps_earlier_output(spark, tmp_path):
    path = str(tmp_path / "table")
    io.write_table(spark.range(3), path)
    with pytest.raises(Exception):
        io.write_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3


def test_equal_spend_ties_whatever_the_lines(spark):
    # 0.1 + 0.2 and 0.3 differ as doubles
    rows = [line("1", "2025-11-03", 1, 0.1), line("2", "2025-11-04", 1, 0.2), line("3", "2025-11-03", 2, 0.3), line("4", "2025-11-03", 3, 9.0), line("5", "2025-11-03", 4, 0.2)]
    lines = spark.createDataFrame(rows, LINES)
    value = {x.customer_id: x for x in pipelines.historical_value_pipeline(lines).collect()}
    scores = {x.customer_id: x for x in pipelines.rfm_scores_pipeline(lines).collect()}
    assert value[1].total_price == value[2].total_price and value[1].segment == value[2].segment
    assert scores[1].monetary_score == scores[2].monetary_score


def test_repeat_purchases_come_a_day_later(spark):
    rows = [line("1", "2025-10-01 12:00", 1), line("2", "2025-10-02 11:59", 1), line("3", "2025-10-02 12:00", 1), line("4", "2025-10-20 09:00", 1),
            line("5", "2025-10-01 12:00", 2), line("6", "2025-10-01 18:00", 2), line("7", "2025-10-01 12:00", 3)]
    lines = spark.createDataFrame(rows, LINES).withColumn("total_price", F.col("price"))
    found = {x.customer_id: x for x in lifetime.lifetime_with_repeats(lines).collect()}
    assert {k: (x.frequency, x.repeats) for k, x in found.items()} == {1: (4, 2), 2: (2, 0)}
    days = {x.customer_id: x for x in lifetime.purchase_days_summary(lines).collect()}
    assert {k: (x.frequency, x.orders, round(7 * x.recency), round(7 * x["T"]), x.monetary) for k, x in days.items()} == {1: (2, 3, 19, 81, 4 / 3), 2: (0, 1, 0, 81, 2.0)}


def test_forecasts_from_raw_lines(spark, small_tables):
    lines = read_invoice_lines(spark, io.table_path(small_tables, "invoice_lines"))
    customers = lifetime.lifetime_summary(cleaning.capped_lines(lines)[0]).count()
    for pipeline in (pipelines.predicted_value_pipeline, pipelines.predicted_value_by_purchase_days):
        table, purchase, spend = pipeline(lines)
        rows = table.collect()
        assert len(rows) == customers and min(purchase.r, purchase.alpha, purchase.a, purchase.b, spend.p, spend.q, spend.v) > 1e-3
        for x in rows:
            assert 0 <= x.expected_purc_1_week <= x.expected_purc_1_month <= x.expected_purc_3_month
        assert set(Counter(x.segment for x in rows if x.clv is not None)) == set("ABCD")
    tested = pipelines.forecast_backtest(lines).collect()
    predicted, actual = (sum(x[name] for x in tested) for name in ("predicted_purchases", "actual_purchases"))
    assert 0.5 < predicted / actual < 2


def test_top_predictions_agree_with_the_full_table(spark, small_tables):
    rows = jobs.expected_purchases_job(spark, small_tables).collect()
    repeat = {x.customer_id for x in jobs.repeat_customers_job(spark, small_tables).collect()}
    best = defaultdict(list)
    for x in rows:
        if x.customer_id in repeat:
            best[x.param_set_id].append((-x.expected_purc_1_week, x.customer_id))
    top = defaultdict(list)
    for x in jobs.top_expected_purchases_job(spark, small_tables).collect():
        top[x.param_set_id].append(x.customer_id)
    for name, found in best.items():
        assert sorted(top[name]) == sorted(c for _, c in sorted(found)[:10])
    totals = {x.param_set_id: x for x in jobs.total_expected_purchases_job(spark, small_tables).collect()}
    for name in best:
        total = sum(x.expected_purc_3_month for x in rows if x.param_set_id == name and x.customer_id in repeat)
        assert totals[name].customers == len(repeat) and totals[name].expected_purchases_12_weeks == pytest.approx(total)


def test_segment_history_gives_the_monthly_counts(spark, small_tables):
    lines = read_invoice_lines(spark, io.table_path(small_tables, "invoice_lines"))
    history, dates = pipelines.segment_history(lines).collect(), pipelines.month_starts()
    counts = Counter()
    for x in history:
        covered = [d for d in dates if x.valid_from <= d and (x.valid_to is None or d < x.valid_to)]
        assert len(covered) == x.snapshots
        counts.update((d, x.segment) for d in covered)
    assert counts == {(x.as_of, x.segment): x.customers for x in pipelines.monthly_segment_counts(lines).collect()}


def test_segment_top_products(spark):
    rows = [line("1", "2025-12-01", 1, code="A"), line("1", "2025-12-01", 1, code="A"), line("2", "2025-12-01", 2, code="A"), line("3", "2025-12-01", 2, code="b"), line("4", "2025-12-01", 1, code="B", quantity=3), line("5", "2025-12-01", 1, code="C", quantity=-1)]
    lines = spark.createDataFrame(rows, LINES)
    segments = {x.customer_id: x.segment for x in pipelines.rfm_scores_pipeline(lines).collect()}
    found = [tuple(x) for x in pipelines.segment_top_products(lines).collect()]
    if segments[1] == segments[2]:
        assert found == [(segments[1], 1, "A", 2, 1.0, 3), (segments[1], 2, "B", 1, 0.5, 3), (segments[1], 3, "b", 1, 0.5, 1)]
    else:
        assert sorted(found) == sorted([(segments[1], 1, "A", 1, 1.0, 2), (segments[1], 2, "B", 1, 1.0, 3), (segments[2], 1, "A", 1, 1.0, 1), (segments[2], 2, "b", 1, 1.0, 1)])


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_workbook_dates_don_t_depend_on_the_time_zone(spark, zone):
    cells = ["31/03/2024 01:30", "2024-03-31 01:30:00", "31/02/2025 10:00", "45382.0625"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = [x[0] for x in spark.createDataFrame([(x,) for x in cells], "c string").select(parse_invoice_date(F.col("c"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    at = dt.datetime(2024, 3, 31, 1, 30)
    assert found == [at, at, None, at]


def test_approximate_scores_with_a_large_tied_group(spark):
    rows = [(i, 50 if 150 <= i < 450 else i, 1 + i % 5, float(i + 1)) for i in range(1000)]
    metrics = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double")
    exact = {x.customer_id: (x.recency_score, x.frequency_score) for x in rfm.score_rfm(metrics).collect()}
    found = {x.customer_id: (x.recency_score, x.frequency_score) for x in approx.approx_rfm_scores(metrics).collect()}
    assert sum(found[i] != exact[i] for i in exact) <= 20


def test_approximate_top_products(spark, small_tables):
    exact = {x.description: x.lines for x in jobs.product_line_counts_job(spark, small_tables).collect()}
    found = jobs.approx_top_products_job(spark, small_tables).collect()
    least = sorted(exact.values())[-5]
    assert len(found) == 5 and all(abs(x.lines - exact[x.description]) <= 0.01 * sum(exact.values()) for x in found)
    assert all(exact[x.description] >= 0.99 * least for x in found)
