"""End-to-end pipelines from raw invoice lines, and views that combine them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import DAYS_PER_WEEK, add_money, as_timestamp, money, sum_money
from basketlens.operators import cleaning, forecast, historical, lifetime, rfm
from basketlens.operators.models import fit_purchase_model, with_expected_purchases
from basketlens.operators.snapshots import score_snapshots, snapshot_metrics
from basketlens.session import materialize

DEFAULT_AS_OF = rfm.DEFAULT_AS_OF


def rfm_scores_pipeline(lines: DataFrame, as_of=DEFAULT_AS_OF, block_rows: int | None = None) -> DataFrame:
    """Raw lines to scored RFM customers (metrics, scores, code, segment)."""
    metrics = rfm.rfm_metrics(cleaning.rfm_lines(lines), as_of)
    return rfm.score_rfm(metrics, block_rows)


def historical_value_pipeline(lines: DataFrame, profit: float = 0.10, block_rows: int | None = None) -> DataFrame:
    """Raw lines to historical value and tier per customer."""
    totals = historical.customer_totals(cleaning.historical_lines(lines))
    return historical.historical_value(totals, profit, block_rows)


def predicted_value_pipeline(
    lines: DataFrame,
    as_of=DEFAULT_AS_OF,
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_penalty: float = 0.001,
    spend_penalty: float = 0.01,
    block_rows: int | None = None,
):
    """Raw lines to forecasts, discounted value and tier of repeat customers.

    Returns ``(table, purchase model, spend model)``.
    """
    capped, _ = cleaning.capped_lines(lines, block_rows)
    return forecast.predicted_value(
        lifetime.lifetime_with_repeats(capped, as_of), "repeats", "frequency",
        months, discount_rate, purchase_penalty, spend_penalty, block_rows,
    )


def predicted_value_by_purchase_days(lines: DataFrame, as_of=DEFAULT_AS_OF, **options):
    """The same forecast in which all orders of a day are one purchase and only
    later days count as repeat purchases. Customers who came back on no other
    day stay in, with no repeat purchase and one order for the spend model."""
    capped, _ = cleaning.capped_lines(lines)
    return forecast.predicted_value(lifetime.purchase_days_summary(capped, as_of), "frequency", "orders", **options)


def customer_scorecard(lines: DataFrame, as_of=DEFAULT_AS_OF, profit: float = 0.10) -> DataFrame:
    """One row per customer known to any of the three jobs: RFM segment and
    spend, historical value and tier, predicted value and tier. The three
    customer tables are joined on the customer key, each already one row per
    customer."""
    seg = rfm_scores_pipeline(lines, as_of).select(
        "customer_id", F.col("segment").alias("rfm_segment"), "monetary"
    )
    hist = historical_value_pipeline(lines, profit).select(
        "customer_id", "cltv", F.col("segment").alias("historical_segment")
    )
    pred, _, _ = predicted_value_pipeline(lines, as_of)
    pred = pred.select("customer_id", "clv", F.col("segment").alias("predicted_segment"))
    joined = seg.join(hist, "customer_id", "full_outer").join(pred, "customer_id", "full_outer")
    return joined.select(
        "customer_id", "rfm_segment", "monetary", "cltv", "historical_segment", "clv", "predicted_segment"
    )


def segment_value_crosstab(lines: DataFrame, as_of=DEFAULT_AS_OF, profit: float = 0.10) -> DataFrame:
    """Customers and their historical spend by RFM segment and value tier."""
    seg = rfm_scores_pipeline(lines, as_of).select(
        "customer_id", F.col("segment").alias("rfm_segment")
    )
    hist = historical_value_pipeline(lines, profit).where(F.col("segment").isNotNull()).select(
        "customer_id", F.col("segment").alias("tier"), "total_price"
    )
    return (
        seg.join(hist, "customer_id")
        .groupBy("rfm_segment", "tier")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_price").alias("total_price"))
    )


def segment_migration(
    lines: DataFrame,
    first_as_of="2025-06-21 00:00:00",
    second_as_of="2025-12-21 00:00:00",
    block_rows: int | None = None,
) -> DataFrame:
    """How many customers moved from each segment at the first date to each
    segment at the second; a customer absent at one date has a null there.

    Both dates are scored in one grouped pass; each customer then has at most
    two rows, pivoted by a grouping on the customer key."""
    dates = [dt.datetime.fromisoformat(str(first_as_of)), dt.datetime.fromisoformat(str(second_as_of))]
    order = sorted(dates)
    from_idx, to_idx = order.index(dates[0]), order.index(dates[1])
    scored = score_snapshots(snapshot_metrics(cleaning.rfm_lines(lines), order), block_rows)
    per_customer = scored.groupBy("customer_id").agg(
        F.max(F.when(F.col("snapshot") == from_idx, F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("snapshot") == to_idx, F.col("segment"))).alias("to_segment"),
    )
    return per_customer.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def month_starts(first: str = "2024-02-01", last: str = "2026-01-01") -> list[dt.datetime]:
    """First day of every month from ``first`` to ``last`` inclusive."""
    start = dt.datetime.fromisoformat(first)
    end = dt.datetime.fromisoformat(last)
    out = []
    y, m = start.year, start.month
    while dt.datetime(y, m, 1) <= end:
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_segment_counts(lines: DataFrame, snapshots=None, block_rows: int | None = None) -> DataFrame:
    """Segment sizes and spend at the start of every month, each snapshot
    scored over the customers known at that date (lines dated before it).

    All snapshots are computed together: one pass tags lines with the first
    snapshot they count for, and the rankings run within each snapshot.
    """
    snapshots = snapshots or month_starts()
    metrics = snapshot_metrics(cleaning.rfm_lines(lines), snapshots)
    scored = score_snapshots(metrics, block_rows)
    return scored.groupBy("as_of", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )


def segment_history(lines: DataFrame, snapshots=None, block_rows: int | None = None) -> DataFrame:
    """Each customer's segments as dated intervals over the snapshot dates.

    One row per customer and longest run of consecutive snapshots with one
    segment: ``valid_from`` is its first date, ``valid_to`` the date after it
    (null when it lasts to the end) and ``snapshots`` its length.
    """
    dates = sorted(snapshots or month_starts())
    scored = score_snapshots(snapshot_metrics(cleaning.rfm_lines(lines), dates), block_rows)
    place = F.row_number().over(Window.partitionBy("customer_id", "segment").orderBy("snapshot"))
    runs = scored.withColumn("run", F.col("snapshot") - place).groupBy("customer_id", "segment", "run").agg(
        F.min("snapshot").alias("first"), F.max("snapshot").alias("last"), F.count("*").alias("snapshots"))
    date = lambda index: F.get(F.array(*map(as_timestamp, dates)), index.cast("int"))
    return runs.select("customer_id", "segment", date(F.col("first")).alias("valid_from"), date(F.col("last") + 1).alias("valid_to"), "snapshots")


def segment_top_products(lines: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` products that most customers of each RFM segment bought."""
    segments = materialize(rfm_scores_pipeline(lines, as_of).select("customer_id", "segment"))
    sizes = segments.groupBy("segment").agg(F.count("*").alias("members"))
    bought = cleaning.rfm_lines(lines).where("quantity > 0").groupBy("customer_id", "stock_code").agg(F.sum("quantity").alias("quantity"))
    products = bought.join(segments, "customer_id").groupBy("segment", "stock_code").agg(
        F.count("*").alias("customers"), F.sum("quantity").alias("quantity"))
    position = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("customers"), "stock_code")).cast("long")
    top = products.withColumn("position", position).where(F.col("position") <= k).join(sizes, "segment")
    return top.select("segment", "position", "stock_code", "customers", (F.col("customers") / F.col("members")).alias("share"), "quantity")


def cohort_value(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, followed over later months.

    One row per cohort and month with purchases: how many of the cohort bought,
    what they spent, and the spend per cohort customer up to then.
    """
    month = F.trunc("invoice_date", "month")
    monthly = cleaning.historical_lines(lines).groupBy("customer_id", month.alias("month")).agg(sum_money("total_price").alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active_customers"), add_money("spend").alias("spend"))
    by_month = Window.partitionBy("cohort").orderBy("month")  # one row per month
    customers = F.first("active_customers").over(by_month)
    return active.select(
        "cohort",
        F.round(F.months_between("month", "cohort")).cast("long").alias("months_since"),
        customers.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / customers).alias("retention"),
        money("spend").alias("spend"),
        (money(add_money("spend", by_month)) / customers).alias("value_to_date"),
    )


# Reference SQL (DuckDB)
COHORT_VALUE_SQL = f"""
WITH m AS (
  SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month, sum(total_price) AS spend
  FROM ({cleaning.HISTORICAL_CLEAN_LINES_SQL}) GROUP BY ALL
),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY ALL),
n AS (SELECT cohort, count(*) AS cohort_customers FROM c GROUP BY ALL),
a AS (SELECT cohort, month, count(*) AS active_customers, sum(spend) AS spend FROM m JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, month) AS months_since, cohort_customers, active_customers,
       active_customers / cohort_customers AS retention, spend,
       sum(spend) OVER (PARTITION BY cohort ORDER BY month) / cohort_customers AS value_to_date
FROM a JOIN n USING (cohort)
"""


def forecast_backtest(
    lines: DataFrame,
    cutoff="2025-06-21 00:00:00",
    end="2025-12-21 00:00:00",
    purchase_penalty: float = 0.001,
) -> DataFrame:
    """Out-of-sample check of the purchase model.

    Lines before ``cutoff`` are capped and summarised as of the cutoff and the
    model is fitted on their repeat customers; each is then predicted over the
    weeks to ``end`` and compared with the distinct invoices it actually
    placed in ``[cutoff, end)``.
    """
    cut, stop = as_timestamp(cutoff), as_timestamp(end)
    calibration_lines = lines.where(F.col("invoice_date") < cut)
    capped, _ = cleaning.capped_lines(calibration_lines)
    summary = materialize(lifetime.lifetime_with_repeats(capped, cutoff))
    model = fit_purchase_model(summary.withColumn("frequency", F.col("repeats")), purchase_penalty)
    # Whole days between the dates (timedelta.days rounds down), in weeks.
    span = dt.datetime.fromisoformat(str(end)) - dt.datetime.fromisoformat(str(cutoff))
    horizon = span.days / DAYS_PER_WEEK
    predicted = with_expected_purchases(
        summary,
        {"predicted_purchases": horizon},
        model.r, model.alpha, model.a, model.b, x="repeats",
    )
    holdout = (
        cleaning.positive_lines(lines)
        .where((F.col("invoice_date") >= cut) & (F.col("invoice_date") < stop))
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice").alias("actual_purchases"))
    )
    return predicted.join(holdout, "customer_id", "left").select(
        "customer_id",
        "frequency",
        "predicted_purchases",
        F.coalesce(F.col("actual_purchases"), F.lit(0)).cast("long").alias("actual_purchases"),
    )
