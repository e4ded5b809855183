"""Purchase histories in weeks, the input of the forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import DAYS_PER_WEEK, add_money, as_timestamp, elapsed_days, money, sum_money
from basketlens.operators.cleaning import PREDICTED_CLEAN_LINES_SQL
from basketlens.operators.rfm import DEFAULT_AS_OF, invoice_partials

LIFETIME_COLUMNS = ("customer_id", "recency", "T", "frequency", "monetary")


def lifetime_summary(capped_lines: DataFrame, as_of=DEFAULT_AS_OF, repeat_only: bool = True) -> DataFrame:
    """Per customer, from capped forecasting lines: ``recency`` = whole days
    from first to last purchase / 7, ``T`` = whole days from first purchase
    to ``as_of`` / 7, ``frequency`` = distinct invoices and ``monetary`` = mean
    spend per invoice. Keeps repeat customers unless ``repeat_only`` is off."""
    per_customer = invoice_partials(capped_lines).groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        money(add_money("spend")).alias("spend"),
    )
    summary = per_customer.select(
        "customer_id",
        (elapsed_days(F.col("first_date"), F.col("last_date")) / DAYS_PER_WEEK).alias("recency"),
        (elapsed_days(F.col("first_date"), as_timestamp(as_of)) / DAYS_PER_WEEK).alias("T"),
        "frequency",
        (F.col("spend") / F.col("frequency")).alias("monetary"),
    )
    return repeat_customers(summary) if repeat_only else summary


def lifetime_with_repeats(capped_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """:func:`lifetime_summary` of repeat customers with ``repeats``: invoices
    dated at least 24 hours after the customer's first purchase.

    Only these are repeat purchases to the purchase model. Counting all
    invoices would give customers who order twice on one day a repeat purchase
    at age 0, and the model's likelihood then has no maximum.
    """
    invoices = invoice_partials(capped_lines)
    first = F.min("first_date").over(Window.partitionBy("customer_id"))
    later = invoices.withColumn("later", elapsed_days(first, F.col("last_date")) >= 1)
    repeats = later.groupBy("customer_id").agg(F.count_if("later").alias("repeats"))
    return lifetime_summary(capped_lines, as_of).join(repeats, "customer_id")


def purchase_days_summary(capped_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase histories of customers with more than one invoice, in which a
    purchase is a calendar day with at least one line.

    ``frequency`` counts the days after the first and ``orders`` all of them;
    ``recency`` and ``T`` are calendar days / 7 and ``monetary`` is the mean
    spend per purchase day.
    """
    days = capped_lines.groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        sum_money("total_price").alias("spend"), F.min("invoice").alias("low"), F.max("invoice").alias("high"))
    per_customer = days.groupBy("customer_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count("*").alias("orders"), money(add_money("spend")).alias("spend"),
        F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
    return per_customer.select(
        "customer_id",
        (F.datediff("last", "first") / DAYS_PER_WEEK).alias("recency"),
        (F.datediff(F.to_date(as_timestamp(as_of)), "first") / DAYS_PER_WEEK).alias("T"),
        (F.col("orders") - 1).alias("frequency"),
        (F.col("spend") / F.col("orders")).alias("monetary"),
        "orders",
    )


def repeat_customers(summary: DataFrame) -> DataFrame:
    """Customers with more than one invoice."""
    return summary.where(F.col("frequency") > 1)


# Reference SQL (DuckDB): capped forecasting lines summarised per customer.
LIFETIME_SUMMARY_SQL = f"""
WITH lines AS ({PREDICTED_CLEAN_LINES_SQL}),
c AS (
  SELECT customer_id, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
         count(DISTINCT invoice) AS frequency, sum(total_price) AS spend
  FROM lines GROUP BY customer_id
)
SELECT customer_id,
       floor((epoch_us(last_date) - epoch_us(first_date)) / 86400000000.0) / 7.0 AS recency,
       floor((epoch_us(TIMESTAMP '{DEFAULT_AS_OF}') - epoch_us(first_date)) / 86400000000.0) / 7.0 AS "T",
       frequency, spend / frequency AS monetary
FROM c WHERE frequency > 1
"""
REPEAT_CUSTOMERS_SQL = "SELECT * FROM lifetime_summary WHERE frequency > 1"
