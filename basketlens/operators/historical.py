"""Historical customer lifetime value from past spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import CLEAN_LINES_WHERE_SQL, add_money, bucket_sql, money, value_tier
from basketlens.operators.ranking import bucket_from_thresholds, rank_bucket_thresholds
from basketlens.operators.rfm import invoice_partials
from basketlens.session import materialize

TOTALS_COLUMNS = ("customer_id", "total_transaction", "total_unit", "total_price")
VALUE_COLUMNS = (
    "average_order_value",
    "purchase_frequency",
    "profit_margin",
    "customer_value",
    "cltv",
)


def customer_totals(clean_lines: DataFrame) -> DataFrame:
    """Per customer: distinct invoices, units and spend."""
    return (
        invoice_partials(clean_lines)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_transaction"),
            F.sum("units").cast("long").alias("total_unit"),
            money(add_money("spend")).alias("total_price"),
        )
    )


def repeat_churn_rate(totals: DataFrame) -> DataFrame:
    """Share of customers with more than one invoice, and one minus it."""
    counts = totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"),
    )
    rate = F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double"))
    return counts.select(
        "customers",
        "repeat_customers",
        rate.alias("repeat_rate"),
        (F.lit(1.0) - rate).alias("churn_rate"),
    )


def tier_by_value(df: DataFrame, value: str, out: str = "segment", block_rows: int | None = None) -> DataFrame:
    """Quartile tier ``D`` (lowest) to ``A`` of ``value`` by rank, ties sharing
    a tier; null values get a null tier."""
    n = df.where(F.col(value).isNotNull()).count()
    cuts = rank_bucket_thresholds(df, value, 4, n, block_rows)
    return df.withColumn(out, value_tier(bucket_from_thresholds(F.col(value), cuts)))


def historical_value(totals: DataFrame, profit: float = 0.10, block_rows: int | None = None) -> DataFrame:
    """Value measures and tier of every customer in ``totals``.

    With ``N`` customers and ``one_timers`` of them with a single invoice,
    ``cltv = profit * total_price^2 / one_timers``: the average order value
    times the purchase frequency over the churn rate, times the margin, with
    the invoice count cancelled so that equal spenders tie exactly. It is a
    ranking score. When nobody is a one-timer it is null, and so is the tier.
    The two table-wide counts are one small aggregation applied as literals.
    """
    totals = materialize(totals.select(*TOTALS_COLUMNS))
    stats = totals.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("total_transaction") == 1).alias("one_timers"),
    ).collect()[0]
    n, one_timers = int(stats["n"]), int(stats["one_timers"])
    n_lit = F.lit(float(n)) if n else F.lit(None).cast("double")
    price = F.col("total_price")
    cltv = (
        F.lit(float(profit)) * price * price / F.lit(float(one_timers))
        if one_timers
        else F.lit(None).cast("double")
    )
    valued = totals.select(
        *TOTALS_COLUMNS,
        (price / F.col("total_transaction")).alias("average_order_value"),
        (F.col("total_transaction") / n_lit).alias("purchase_frequency"),
        (F.lit(float(profit)) * price).alias("profit_margin"),
        (price / n_lit).alias("customer_value"),
        cltv.alias("cltv"),
    )
    return tier_by_value(valued, "cltv", "segment", block_rows)


def value_tiers(totals: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Tier of each customer by quartile of spend; the same tiers as those of
    historical value, which grows with spend."""
    base = materialize(totals.select("customer_id", "total_price"))
    return tier_by_value(base, "total_price", "tier", block_rows)


def tier_summary(valued: DataFrame, measures: dict[str, str], tier: str = "segment") -> DataFrame:
    """Per tier (a null tier is its own row): customers, and the mean and sum
    of each measure over its non-null values. ``measures`` maps a measure to
    the type of its sum."""
    aggs = [F.count(F.lit(1)).alias("customers")]
    for m, sum_type in measures.items():
        aggs += [F.avg(m).alias(f"{m}_mean"), F.sum(m).cast(sum_type).alias(f"{m}_sum")]
    return valued.groupBy(tier).agg(*aggs)


HISTORICAL_MEASURES = {
    "total_transaction": "long",
    "total_unit": "long",
    "total_price": "double",
    "average_order_value": "double",
    "purchase_frequency": "double",
    "profit_margin": "double",
    "customer_value": "double",
    "cltv": "double",
}


def top_by(df: DataFrame, value: str, k: int, columns, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) non-null ``value``, ties
    by ``customer_id`` ascending. Spark plans this as a top-k, which keeps
    only ``k`` rows per partition."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    return (
        df.where(F.col(value).isNotNull())
        .orderBy(order, F.col("customer_id").asc())
        .limit(k)
        .select(*columns)
    )


# Reference SQL (DuckDB).
CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(DISTINCT invoice) AS total_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_unit, CAST(sum(quantity * price) AS DOUBLE) AS total_price
FROM invoice_lines WHERE {CLEAN_LINES_WHERE_SQL} AND quantity > 0
GROUP BY customer_id
"""
REPEAT_CHURN_RATE_SQL = """
SELECT count(*) AS customers, count(*) FILTER (WHERE total_transaction > 1) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE total_transaction > 1) / count(*) END AS repeat_rate,
       CASE WHEN count(*) > 0 THEN 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) END AS churn_rate
FROM customer_totals
"""


def _historical_sql(totals: str, profit: float = 0.10) -> str:
    return f"""
WITH t AS (SELECT customer_id, total_transaction, total_unit, total_price FROM ({totals})),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE total_transaction = 1) AS one_timers FROM t),
v AS (
  SELECT t.*, total_price / total_transaction AS average_order_value,
         total_transaction / CAST(n AS DOUBLE) AS purchase_frequency,
         {profit} * total_price AS profit_margin,
         total_price / CAST(n AS DOUBLE) AS customer_value,
         CASE WHEN one_timers > 0 THEN {profit} * total_price * total_price / one_timers END AS cltv
  FROM t, s
),
k AS (
  SELECT v.*, count(cltv) OVER () AS nn,
         CASE WHEN cltv IS NOT NULL THEN rank() OVER (ORDER BY cltv) END AS kk
  FROM v
)
SELECT customer_id, total_transaction, total_unit, total_price, average_order_value, purchase_frequency,
       profit_margin, customer_value, cltv,
       CASE WHEN cltv IS NULL THEN NULL
            ELSE ['D', 'C', 'B', 'A'][{bucket_sql('kk', 'nn', 4)}] END AS segment
FROM k
"""


HISTORICAL_VALUE_FROM_TOTALS_SQL = _historical_sql("SELECT * FROM customer_totals")
HISTORICAL_VALUE_SQL = _historical_sql(CUSTOMER_TOTALS_SQL)
VALUE_TIERS_SQL = f"""
WITH k AS (
  SELECT customer_id, total_price, count(total_price) OVER () AS nn,
         CASE WHEN total_price IS NOT NULL THEN rank() OVER (ORDER BY total_price) END AS kk
  FROM customer_totals
)
SELECT customer_id, total_price,
       CASE WHEN total_price IS NULL THEN NULL ELSE ['D', 'C', 'B', 'A'][{bucket_sql('kk', 'nn', 4)}] END AS tier
FROM k
"""
HISTORICAL_TIER_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers,
  avg(total_transaction) AS total_transaction_mean, CAST(sum(total_transaction) AS BIGINT) AS total_transaction_sum,
  avg(total_unit) AS total_unit_mean, CAST(sum(total_unit) AS BIGINT) AS total_unit_sum,
  avg(total_price) AS total_price_mean, sum(total_price) AS total_price_sum,
  avg(average_order_value) AS average_order_value_mean, sum(average_order_value) AS average_order_value_sum,
  avg(purchase_frequency) AS purchase_frequency_mean, sum(purchase_frequency) AS purchase_frequency_sum,
  avg(profit_margin) AS profit_margin_mean, sum(profit_margin) AS profit_margin_sum,
  avg(customer_value) AS customer_value_mean, sum(customer_value) AS customer_value_sum,
  avg(cltv) AS cltv_mean, sum(cltv) AS cltv_sum
FROM ({HISTORICAL_VALUE_FROM_TOTALS_SQL}) GROUP BY segment
"""
TOP_HISTORICAL_VALUE_SQL = f"""
SELECT customer_id, total_price, cltv FROM ({HISTORICAL_VALUE_FROM_TOTALS_SQL})
WHERE cltv IS NOT NULL ORDER BY cltv DESC, customer_id LIMIT 5
"""
BOTTOM_HISTORICAL_VALUE_SQL = f"""
SELECT customer_id, total_price, cltv FROM ({HISTORICAL_VALUE_FROM_TOTALS_SQL})
WHERE cltv IS NOT NULL ORDER BY cltv, customer_id LIMIT 5
"""
