"""Forecasts from the purchase and spend models: fitted, or under given
parameter sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.historical import tier_by_value
from basketlens.operators.lifetime import LIFETIME_COLUMNS, repeat_customers
from basketlens.operators.models import (
    PurchaseModel,
    SpendModel,
    expected_order_value,
    fit_purchase_model,
    fit_spend_model,
    purchase_count_probabilities,
    with_discounted_clv,
    with_expected_purchases,
)
from basketlens.session import materialize

PURCHASE_HORIZONS = {
    "expected_purc_1_week": 1.0,
    "expected_purc_1_month": 4.0,
    "expected_purc_3_month": 12.0,
}
PREDICTED_COLUMNS = (
    *LIFETIME_COLUMNS,
    *PURCHASE_HORIZONS,
    "expected_average_profit",
    "clv",
    "segment",
)
PARAM_COLUMNS = ("param_set_id", "r", "alpha", "a", "b", "p", "q", "v")


def score_with_models(
    summary: DataFrame,
    purchase: PurchaseModel,
    spend: SpendModel,
    months: int = 3,
    discount_rate: float = 0.01,
    horizons: dict[str, float] = PURCHASE_HORIZONS,
    purchases: str = "frequency",
    orders: str = "frequency",
) -> DataFrame:
    """Add expected purchases per horizon, expected order value and
    discounted value over ``months`` under fitted models. ``purchases`` and
    ``orders`` name the counts that the purchase and the spend model use."""
    args = (purchase.r, purchase.alpha, purchase.a, purchase.b)
    scored = with_expected_purchases(summary, horizons, *args, x=purchases)
    scored = scored.withColumn(
        "expected_average_profit", expected_order_value(spend.p, spend.q, spend.v, x=orders)
    )
    return with_discounted_clv(scored, months, discount_rate, *args, x=purchases)


def predicted_value(
    customers: DataFrame,
    purchases: str = "frequency",
    orders: str = "frequency",
    months: int = 3,
    discount_rate: float = 0.01,
    purchase_penalty: float = 0.001,
    spend_penalty: float = 0.01,
    block_rows: int | None = None,
) -> tuple[DataFrame, PurchaseModel, SpendModel]:
    """Fit both models on ``customers``, forecast each of them and tier them by
    quartile of discounted value.

    The purchase model is fitted to the count ``purchases`` and the spend model
    to ``orders``. The customer table is written once to the checkpoint folder
    and read by every fitting pass.
    """
    customers = materialize(customers)
    purchase = fit_purchase_model(customers.withColumn("frequency", F.col(purchases)), purchase_penalty)
    spend = fit_spend_model(customers.withColumn("frequency", F.col(orders)), spend_penalty)
    scored = score_with_models(customers, purchase, spend, months, discount_rate, purchases=purchases, orders=orders)
    tiered = tier_by_value(materialize(scored), "clv", "segment", block_rows)
    return tiered.select(*PREDICTED_COLUMNS), purchase, spend


def predicted_value_from_summary(summary: DataFrame, **options) -> tuple[DataFrame, PurchaseModel, SpendModel]:
    """:func:`predicted_value` of the repeat customers of a lifetime summary,
    with their invoices as the count of both models."""
    return predicted_value(repeat_customers(summary).select(*LIFETIME_COLUMNS), **options)


# --------------------------------------------------------------------------
# Scoring under given parameter sets


def with_param_sets(customers: DataFrame, params: DataFrame) -> DataFrame:
    """Each customer once per parameter set, with the set's columns."""
    sets = params.select(
        F.col("param_set_id").cast("long").alias("param_set_id"),
        *[F.col(c).cast("double").alias(c) for c in PARAM_COLUMNS[1:]],
    )
    return customers.crossJoin(sets)


def _set_args() -> list[Column]:
    return [F.col(c) for c in ("r", "alpha", "a", "b")]


def expected_purchases_by_set(summary: DataFrame, params: DataFrame, horizons=PURCHASE_HORIZONS,
                              repeat_only: bool = False) -> DataFrame:
    """Expected purchases per (parameter set, customer) and horizon."""
    base = repeat_customers(summary) if repeat_only else summary
    rows = with_param_sets(base, params)
    scored = with_expected_purchases(rows, horizons, *_set_args())
    return scored.select("param_set_id", "customer_id", *horizons)


def expected_order_value_by_set(summary: DataFrame, params: DataFrame) -> DataFrame:
    """Expected next-order value per (parameter set, repeat customer)."""
    rows = with_param_sets(repeat_customers(summary), params)
    return rows.select(
        "param_set_id",
        "customer_id",
        expected_order_value(F.col("p"), F.col("q"), F.col("v")).alias("expected_average_profit"),
    )


def discounted_clv_by_set(summary: DataFrame, params: DataFrame, months: int = 3,
                          discount_rate: float = 0.01) -> DataFrame:
    """Discounted expected spend per (parameter set, repeat customer)."""
    rows = with_param_sets(repeat_customers(summary), params)
    rows = rows.withColumn(
        "expected_average_profit", expected_order_value(F.col("p"), F.col("q"), F.col("v"))
    )
    scored = with_discounted_clv(rows, months, discount_rate, *_set_args())
    return scored.select("param_set_id", "customer_id", "expected_average_profit", "clv")


def purchase_model_calibration(summary: DataFrame, params: DataFrame, max_bin: int = 6) -> DataFrame:
    """Actual and model-expected numbers of repeat customers per purchase
    count ``0..max_bin`` and ``max_bin+``, per parameter set.

    The expected count is the exact sum of each customer's probability, so
    no simulation is involved. One aggregation computes every bin.
    """
    rows = with_param_sets(repeat_customers(summary), params)
    probs = purchase_count_probabilities(
        max_bin, F.col("r"), F.col("alpha"), F.col("a"), F.col("b")
    )
    aggs = []
    for k in range(max_bin + 1):
        aggs.append(F.count_if(F.col("frequency") == k).alias(f"actual_{k}"))
        aggs.append(F.sum(probs[k]).alias(f"expected_{k}"))
    tail = F.lit(1.0)
    for p in probs:
        tail = tail - p
    aggs.append(F.count_if(F.col("frequency") > max_bin).alias("actual_tail"))
    aggs.append(F.sum(tail).alias("expected_tail"))
    per_set = rows.groupBy("param_set_id").agg(*aggs)
    bins = [
        F.struct(
            F.lit(str(k)).alias("purchases"),
            F.col(f"actual_{k}").cast("long").alias("actual"),
            F.col(f"expected_{k}").alias("expected"),
        )
        for k in range(max_bin + 1)
    ]
    bins.append(
        F.struct(
            F.lit(f"{max_bin + 1}+").alias("purchases"),
            F.col("actual_tail").cast("long").alias("actual"),
            F.col("expected_tail").alias("expected"),
        )
    )
    return per_set.select("param_set_id", F.inline(F.array(*bins)))


def total_expected_purchases_by_set(summary: DataFrame, params: DataFrame, weeks: float = 12.0) -> DataFrame:
    """Sum of expected purchases over the next ``weeks`` over repeat
    customers, per parameter set."""
    scored = expected_purchases_by_set(summary, params, {"_e": weeks}, repeat_only=True)
    return scored.groupBy("param_set_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_e").alias("expected_purchases_12_weeks"),
    )


def top_per_set(scored: DataFrame, value: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest non-null ``value`` per parameter
    set, ties by customer id. The window is partitioned by set, and Spark
    keeps only the top ``k`` rows of each set per partition before the
    shuffle."""
    from pyspark.sql import Window

    win = Window.partitionBy("param_set_id").orderBy(F.col(value).desc(), F.col("customer_id").asc())
    return (
        scored.where(F.col(value).isNotNull())
        .withColumn("_rank", F.row_number().over(win))
        .where(F.col("_rank") <= k)
        .select("param_set_id", "customer_id", value)
    )


def active_probability_by_set(summary: DataFrame, params: DataFrame) -> DataFrame:
    """Probability per (parameter set, customer) that the customer still buys.

    It is 1 without any purchase. The odds of having stopped are computed from
    logarithms; where they exceed a double, the probability is 0.
    """
    r, alpha, a, b = _set_args()
    x = F.col("frequency").cast("double")
    log_odds = F.log(a) - F.log(b + x - 1.0) + (r + x) * (F.log(alpha + F.col("T")) - F.log(alpha + F.col("recency")))
    active = F.when(x > 0, 1.0 / (1.0 + F.exp(log_odds))).otherwise(1.0)
    return with_param_sets(summary, params).select("param_set_id", "customer_id", active.alias("probability_active"))


# Reference SQL (DuckDB): the same formula without logarithms of the power's base.
ACTIVE_PROBABILITY_SQL = """
SELECT param_set_id, customer_id,
       CASE WHEN frequency = 0 THEN 1.0
            ELSE 1 / (1 + exp(least(700, ln(a / (b + frequency - 1)) + (r + frequency) * ln((alpha + "T") / (alpha + recency)))))
       END AS probability_active
FROM lifetime_summary, model_params
"""
