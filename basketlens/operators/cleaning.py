"""The three line-cleaning rule sets and outlier capping.

Segmenting, historical value and forecasting each keep a different set of
lines (see the README). All three start from complete lines without a
cancellation mark; duplicates are kept, because a repeated line is a repeated
sale as far as the source system is concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import CLEAN_LINES_WHERE_SQL, LINE_VALUE_COLUMNS, is_cancelled, is_complete, line_total
from basketlens.operators.ranking import exact_quantiles


def complete_uncancelled(lines: DataFrame) -> DataFrame:
    """Lines with all eight value columns present (price not NaN) and no
    upper-case ``C`` in the invoice; a lower-case ``c`` is kept."""
    return lines.where(is_complete() & ~is_cancelled())


def rfm_lines(lines: DataFrame) -> DataFrame:
    """Lines the RFM job uses, with ``total_price``. Negative quantities and
    free or negative prices stay."""
    return complete_uncancelled(lines).withColumn("total_price", line_total())


def historical_lines(lines: DataFrame) -> DataFrame:
    """Lines the historical value job uses: also quantity above zero."""
    return (
        complete_uncancelled(lines)
        .where(F.col("quantity") > 0)
        .withColumn("total_price", line_total())
    )


def positive_lines(lines: DataFrame) -> DataFrame:
    """Lines the forecasting job uses, before capping: quantity and price
    above zero."""
    return complete_uncancelled(lines).where((F.col("quantity") > 0) & (F.col("price") > 0))


def mark_resent(lines: DataFrame) -> DataFrame:
    """Add ``resent``: whether an equal line had arrived before.

    Lines are equal if they agree in everything but ``loaded_at``. Equal lines
    that arrive together are separate sales, so all of the first delivery stay.

    The lines are shuffled once, an invoice's lines together: they share most
    values, so they compress well on the way and in the table written from them.
    """
    together = lines.repartition("invoice", "invoice_date", "customer_id")
    arrival = Window.partitionBy("invoice", "invoice_date", "customer_id", *[x for x in LINE_VALUE_COLUMNS if x not in ("invoice", "invoice_date", "customer_id")])
    first = F.first("loaded_at").over(arrival.orderBy(F.asc_nulls_last("loaded_at")).rowsBetween(Window.unboundedPreceding, 0))
    return together.select(*lines.columns, (~F.col("loaded_at").eqNullSafe(first)).alias("resent"))


def outlier_fences(lines: DataFrame, columns=("quantity", "price"), low: float = 0.01, high: float = 0.99,
                   block_rows: int | None = None) -> dict[str, dict]:
    """Fences of each column from its interpolated ``low`` and ``high``
    percentiles: ``p_low - 1.5 d`` and ``p_high + 1.5 d`` with ``d = p_high - p_low``.
    Reads the lines once for all columns."""
    def fences(p_low, p_high):
        if p_low is None:
            return dict.fromkeys(("p1", "p99", "lower", "upper"))
        reach = 1.5 * (p_high - p_low)
        return {"p1": p_low, "p99": p_high, "lower": p_low - reach, "upper": p_high + reach}

    return {column: fences(*found) for column, found in exact_quantiles(lines, columns, [low, high], block_rows).items()}


def cap_above(column: str, upper) -> F.Column:
    """The column as a double, with values above ``upper`` replaced by it.

    Only the upper fence applies. ``least`` is avoided because it would turn
    a null into the fence.
    """
    c = F.col(column).cast("double")
    if upper is None:
        return c
    return F.when(c > F.lit(float(upper)), F.lit(float(upper))).otherwise(c)


def capped_lines(lines: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, dict]:
    """Forecasting lines with quantity and price capped at their upper fences.

    Returns the capped lines (quantity and price as doubles, ``total_price``
    from the capped values) and the fences used. No row is dropped.
    The fences come from one scan; they are applied as literals so
    the capping itself is a narrow projection.
    """
    kept = positive_lines(lines)
    fences = outlier_fences(kept, block_rows=block_rows)
    capped = kept.withColumn("quantity", cap_above("quantity", fences["quantity"]["upper"]))
    capped = capped.withColumn("price", cap_above("price", fences["price"]["upper"]))
    capped = capped.withColumn("total_price", F.col("quantity") * F.col("price"))
    return capped, fences


# Reference SQL (DuckDB) for the cleaned line tables.
RFM_CLEAN_LINES_SQL = f"""
SELECT *, quantity * price AS total_price FROM invoice_lines WHERE {CLEAN_LINES_WHERE_SQL}
"""
HISTORICAL_CLEAN_LINES_SQL = f"""
SELECT *, quantity * price AS total_price FROM invoice_lines
WHERE {CLEAN_LINES_WHERE_SQL} AND quantity > 0
"""
POSITIVE_LINES_SQL = f"""
SELECT * FROM invoice_lines WHERE {CLEAN_LINES_WHERE_SQL} AND quantity > 0 AND price > 0
"""
OUTLIER_FENCES_SQL = f"""
WITH kept AS ({POSITIVE_LINES_SQL}),
q AS (
  SELECT 'quantity' AS variable, quantile_cont(quantity, 0.01) AS p1, quantile_cont(quantity, 0.99) AS p99 FROM kept
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM kept
)
SELECT variable, p1, p99, p1 - 1.5 * (p99 - p1) AS lower, p99 + 1.5 * (p99 - p1) AS upper FROM q
"""
PREDICTED_CLEAN_LINES_SQL = f"""
WITH kept AS ({POSITIVE_LINES_SQL}),
f AS (
  SELECT quantile_cont(quantity, 0.99) + 1.5 * (quantile_cont(quantity, 0.99) - quantile_cont(quantity, 0.01)) AS uq,
         quantile_cont(price, 0.99) + 1.5 * (quantile_cont(price, 0.99) - quantile_cont(price, 0.01)) AS up
  FROM kept
),
capped AS (
  SELECT invoice, stock_code, description,
         CASE WHEN quantity > uq THEN uq ELSE CAST(quantity AS DOUBLE) END AS quantity,
         invoice_date,
         CASE WHEN price > up THEN up ELSE price END AS price,
         customer_id, country, loaded_at
  FROM kept, f
)
SELECT *, quantity * price AS total_price FROM capped
"""
LINES_WITHOUT_RESENT_SQL = """
SELECT * EXCLUDE (earliest) FROM (
  SELECT *, min(loaded_at) OVER (PARTITION BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country) AS earliest
  FROM invoice_lines
) WHERE loaded_at IS NOT DISTINCT FROM earliest
"""
