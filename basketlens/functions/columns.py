"""Column builders shared by every job.

Each function returns a ``Column`` so that it stays inside Spark's generated
code; nothing here collects or loops over rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# The eight invoice-line columns a usable line must have filled in.
LINE_VALUE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

MICROS_PER_DAY = 86_400_000_000

# Days per week and weeks per month used by the lifetime-value forecasts.
DAYS_PER_WEEK = 7.0
WEEKS_PER_MONTH = 4.345


def as_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal from a string or ``datetime``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


#: Amounts from here on are summed as doubles, smaller ones exactly.
LARGE_AMOUNT = 1e18


def sum_money(amount: str) -> Column:
    """Aggregate: the sum of an amount, in two parts that :func:`add_money` adds
    further and :func:`money` turns into a double.

    Ordinary amounts are summed as decimals, so that the sum doesn't depend on
    the order of rows and customers with equal spend tie exactly. Amounts from
    ``LARGE_AMOUNT`` on, infinite ones included, are summed as doubles.
    """
    value = F.col(amount)
    small = F.abs(value) < LARGE_AMOUNT
    return F.struct(F.sum(F.when(small, value.cast("decimal(28,8)"))).alias("exact"), F.sum(F.when(~small, value)).alias("large"))


def add_money(parts: str, over: WindowSpec | None = None) -> Column:
    """Aggregate: the sum of such sums, over a window if one is given."""
    sums = [F.sum(f"{parts}.exact"), F.sum(f"{parts}.large")]
    exact, large = [x.over(over) for x in sums] if over else sums
    return F.struct(exact.alias("exact"), large.alias("large"))


def money(parts: str | Column) -> Column:
    """Such a sum as a double; null if nothing was summed."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    exact, large = parts["exact"].cast("double"), parts["large"]
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def is_complete() -> Column:
    """True when none of the eight value columns is null and price is not NaN."""
    cond = F.lit(True)
    for name in LINE_VALUE_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan(F.col("price"))


def is_cancelled() -> Column:
    """True when the invoice text holds an upper-case ``C`` anywhere.

    Null invoices give null, so callers decide how to treat them.
    """
    return F.col("invoice").contains("C")


def line_total() -> Column:
    """Quantity times unit price, as a double."""
    return (F.col("quantity").cast("double") * F.col("price")).alias("total_price")


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction
    whole = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    return whole + (seconds * 1_000_000).cast("long")


def elapsed_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (``timestamp_ntz``), from the
    calendar dates and times of day, so no time zone or clock change enters."""
    start = as_timestamp(start) if not isinstance(start, Column) else start
    end = as_timestamp(end) if not isinstance(end, Column) else end
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * MICROS_PER_DAY + _micros_of_day(end) - _micros_of_day(start)


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Negative spans round down too, so one minute after gives -1.
    """
    micros = elapsed_micros(start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def quantile_bucket(position: Column, n, q: int) -> Column:
    """Bucket 1..q of the 1-based ascending ``position`` among ``n`` values.

    This is the bucket an equal-count quantile cut with linearly interpolated
    edges gives: ``max(1, floor((q(k-1) + n - 2) / (n - 1)))``, and 1 when
    there is a single value.
    """
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    raw = F.floor(
        (F.lit(q) * (position - 1) + n_col - 2) / F.greatest(n_col - 1, F.lit(1))
    )
    bucket = F.when(n_col <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw))
    return F.when(position.isNull(), F.lit(None)).otherwise(bucket.cast("int"))


def first_position_of_bucket(b: int, n: int, q: int) -> int:
    """Smallest 1-based position whose ``quantile_bucket`` is at least ``b``.

    ``n + 1`` means no position reaches bucket ``b``.
    """
    if b <= 1:
        return 1
    if n <= 1:
        return n + 1
    # q(k-1) + n - 2 >= b(n-1)  <=>  k >= 1 + ceil((b(n-1) - n + 2) / q)
    need = b * (n - 1) - n + 2
    return max(1, 1 - ((-need) // q))


# The RFM segment grid: (recency scores, frequency scores, segment name).
# Spellings are output values and are kept as the marketing team uses them.
SEGMENT_GRID = (
    ((1, 2), (1, 2), "hibernating"),
    ((1, 2), (3, 4), "at_Risk"),
    ((1, 2), (5,), "cant_loose"),
    ((3,), (1, 2), "about_to_sleep"),
    ((3,), (3,), "need_attention"),
    ((3,), (4, 5), "loyal_customers"),
    ((4,), (1,), "promising"),
    ((4,), (2, 3), "potential_loyalists"),
    ((4,), (4, 5), "loyal_customers"),
    ((5,), (1,), "new_customers"),
    ((5,), (2, 3), "potential_loyalists"),
    ((5,), (4, 5), "champions"),
)


# Tier labels of the value quartiles, lowest first.
VALUE_TIERS = ("D", "C", "B", "A")


def rfm_score_code(recency_score: Column, frequency_score: Column) -> Column:
    """Two-digit code: recency score then frequency score, e.g. ``'53'``."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def rfm_segment(recency_score: Column, frequency_score: Column) -> Column:
    """Segment name of a (recency score, frequency score) pair."""
    expr = None
    for r_scores, f_scores, name in SEGMENT_GRID:
        cond = recency_score.isin(*r_scores) & frequency_score.isin(*f_scores)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def value_tier(bucket: Column) -> Column:
    """Map a 1..4 quartile bucket to ``D``..``A``; null stays null."""
    return F.element_at(F.array(*[F.lit(t) for t in VALUE_TIERS]), bucket)


# DuckDB fragments for the reference SQL that tests compare the jobs with.
# NaN is tested through its text form, which holds for every NaN bit pattern.
def nan_sql(column: str) -> str:
    return f"coalesce(lower(CAST({column} AS VARCHAR)) = 'nan', false)"


# Lines with all eight value columns and no upper-case C in the invoice.
CLEAN_LINES_WHERE_SQL = (
    "invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL"
    " AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL"
    " AND customer_id IS NOT NULL AND country IS NOT NULL AND NOT " + nan_sql("price")
    + " AND strpos(invoice, 'C') = 0"
)
# The segment grid as a CASE over columns r (recency score) and f (frequency score).
SEGMENT_CASE_SQL = """CASE
  WHEN r IN (1, 2) AND f IN (1, 2) THEN 'hibernating'
  WHEN r IN (1, 2) AND f IN (3, 4) THEN 'at_Risk'
  WHEN r IN (1, 2) AND f = 5 THEN 'cant_loose'
  WHEN r = 3 AND f IN (1, 2) THEN 'about_to_sleep'
  WHEN r = 3 AND f = 3 THEN 'need_attention'
  WHEN r = 3 AND f IN (4, 5) THEN 'loyal_customers'
  WHEN r = 4 AND f = 1 THEN 'promising'
  WHEN r = 4 AND f IN (2, 3) THEN 'potential_loyalists'
  WHEN r = 4 AND f IN (4, 5) THEN 'loyal_customers'
  WHEN r = 5 AND f = 1 THEN 'new_customers'
  WHEN r = 5 AND f IN (2, 3) THEN 'potential_loyalists'
  WHEN r = 5 AND f IN (4, 5) THEN 'champions'
END"""


def bucket_sql(k: str, n: str, q: int) -> str:
    """DuckDB text of :func:`quantile_bucket`."""
    return (
        f"CAST(CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, floor(({q} * ({k} - 1) + {n} - 2)"
        f" / CAST({n} - 1 AS DOUBLE))) END AS INTEGER)"
    )
