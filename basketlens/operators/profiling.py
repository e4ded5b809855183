"""Profiles of the raw invoice lines: shape, gaps, distributions, products.

Everything here reads the lines as they are loaded, before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import (
    CLEAN_LINES_WHERE_SQL,
    LINE_VALUE_COLUMNS,
    MICROS_PER_DAY,
    elapsed_micros,
    is_cancelled,
    nan_sql,
    is_complete,
)
from basketlens.operators.ranking import column_histogram, histogram_quantiles

DESCRIBE_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("count", T.LongType()),
        *[T.StructField(n, T.DoubleType()) for n in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    ]
)

LINE_NUMERIC_COLUMNS = ("quantity", "price", "customer_id")


def table_shape(df: DataFrame) -> DataFrame:
    """Rows (duplicates and nulls included) and columns as stored."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def _missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    kind = dict(df.dtypes)[name]
    if kind in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column, in one
    pass; blank strings are values."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in df.columns])
    pairs = F.array(
        *[F.struct(F.lit(c.lower()).alias("column"), F.col(c).alias("missing")) for c in df.columns]
    )
    return counts.select(F.inline(pairs))


def describe(df: DataFrame, columns, block_rows: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column over values that are neither null nor NaN.

    Everything comes from one histogram of all columns, so ``df`` is read once.
    """
    hist = column_histogram(df, columns).persist()
    try:
        n, value = F.col("_count"), F.col("_value")
        means = {row["_column"]: row for row in hist.groupBy("_column").agg(
            F.sum(n).alias("count"), (F.sum(n * value) / F.sum(n)).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max")).collect()}
        mean = F.element_at(F.array(*[F.lit(means[i]["mean"] if i in means else None).cast("double") for i in range(len(columns))]), F.col("_column") + 1)
        squares = dict(hist.groupBy("_column").agg(F.sum(n * (value - mean) ** 2)).collect())
        quartiles = histogram_quantiles(hist, columns, [0.25, 0.5, 0.75], block_rows)
    finally:
        hist.unpersist()
    rows = []
    for i, name in enumerate(columns):
        if i not in means:
            rows.append((name, 0, *[None] * 7))
            continue
        count, mean, low, high = (means[i][x] for x in ("count", "mean", "min", "max"))
        deviation = (squares[i] / (count - 1)) ** 0.5 if count > 1 else None
        rows.append((name, count, mean, deviation, low, *quartiles[name], high))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def approx_describe(df: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """:func:`describe` with approximate quartiles, whose rank error is about
    ``1/accuracy``, in one aggregation of fixed memory."""
    def stats(name: str) -> F.Column:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
        quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
        return F.struct(
            F.lit(name).alias("column"), F.count(value).alias("count"), F.avg(value).alias("mean"),
            F.when(F.count(value) > 1, F.stddev_samp(value)).alias("std"), F.min(value).alias("min"),
            *[F.get(quartiles, F.lit(i)).alias(f"p{25 * (i + 1)}") for i in range(3)], F.max(value).alias("max"))

    return df.agg(F.array(*[stats(name) for name in columns]).alias("stats")).select(F.inline("stats"))


def distinct_counts(lines: DataFrame) -> DataFrame:
    """Exact numbers of distinct non-null descriptions and invoices."""
    return lines.agg(
        F.count_distinct("description").alias("distinct_descriptions"),
        F.count_distinct("invoice").alias("distinct_invoices"),
    )


def approx_distinct_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same counts, relative error about
    ``rsd``; memory per task is fixed whatever the data size."""
    return lines.agg(
        F.approx_count_distinct("description", rsd).cast("double").alias("distinct_descriptions"),
        F.approx_count_distinct("invoice", rsd).cast("double").alias("distinct_invoices"),
    )


def product_line_counts(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` descriptions on the most lines, ties by description."""
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("description").asc())
        .limit(k)
    )


def product_quantities(lines: DataFrame) -> DataFrame:
    """Net units per non-null description, cancellations included; 0 when
    every quantity of a product is null."""
    return (
        lines.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    )


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` descriptions with the most net units, ties by description."""
    return (
        product_quantities(lines)
        .orderBy(F.col("quantity").desc(), F.col("description").asc())
        .limit(k)
    )


def _valid_line_value() -> F.Column:
    price = F.col("price")
    ok = F.col("quantity").isNotNull() & price.isNotNull() & ~F.isnan(price)
    return F.when(ok, F.col("quantity").cast("double") * price)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Value of each non-null invoice over lines with quantity and price;
    0 when no line qualifies."""
    return (
        lines.where(F.col("invoice").isNotNull())
        .groupBy("invoice")
        .agg(F.coalesce(F.sum(_valid_line_value()), F.lit(0.0)).alias("total_price"))
    )


def latest_invoice_date(lines: DataFrame) -> DataFrame:
    """Latest invoice date among complete, uncancelled lines."""
    return lines.where(is_complete() & ~is_cancelled()).agg(
        F.max("invoice_date").alias("latest_invoice_date")
    )


def preview_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` raw lines in arrival order (ties by the other columns,
    nulls first)."""
    order = ["loaded_at", "invoice_date", "invoice", "stock_code", "description",
             "quantity", "price", "customer_id", "country"]
    return lines.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


QUALITY_CHECKS = (
    "lines",
    "null_customer",
    "null_description",
    "incomplete",
    "cancelled",
    "negative_quantity_not_cancelled",
    "nonpositive_quantity",
    "nonpositive_price",
    "nan_price",
    "repeated_rows",
    "late_lines",
)


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Lines hit by each data-quality case the cleaning rules act on, with
    their share of all lines.

    Lines are grouped once over all columns (combining map-side), which
    gives the repeated rows; every other case depends on the row's values
    alone, so it is summed from the same groups weighted by their size.
    """
    price = F.col("price")
    cancelled = F.coalesce(is_cancelled(), F.lit(False))
    late = elapsed_micros(F.col("invoice_date"), F.col("loaded_at")) > MICROS_PER_DAY
    conditions = {
        "null_customer": F.col("customer_id").isNull(),
        "null_description": F.col("description").isNull(),
        "incomplete": ~is_complete(),
        "cancelled": cancelled,
        "negative_quantity_not_cancelled": (F.col("quantity") < 0) & ~cancelled,
        "nonpositive_quantity": F.col("quantity") <= 0,
        "nonpositive_price": (price <= 0) & ~F.isnan(price),
        "nan_price": F.isnan(price),
        "late_lines": late,
    }
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    weight = F.col("_n")
    counts = groups.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(weight - 1), F.lit(0)).alias("repeated_rows"),
        *[
            F.coalesce(F.sum(F.when(cond, weight)), F.lit(0)).alias(name)
            for name, cond in conditions.items()
        ],
    )
    total = F.col("lines")
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(name).cast("long").alias("lines_affected"),
                F.try_divide(F.col(name).cast("double"), total.cast("double")).alias("share"),
            )
            for name in QUALITY_CHECKS
        ]
    )
    return counts.select(F.inline(checks))


__all__ = [
    "LINE_VALUE_COLUMNS",
    "LINE_NUMERIC_COLUMNS",
    "table_shape",
    "null_counts",
    "describe",
    "distinct_counts",
    "approx_distinct_counts",
    "product_line_counts",
    "product_quantities",
    "top_products",
    "invoice_totals",
    "latest_invoice_date",
    "preview_lines",
    "line_quality_report",
]


# Reference SQL (DuckDB) over the raw invoice lines.
TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(9 AS INTEGER) AS columns FROM invoice_lines"
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR " + nan_sql("price") if c == "price" else "")
    + ") AS missing FROM invoice_lines"
    for c in (*LINE_VALUE_COLUMNS, "loaded_at")
)
DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT description) AS distinct_descriptions, count(DISTINCT invoice) AS distinct_invoices
FROM invoice_lines
"""
PRODUCT_LINE_COUNTS_SQL = """
SELECT description, count(*) AS lines FROM invoice_lines WHERE description IS NOT NULL
GROUP BY description ORDER BY lines DESC, description LIMIT 5
"""
PRODUCT_QUANTITIES_SQL = """
SELECT description, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
"""
TOP_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_QUANTITIES_SQL}) ORDER BY quantity DESC, description LIMIT 5"
INVOICE_TOTALS_SQL = f"""
SELECT invoice,
       coalesce(sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL AND NOT {nan_sql("price")}
                         THEN quantity * price END), 0.0) AS total_price
FROM invoice_lines WHERE invoice IS NOT NULL GROUP BY invoice
"""
LATEST_INVOICE_DATE_SQL = f"""
SELECT max(invoice_date) AS latest_invoice_date FROM invoice_lines
WHERE {CLEAN_LINES_WHERE_SQL}
"""
PREVIEW_LINES_SQL = """
SELECT * FROM invoice_lines
ORDER BY loaded_at NULLS FIRST, invoice_date NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST,
         description NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST,
         country NULLS FIRST
LIMIT 5
"""


def _describe_sql(table: str, columns) -> str:
    parts = []
    for c in columns:
        values = f"(SELECT CAST({c} AS DOUBLE) AS v FROM {table} WHERE {c} IS NOT NULL AND NOT {nan_sql(c)})"
        parts.append(
            f"SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,"
            f" min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,"
            f" quantile_cont(v, 0.75) AS p75, max(v) AS max FROM {values}"
        )
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql("invoice_lines", LINE_NUMERIC_COLUMNS)
DESCRIBE_RFM_METRICS_SQL = _describe_sql("rfm_metrics", ("recency", "frequency", "monetary"))
LINE_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS lines,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE description IS NULL) AS null_description,
    count(*) FILTER (WHERE NOT coalesce({CLEAN_LINES_WHERE_SQL.replace(" AND strpos(invoice, 'C') = 0", "")}, false)) AS incomplete,
    count(*) FILTER (WHERE strpos(invoice, 'C') > 0) AS cancelled,
    count(*) FILTER (WHERE quantity < 0 AND (invoice IS NULL OR strpos(invoice, 'C') = 0)) AS negative_quantity_not_cancelled,
    count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
    count(*) FILTER (WHERE price <= 0 AND NOT {nan_sql("price")}) AS nonpositive_price,
    count(*) FILTER (WHERE {nan_sql("price")}) AS nan_price,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS repeated_rows,
    count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(invoice_date) > 86400000000) AS late_lines
  FROM invoice_lines
)
SELECT u.name AS check, u.value AS lines_affected,
       CASE WHEN c.lines > 0 THEN u.value / CAST(c.lines AS DOUBLE) END AS share
FROM c, (FROM c UNPIVOT (value FOR name IN (lines, null_customer, null_description, incomplete, cancelled,
  negative_quantity_not_cancelled, nonpositive_quantity, nonpositive_price, nan_price, repeated_rows, late_lines))) u
"""
