"""Products to offer each customer, from what customers with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.campaigns import is_product
from basketlens.operators.cleaning import HISTORICAL_CLEAN_LINES_SQL, historical_lines
from basketlens.operators.ranking import with_rows_before
from basketlens.session import materialize

#: Purchases of a group of customers in one task.
SLICE_PURCHASES = 4_000_000
#: Slices of a table that is worth sharing out, though a task could hold it.
LEAST_SLICES = 8
#: Likenesses that a task holds, which sets how many products it scores at once.
PANEL_CELLS = 16_000_000
#: Cells of other matrices that a task holds at once.
MATRIX_CELLS = 4_000_000
#: Cells of the counts that leave a task at once.
BATCH_CELLS = 250_000


def _customers(baskets: pa.Table, cells: int, by_purchase: bool = False):
    """Customers in runs: their ids, and the row and product of each purchase. A
    row, or with ``by_purchase`` a purchase, takes ``cells`` of MATRIX_CELLS."""
    ids, item = baskets["customer_id"].to_numpy(), pc.list_flatten(baskets["items"]).to_numpy()
    first, most = np.append(0, np.cumsum(pc.list_value_length(baskets["items"]))), max(1, MATRIX_CELLS // cells)
    start = 0
    while start < len(ids):
        end = int(np.searchsorted(first, first[start] + most, side="right")) - 1 if by_purchase else start + most
        end = min(max(end, start + 1), len(ids))
        yield ids[start:end], np.repeat(np.arange(end - start), np.diff(first[start : end + 1])), item[first[start] : first[end]]
        start = end


def _bought_together(products: int, width: int):
    """Count the customers who bought both a product and one of the panel. Each pair
    has one row, under its smaller product; a product pairs with itself too."""
    def run(key: tuple[pa.Scalar, ...], baskets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        panel = key[1].as_py() * width
        end = min(panel + width, products)
        counts = np.zeros((end, end - panel))
        for ids, row, item in _customers(pa.Table.from_batches(baskets), products):
            bought = np.zeros((len(ids), products), np.float32)  # exact for so few customers
            bought[row, item] = 1
            counts += bought[:, :end].T @ bought[:, panel:end]
        step = max(1, BATCH_CELLS // counts.shape[1])
        for start in range(0, end, step):
            some = np.triu(counts[start : start + step], start - panel)
            item, other = np.nonzero(some)
            yield pa.record_batch({"item": item + start, "other": other + panel, "together": some[item, other].astype(np.int64)})
    return run


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest positive scores of each row; ties go to
    smaller columns."""
    least = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.zeros(len(scores))
    row, column = np.nonzero((scores >= least[:, None]) & (scores > 0))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    chosen = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[chosen], column[chosen]


def _best_of_panel(products: int, width: int, k: int):
    """Score the products of the panel that each customer hasn't bought."""
    def run(key, baskets, alike):
        panel = key[1].as_py() * width
        end = min(panel + width, products)
        likeness = np.zeros((products, end - panel))
        for item, others, values in zip(alike["item"].to_pylist(), alike["other"], alike["likeness"]):
            other, value = others.values.to_numpy(), values.values.to_numpy()
            if panel <= other[0] < end:  # the others of a row lie in one panel
                likeness[item, other - panel] = value
            if panel <= item < end:
                likeness[other, item - panel] = value
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for ids, row, item in _customers(baskets, likeness.shape[1], by_purchase=True):
            scores = np.round(np.add.reduceat(likeness[item], np.searchsorted(row, np.arange(len(ids)))), 9)
            here = (item >= panel) & (item < panel + likeness.shape[1])
            scores[row[here], item[here] - panel] = 0
            best, place = _best(scores, k)
            out.append((ids[best], place + panel, scores[best, place]))
        return pa.table({name: np.concatenate([x[i] for x in out]) for i, name in enumerate(("customer_id", "item", "score"))})
    return run


def customer_product_offers(lines: DataFrame, k: int = 5, slice_purchases: int = SLICE_PURCHASES, panel_products: int | None = None) -> DataFrame:
    """The ``k`` products that best match each customer's purchases and are new to them.

    Two products are alike by the number of customers who bought both, divided by
    the root of the product of their own numbers of customers. A product's score
    for a customer is the sum of its likeness to all products the customer bought,
    rounded to nine decimals. ``position`` starts at 1; equal scores go by product
    code. Customers for whom no other product scores have no rows.

    Customers are dealt into slices and products into panels, a single one unless
    the catalogue is large. Each task scores one panel for the purchases of a slice,
    so it holds at most the catalogue times a panel, however many customers there
    are and however much one bought.
    """
    bought = materialize(historical_lines(lines).where(is_product()).select("customer_id", "stock_code").distinct())
    products = materialize(with_rows_before(materialize(bought.groupBy("stock_code").agg(F.count("*").alias("customers"))), ["stock_code"], out="item"))
    n, rows = products.count(), bought.count()
    slices = max(-(-rows // slice_purchases), min(LEAST_SLICES, -(-rows // 250_000)))
    if not n:
        return lines.sparkSession.createDataFrame([], "customer_id long, position long, stock_code string, score double")
    panel_products = panel_products or max(1, min(n, PANEL_CELLS // n))
    last_panel = (n - 1) // panel_products
    numbers = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    # a task sorts the rows of its slice first, and a row per customer takes far less memory than one per purchase
    baskets = materialize(bought.join(products, "stock_code").repartition("customer_id").groupBy("customer_id").agg(F.collect_list(F.col("item").cast("int")).alias("items")))
    baskets = baskets.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(slices)).cast("int").alias("slice"), numbers(last_panel).alias("panel"))
    keys = ["slice", "panel"]

    together = baskets.groupBy(*keys).applyInArrow(_bought_together(n, panel_products), "item long, other long, together long")
    # a slice has each pair once: adding up before the shuffle would hold all pairs in a task and merge none
    together = together.repartition("item").groupBy("item", "other").agg(F.sum("together").alias("together"))
    of = lambda name: products.select(F.col("item").alias(name), F.col("customers").alias(f"{name}_customers"))
    likeness = F.col("together") / F.sqrt(F.col("item_customers").cast("double") * F.col("other_customers"))
    alike = together.join(of("item"), "item").join(of("other"), "other").select("item", "other", likeness.alias("likeness"))
    panel_of = lambda name: F.floor(F.col(name) / panel_products).cast("int")
    alike = alike.groupBy("item", panel_of("other").alias("panel")).agg(F.collect_list(F.struct(F.col("other").cast("int").alias("other"), "likeness")).alias("others"))
    # two plain arrays take less than half the memory of an array of structs
    alike = materialize(alike.select("item", "panel", "others.other", "others.likeness"))
    alike = alike.withColumn("panel", F.explode(F.array_distinct(F.array("panel", panel_of("item"))))).withColumn("slice", numbers(slices - 1))

    found = baskets.groupBy(*keys).cogroup(alike.groupBy(*keys)).applyInArrow(
        _best_of_panel(n, panel_products, k), "customer_id long, item long, score double")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")).cast("long")
    best = found.withColumn("position", place).where(F.col("position") <= k)
    return best.join(products, "item").select("customer_id", "position", "stock_code", "score")


# Reference SQL (DuckDB)
CUSTOMER_PRODUCT_OFFERS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, stock_code FROM ({HISTORICAL_CLEAN_LINES_SQL}) WHERE regexp_matches(stock_code, '^[0-9]{{5}}')),
n AS (SELECT stock_code, count(*) AS customers FROM b GROUP BY ALL),
t AS (SELECT x.stock_code AS item, y.stock_code AS other, count(*) AS together FROM b x JOIN b y USING (customer_id) GROUP BY ALL),
s AS (SELECT item, other, together / sqrt(i.customers * o.customers) AS likeness
      FROM t JOIN n i ON i.stock_code = item JOIN n o ON o.stock_code = other),
r AS (SELECT customer_id, other AS stock_code, round(sum(likeness), 9) AS score FROM b JOIN s ON item = stock_code GROUP BY ALL),
p AS (SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS position, stock_code, score
      FROM r ANTI JOIN b USING (customer_id, stock_code) WHERE score > 0)
SELECT * FROM p WHERE position <= 5
"""
