"""Choosing products and customers for campaigns."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import MICROS_PER_DAY, add_money, as_timestamp, elapsed_micros, money, sum_money
from basketlens.operators.cleaning import HISTORICAL_CLEAN_LINES_SQL, historical_lines
from basketlens.operators.ranking import with_rows_before
from basketlens.operators.rfm import DEFAULT_AS_OF
from basketlens.session import materialize, stored

#: Products times invoices, or sets times invoices, that a task holds at once.
BLOCK_CELLS = 16_000_000


def is_product():
    """Codes that begin with five digits name products, others services such as postage."""
    return F.col("stock_code").rlike("^[0-9]{5}")


def _basket_bits(products: int):
    """Which baskets hold each product, one bit per basket, in blocks of baskets."""
    def run(batches):
        for batch in batches:
            size = np.diff(batch["items"].offsets.to_numpy())
            basket, item = np.repeat(np.arange(len(size)), size), batch["items"].flatten().to_numpy()
            step = max(64, BLOCK_CELLS // products // 64 * 64)
            for start in range(0, len(size), step):
                here = (basket >= start) & (basket < start + step)
                held = np.zeros((products, -(-min(step, len(size) - start) // 64) * 64), np.uint8)
                held[item[here], basket[here] - start] = 1
                yield pa.record_batch({"bits": pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())})
    return run


def _baskets_with(products: int, sets: Broadcast):
    """How many baskets hold all products of each set."""
    def run(batches):
        wanted = sets.value
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for bits in batch["bits"]:
                held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(products, -1)
                step = max(1, BLOCK_CELLS // 64 // held.shape[1])
                for start in range(0, len(wanted), step):
                    part = wanted[start : start + step]
                    both = held[part[:, 0]]
                    for column in part.T[1:]:
                        both &= held[column]
                    counts[start : start + step] += np.bitwise_count(both).sum(1, dtype=np.int64)
        yield pa.record_batch({"place": np.arange(len(wanted)), "invoices": counts})
    return run


def _one_larger(sets: np.ndarray) -> np.ndarray:
    """Sets with one product more, all of whose smaller sets are in ``sets``."""
    known, heads = set(map(tuple, sets.tolist())), defaultdict(list)
    for *head, last in sorted(known):
        heads[tuple(head)].append(last)
    larger = [(*head, a, b) for head, tails in heads.items() for a, b in itertools.combinations(tails, 2)]
    found = [x for x in larger if all(x[:i] + x[i + 1 :] in known for i in range(len(x) - 2))]
    return np.array(found, np.int64).reshape(-1, sets.shape[1] + 1)


def products_bought_together(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """All sets of two or more products that stand on at least ``min_share`` of
    the invoices with products.

    ``products`` is sorted, ``share`` is the part of these invoices that hold the
    whole set, and ``lift`` says how many times more often that is than if the
    products were bought independently.

    Sets are counted by size. Only sets whose smaller sets are all common enough
    are counted, over bitmaps of the invoices, so the time grows in proportion to
    the invoices. The sets found pass through the driver; their number depends on
    ``min_share`` and not on how many invoices there are.
    """
    spark = lines.sparkSession
    bought = stored(historical_lines(lines).where(is_product()).select("invoice", "stock_code").distinct(), "baskets")
    n = bought.select("invoice").distinct().count()
    least = max(1, int((Decimal(str(min_share)) * n).to_integral_value(ROUND_CEILING)))
    single = sorted(tuple(x) for x in bought.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect())
    codes, found = [code for code, _ in single], []
    if len(codes) > 1:
        items = spark.createDataFrame(list(zip(codes, range(len(codes)))), "stock_code string, item int")
        baskets = bought.join(F.broadcast(items), "stock_code").groupBy("invoice").agg(F.collect_list("item").alias("items")).select("items")
        bits = stored(baskets.mapInArrow(_basket_bits(len(codes)), "bits binary"), "basket-bits")
        sets = _one_larger(np.arange(len(codes))[:, None])
        while len(sets):
            wanted = spark.sparkContext.broadcast(sets)
            counts = bits.mapInArrow(_baskets_with(len(codes), wanted), "place long, invoices long").groupBy("place").agg(F.sum("invoices").alias("invoices"))
            common = sorted(tuple(x) for x in counts.where(F.col("invoices") >= least).collect())
            found += [([codes[i] for i in sets[place].tolist()], invoices) for place, invoices in common]
            sets = _one_larger(sets[[place for place, _ in common]])
            wanted.unpersist()
    share = {code: invoices / n for code, invoices in single}
    rows = [(products, invoices, invoices / n, invoices / n / math.prod(share[x] for x in products)) for products, invoices in found]
    return spark.createDataFrame(rows, "products array<string>, invoices long, share double, lift double")


def first_purchase_products(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What became of customers, by the products of their first purchase.

    Takes customers whose first purchase lies at least 365 days before ``as_of``.
    Per product: how many ``customers`` began with it, the share of them that
    came back within 365 days and their mean spend in that time.
    """
    sales = historical_lines(lines)
    visits = sales.groupBy("customer_id", "invoice_date").agg(sum_money("total_price").alias("spend"))
    began = visits.groupBy("customer_id").agg(F.min("invoice_date").alias("first"))
    year = 365 * MICROS_PER_DAY
    began = began.where(elapsed_micros(F.col("first"), as_timestamp(as_of)) >= year)
    customers = visits.join(began, "customer_id").where(elapsed_micros(F.col("first"), F.col("invoice_date")) < year).groupBy("customer_id", "first").agg(
        F.max((F.col("invoice_date") > F.col("first")).cast("double")).alias("repeated"), money(add_money("spend")).alias("spend"))
    products = sales.where(is_product()).select("customer_id", F.col("invoice_date").alias("first"), "stock_code").distinct()
    return products.join(customers, ["customer_id", "first"]).groupBy("stock_code").agg(
        F.count("*").alias("customers"), F.avg("repeated").alias("repeat_share"), F.avg("spend").alias("first_year_spend"))


def campaign_control_groups(segments: DataFrame, control_share: float = 0.1, seed: int = 42, block_rows: int | None = None) -> DataFrame:
    """Draw a control group of ``control_share`` in every segment.

    Takes ``customer_id`` and ``segment``. The draw follows a hash of the seed and
    the customer, so it depends on nothing else and another seed gives an
    independent one. The group's size is rounded, halves up.
    """
    drawn = materialize(segments.select("customer_id", "segment", F.sha2(F.concat_ws(":", F.lit(seed), "customer_id"), 256).alias("draw")))
    sizes = sorted(drawn.groupBy("segment").count().collect())
    limits, before = [], 0
    for segment, size in sizes:
        chosen = int((Decimal(str(control_share)) * size).to_integral_value(ROUND_HALF_UP))
        limits.append(F.when(F.col("segment") == segment, F.lit(before + chosen)))
        before += size
    # positions run through the segments one after the other
    ranked = with_rows_before(drawn, ["segment", "draw", "customer_id"], n=before, block_rows=block_rows)
    control = F.col("_before") < F.coalesce(*limits, F.lit(0))
    return ranked.select("customer_id", "segment", F.when(control, "control").otherwise("campaign").alias("campaign_group"))


# Reference SQL (DuckDB)
FIRST_PURCHASE_PRODUCTS_SQL = f"""
WITH s AS ({HISTORICAL_CLEAN_LINES_SQL}),
f AS (SELECT customer_id, min(invoice_date) AS first FROM s GROUP BY ALL HAVING first <= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 365 DAY),
c AS (SELECT customer_id, first, max(CAST(invoice_date > first AS DOUBLE)) AS repeated, sum(total_price) AS spend
      FROM s JOIN f USING (customer_id) WHERE invoice_date < first + INTERVAL 365 DAY GROUP BY ALL),
p AS (SELECT DISTINCT customer_id, invoice_date AS first, stock_code FROM s WHERE regexp_matches(stock_code, '^[0-9]{{5}}'))
SELECT stock_code, count(*) AS customers, avg(repeated) AS repeat_share, avg(spend) AS first_year_spend
FROM p JOIN c USING (customer_id, first) GROUP BY stock_code
"""
