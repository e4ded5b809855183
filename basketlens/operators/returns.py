"""Undoing the sales of goods that customers gave back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import is_cancelled, is_complete
from basketlens.session import stored

#: Units are matched among the sales and returns of one customer and product.
_GOODS = ["customer_id", "stock_code"]


def sales_after_returns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales less the units that came back, and returned units without a sale.

    Each returned unit undoes the latest sale of the same customer and product, at
    or before the return, that isn't undone yet. Of sales at the same time, the
    higher invoice goes first, then the higher price. The first table has a row per
    customer, product, invoice, date and price with the units ``sold`` and
    ``returned`` and the ``total_price`` of those kept; the second has the ``units``
    left over per customer, product and date of return.

    Let the stock be all units sold so far less all units returned. A sale raises
    it, and the sold units are undone as far as the stock later falls below that
    height. Returns find no sale as far as they take the stock to a new low below
    zero. Both need only running sums and minimums. They are taken within months
    first and then over the months, so a customer with very many purchases of one
    product is spread over many tasks.
    """
    month = [*_GOODS, "month"]
    sale = ~is_cancelled()
    used = lines.where(is_complete() & F.when(sale, F.col("quantity") > 0).otherwise(F.col("quantity") < 0)).select(
        *_GOODS, F.date_trunc("month", "invoice_date").alias("month"), "invoice_date", F.when(sale, F.col("invoice")).alias("invoice"), F.when(sale, F.col("price")).alias("price"), "quantity")
    # the join below asks this of one side only, and then each side would read and shuffle the lines for itself
    used = used.where("month IS NOT NULL")
    # all steps within a month find its lines in one task, so these are shuffled once
    changes = used.repartition(*month).groupBy(*month, "invoice_date", "invoice", "price").agg(F.sum("quantity").alias("change"))
    changes = changes.withColumn("is_return", F.col("invoice").isNull())  # a column, so that windows share a sort

    order = ["invoice_date", "is_return", "invoice", "price"]  # returns follow the sales
    so_far = Window.partitionBy(*month).orderBy(*order)
    until_now, earlier = so_far.rowsBetween(Window.unboundedPreceding, 0), so_far.rowsBetween(Window.unboundedPreceding, -1)
    # the later rows are read backwards, which takes one pass
    later = Window.partitionBy(*month).orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)
    changes = changes.withColumn("stock", F.sum("change").over(until_now))
    changes = changes.withColumns({"low_before": F.min("stock").over(earlier), "low_after": F.min("stock").over(later)})

    months = changes.groupBy(*month).agg(F.sum("change").alias("change"), F.min("stock").alias("low"))
    earlier_months = Window.partitionBy(*_GOODS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    later_months = Window.partitionBy(*_GOODS).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("opening", F.coalesce(F.sum("change").over(earlier_months), F.lit(0)))
    months = months.withColumn("low", F.col("opening") + F.col("low"))
    months = months.select(*month, "opening", F.min("low").over(earlier_months).alias("months_before"), F.min("low").over(later_months).alias("months_after"))

    stock = F.col("opening") + F.col("stock")
    lowest_after = F.least(stock, F.col("opening") + F.col("low_after"), "months_after")
    lowest_before = F.least(F.lit(0), F.col("opening") + F.col("low_before"), "months_before")
    undone = F.least("change", stock - lowest_after)
    matched = stored(changes.join(months, month).select(
        *_GOODS, "invoice", "invoice_date", "price", F.col("change").alias("sold"), undone.alias("returned"),
        F.greatest(F.lit(0), lowest_before - stock).alias("units")), "matched-returns")
    sales = matched.where("invoice IS NOT NULL").select(
        *_GOODS, "invoice", "invoice_date", "price", "sold", "returned", ((F.col("sold") - F.col("returned")) * F.col("price")).alias("total_price"))
    return sales, matched.where("invoice IS NULL AND units > 0").select(*_GOODS, "invoice_date", "units")
