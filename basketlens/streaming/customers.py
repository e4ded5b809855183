"""Customer and invoice tables that batches of new invoice lines keep current.

A batch is a stream's micro-batch or a day of loaded lines. Each is reduced to
what it adds and merged into tables with one row per customer or invoice (see
:mod:`basketlens.streaming.keyed_table`), so the tables can be read after every
batch and a merge costs as much as the buckets it touches.

Distinct invoices per customer need to know which invoices were seen before: a
second table keeps the (customer, invoice) pairs. Its key spreads a customer with
very many invoices over all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import add_money, as_timestamp, elapsed_days, is_cancelled, is_complete, line_total, money, sum_money
from basketlens.session import materialize
from basketlens.streaming.keyed_table import KeyedTable

_MONEY = "struct<exact: decimal(38,8), large: double>"


class CustomerTable:
    """What is known of every customer with a complete, uncancelled line.

    Columns that begin with ``sold`` are about lines of positive quantity.
    """

    SCHEMA = (f"customer_id long, invoices long, spend {_MONEY}, last_purchase timestamp_ntz, last_loaded timestamp_ntz,"
              f" sold_invoices long, sold_units long, sold_spend {_MONEY}, sold_last_loaded timestamp_ntz")

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.seen = KeyedTable(spark, f"{folder}/customer_invoices", ("customer_id", "invoice"), "customer_id long, invoice string, sold boolean", buckets)
        self.customers = KeyedTable(spark, f"{folder}/customers", ("customer_id",), self.SCHEMA, buckets)

    def merge(self, lines: DataFrame, batch: int) -> None:
        """Merge raw lines. A batch that was merged before changes nothing; one
        that failed halfway is completed."""
        if self.customers.has_merged(batch):
            return
        sold = F.col("quantity") > 0
        clean = lines.where(is_complete() & ~is_cancelled()).withColumn("amount", line_total()).withColumn("sold_amount", F.when(sold, F.col("amount")))
        new = materialize(clean.groupBy("customer_id", "invoice").agg(
            sum_money("amount").alias("spend"), F.max("invoice_date").alias("last_purchase"), F.max("loaded_at").alias("last_loaded"),
            F.bool_or(sold).alias("sold"), F.sum(F.when(sold, F.col("quantity"))).alias("sold_units"),
            sum_money("sold_amount").alias("sold_spend"), F.max(F.when(sold, F.col("loaded_at"))).alias("sold_last_loaded")))
        pairs = new.select("customer_id", "invoice", "sold")

        touched = self.seen.buckets_of(pairs)
        before = self.seen.read(touched, before=batch).withColumnRenamed("sold", "sold_before")
        first = F.col("sold_before").isNull()
        first_sold = F.col("sold") & ~F.coalesce("sold_before", F.lit(False))
        added = new.join(before, ["customer_id", "invoice"], "left").groupBy("customer_id").agg(
            F.count_if(first).alias("invoices"), add_money("spend").alias("spend"), F.max("last_purchase").alias("last_purchase"),
            F.max("last_loaded").alias("last_loaded"), F.count_if(first_sold).alias("sold_invoices"), F.sum("sold_units").alias("sold_units"),
            add_money("sold_spend").alias("sold_spend"), F.max("sold_last_loaded").alias("sold_last_loaded"))
        added = materialize(added)

        self.seen.merge(pairs, batch, {"sold": F.bool_or("sold")}, touched)
        self.customers.merge(added, batch, {
            name: add_money(name) if name.endswith("spend") else F.max(name) if "last" in name else F.sum(name)
            for name in added.columns if name != "customer_id"})

    def remove_superseded(self) -> None:
        self.seen.remove_superseded()
        self.customers.remove_superseded()

    def totals(self) -> DataFrame:
        """Per customer with a line of positive quantity: distinct invoices,
        units, spend and the latest load time of those lines."""
        return self.customers.read().where("sold_invoices > 0").select(
            "customer_id", F.col("sold_invoices").alias("total_transaction"), F.col("sold_units").alias("total_unit"),
            money("sold_spend").alias("total_price"), F.col("sold_last_loaded").alias("last_loaded"))

    def rfm_metrics(self, as_of) -> DataFrame:
        """Per customer: last purchase, whole days from it to ``as_of``, distinct
        invoices, net spend and the latest load time of its lines."""
        return self.customers.read().select(
            "customer_id", "last_purchase", elapsed_days(F.col("last_purchase"), as_timestamp(as_of)).alias("recency"),
            F.col("invoices").alias("frequency"), money("spend").alias("monetary"), F.col("last_loaded").alias("changed_at"))


class InvoiceTable:
    """The value of every invoice over all its raw lines."""

    SCHEMA = f"invoice string, lines long, spend {_MONEY}, first_loaded timestamp_ntz, last_loaded timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.invoices = KeyedTable(spark, f"{folder}/invoices", ("invoice",), self.SCHEMA, buckets)

    def merge(self, lines: DataFrame, batch: int) -> None:
        """Merge raw lines, cancelled and incomplete ones too. A batch that was
        merged before changes nothing."""
        if self.invoices.has_merged(batch):
            return
        added = lines.where("invoice IS NOT NULL").withColumn("amount", F.nanvl(line_total(), F.lit(None).cast("double"))).groupBy("invoice").agg(
            F.count("*").alias("lines"), sum_money("amount").alias("spend"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
        self.invoices.merge(materialize(added), batch, {
            "lines": F.sum("lines"), "spend": add_money("spend"), "first_loaded": F.min("first_loaded"), "last_loaded": F.max("last_loaded")})

    def remove_superseded(self) -> None:
        self.invoices.remove_superseded()

    def totals(self) -> DataFrame:
        """Per invoice: lines, value (0 when no line has quantity and price),
        first and last load time."""
        return self.invoices.read().select("invoice", "lines", F.coalesce(money("spend"), F.lit(0.0)).alias("total_price"), "first_loaded", "last_loaded")
