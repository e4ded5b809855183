"""Streams and daily merges keep their tables right after every batch."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import cleaning, historical, profiling, rfm
from basketlens.plans import upserts
from basketlens.plans.pipelines import rfm_scores_pipeline
from basketlens.sources.lines import LINE_SCHEMA, read_invoice_lines
from basketlens.streaming import lines as stream_lines
from basketlens.streaming.customers import CustomerTable, InvoiceTable
from basketlens.streaming.keyed_table import KeyedTable

TOTALS = ["customer_id", "total_transaction", "total_unit", "total_price"]
METRICS = ["customer_id", "recency", "frequency", "monetary"]


def rows_of(df, columns):
    value = lambda x: None if isinstance(x, float) and math.isnan(x) else round(x, 6) if isinstance(x, float) else x
    return sorted((tuple(value(x) for x in row) for row in df.select(*columns).collect()), key=str)


def all_lines(spark, tables):
    return read_invoice_lines(spark, os.path.join(tables, "invoice_lines.parquet"))


def check_customers(spark, folder, lines):
    """The stored table, opened anew, against the lines so far."""
    table = CustomerTable(spark, folder)
    assert rows_of(table.totals(), TOTALS) == rows_of(historical.customer_totals(cleaning.historical_lines(lines)), TOTALS)
    assert rows_of(table.rfm_metrics(rfm.DEFAULT_AS_OF), METRICS) == rows_of(rfm.rfm_metrics(cleaning.rfm_lines(lines)), METRICS)


def test_stream_tables_are_right_between_batches_and_after_a_restart(spark, small_tables, tmp_path):
    lines = all_lines(spark, small_tables)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    so_far = F.lit(False)
    for start, end in (("2000-01-01", "2024-10-01"), ("2024-10-01", "2025-06-01"), ("2025-06-01", "2100-01-01")):
        stretch = (F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz"))
        lines.where(stretch).repartition(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        stream_lines.start_line_stream(stream, out, checkpoint).awaitTermination()
        so_far = so_far | stretch
        arrived = lines.where(so_far)
        check_customers(spark, out, arrived)
        invoices = InvoiceTable(spark, out).totals()
        assert rows_of(invoices, ["invoice", "total_price"]) == rows_of(profiling.invoice_totals(arrived), ["invoice", "total_price"])
    counts = lines.where("invoice IS NOT NULL").groupBy("invoice").agg(
        F.count("*").alias("lines"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    assert rows_of(invoices, counts.columns) == rows_of(counts, counts.columns)

    columns = [*LINE_SCHEMA.names, "total_price"]
    assert rows_of(stream_lines.read_clean_lines(spark, out), columns) == rows_of(cleaning.rfm_lines(lines), columns)
    quarantined = stream_lines.read_quarantine(spark, out)
    assert quarantined.count() == lines.count() - cleaning.rfm_lines(lines).count()
    assert {row[0] for row in quarantined.select("reason").distinct().collect()} == {"incomplete", "cancelled"}


def line(invoice, customer, loaded, quantity=1, price=1.0):
    at = dt.datetime.fromisoformat
    return (invoice, "10001", "MUG", quantity, at("2025-11-03 10:00"), price, customer, "France", at(loaded))


def test_days_are_merged_once_each(spark, tmp_path):
    days = [
        [line("1", 1, "2025-12-01 09:00"), line("1", 1, "2025-12-01 09:00"), line("2", 2, "2025-12-01 10:00", price=0.1)],
        [line("1", 1, "2025-12-02 09:00", 3), line("3", 2, "2025-12-02 10:00", price=0.2), line("4", 3, "2025-12-02", -1)],
        [line("C5", 9, "2025-12-03"), line(None, 9, "2025-12-03")],  # nothing for the customers
        [line("4", 3, "2025-12-04", 2), line("6", 2, "2025-12-04", -1, 0.3), line("7", 4, "2025-12-04", price=1e21)],
    ]
    folder, lines = str(tmp_path / "table"), None
    for i, rows in enumerate(days):
        new = spark.createDataFrame(rows, LINE_SCHEMA)
        lines = new if lines is None else lines.union(new)
        assert len(upserts.merge_new_days(lines, CustomerTable(spark, folder))) == 1
        check_customers(spark, folder, lines)
        assert upserts.merge_new_days(lines, CustomerTable(spark, folder)) == []  # a rerun
        check_customers(spark, folder, lines)
    assert {row[0] for row in upserts.rfm_segment_upsert(lines, folder).select("customer_id").collect()} == {1, 3, 4}  # 2 spent 0 in all


def test_a_batch_is_cached_only_for_several_outputs(spark, tmp_path, monkeypatch):
    cached = []

    class Table:
        def __init__(self, *_):
            pass

        def merge(self, lines, batch):
            cached.append(lines.storageLevel.useMemory)

        def remove_superseded(self):
            pass

    monkeypatch.setitem(stream_lines.KEYED_TABLES, stream_lines.CUSTOMERS, Table)
    batch = spark.createDataFrame([line("1", 1, "2025-12-01")], LINE_SCHEMA)
    for outputs in ((stream_lines.CUSTOMERS,), (stream_lines.CLEAN, stream_lines.CUSTOMERS)):
        stream_lines.batch_writer(str(tmp_path / "out"), outputs)(batch, 0)
    assert cached == [False, True]
    assert not batch.storageLevel.useMemory


def test_a_merge_looks_up_the_buckets_of_each_table_once(spark, tmp_path, monkeypatch):
    looked_up, buckets_of = [], KeyedTable.buckets_of
    monkeypatch.setattr(KeyedTable, "buckets_of", lambda self, rows: looked_up.append(self.key) or buckets_of(self, rows))
    lines = spark.createDataFrame([line("1", 1, "2025-12-01"), line("1", 1, "2025-12-01"), line("2", None, "2025-12-01"), line(None, 2, "2025-12-01")], LINE_SCHEMA)
    CustomerTable(spark, str(tmp_path / "table")).merge(lines, 1)
    assert looked_up == [("customer_id", "invoice"), ("customer_id",)]
    check_customers(spark, str(tmp_path / "table"), lines)


def test_merge_that_failed_halfway_is_completed(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "table")
    one = spark.createDataFrame([line("1", 1, "2025-12-01"), line("2", 2, "2025-12-01")], LINE_SCHEMA)
    two = spark.createDataFrame([line("1", 1, "2025-12-02"), line("3", 2, "2025-12-02")], LINE_SCHEMA)
    CustomerTable(spark, folder).merge(one, 1)
    table = CustomerTable(spark, folder)
    monkeypatch.setattr(table.customers, "merge", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.merge(two, 2)  # the invoices are noted, the customers are not
    check_customers_before = CustomerTable(spark, folder)
    assert rows_of(check_customers_before.totals(), TOTALS) == [(1, 1, 1, 1.0), (2, 1, 1, 1.0)]
    check_customers_before.merge(two, 2)
    check_customers(spark, folder, one.union(two))


def test_merges_touch_only_their_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ("id",), "id long, n long", buckets=16)
    add = {"n": F.sum("n")}
    table.merge(spark.range(200).selectExpr("id", "1L AS n"), 1, add)
    before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([(5, 10), (1000, 10)], "id long, n long"), 2, add)
    after = set(table.read().inputFiles())
    assert len(before) == 16 and 1 <= len(after - before) <= 2
    assert rows_of(table.read(), ["id", "n"]) == sorted([(i, 11 if i == 5 else 1) for i in range(200)] + [(1000, 10)], key=str)

    one = spark.createDataFrame([(5, 1)], "id long, n long")
    for batch in (3, 4, 5):
        table.merge(one, batch, add)
        table.remove_superseded()
    assert table.read().count() == 201 and table.read().where("id = 5").first().n == 14

    rest = spark.range(3).selectExpr("id", "7L AS n")
    table.update(rest, 6)
    table.update(spark.range(9).selectExpr("id", "8L AS n"), 6)  # merged before
    assert rows_of(KeyedTable(spark, table.path, ("id",), "id long, n long").read(), ["id", "n"]) == [(0, 7), (1, 7), (2, 7)]
    for batch in range(7, 12):
        table.merge(rest, batch, add)
        table.remove_superseded()
    assert rows_of(table.read(), ["n"]) == [(42,)] * 3
    assert len(list((tmp_path / "t" / "log").iterdir())) == 3  # the first entry and the last two
    assert sum(1 for _ in (tmp_path / "t" / "rows").glob("*/bucket=*")) <= 6


def test_segments_follow_daily_merges(spark, small_tables, tmp_path):
    lines = all_lines(spark, small_tables)
    folder = str(tmp_path / "segments")
    columns = [*METRICS, "segment"]
    for end in ("2025-03-01", "2025-12-10", "2100-01-01"):
        arrived = lines.where(F.col("loaded_at") < F.lit(end).cast("timestamp_ntz"))
        for _ in range(2):
            table = upserts.rfm_segment_upsert(arrived, folder, single_days=2)
            assert rows_of(table, columns) == rows_of(rfm_scores_pipeline(arrived), columns)
    latest = cleaning.rfm_lines(lines).groupBy("customer_id").agg(F.max("loaded_at").alias("changed_at"))
    assert table.select("customer_id", "changed_at").exceptAll(latest).isEmpty()
