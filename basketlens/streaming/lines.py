"""Structured Streaming jobs over a stream of invoice lines.

One streaming query reads the lines and, per micro-batch, brings up to date any of:

* ``clean``: complete, uncancelled lines with their line total;
* ``quarantine``: every other line with its reason, ``incomplete`` (checked
  first) or ``cancelled``;
* ``customers`` and ``invoices``: the tables of :mod:`basketlens.streaming.customers`.

The query's checkpoint records finished batches. A batch that runs again
replaces its own folder of lines, and the keyed tables take each batch once;
together they give exactly-once results across stops and restarts. Late lines
need no watermark: they are merged like any other, so results do not depend on
batch boundaries or arrival delay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.columns import is_cancelled, is_complete, line_total
from basketlens.streaming.customers import CustomerTable, InvoiceTable

BATCH = "batch_id"
CLEAN, QUARANTINE, CUSTOMERS, INVOICES = ALL_OUTPUTS = ("clean", "quarantine", "customers", "invoices")
KEYED_TABLES = {CUSTOMERS: CustomerTable, INVOICES: InvoiceTable}


def classify(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for a usable line, else why it is set aside."""
    reason = (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(F.coalesce(is_cancelled(), F.lit(False)), F.lit("cancelled"))
    )
    return lines.withColumn("reason", reason)


def batch_writer(out_dir: str, outputs=ALL_OUTPUTS):
    """``foreachBatch`` function updating the chosen outputs with one batch."""
    tables = {}

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"{BATCH}={batch_id}"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:  # each output reads the batch once
            batch = batch.persist()
        try:
            marked = classify(batch)
            if CLEAN in outputs:
                write(marked.where("reason IS NULL").drop("reason").withColumn("total_price", line_total()), CLEAN, batch_id)
            if QUARANTINE in outputs:
                write(marked.where("reason IS NOT NULL"), QUARANTINE, batch_id)
            for name in KEYED_TABLES.keys() & set(outputs):
                if name not in tables:
                    tables[name] = KEYED_TABLES[name](batch.sparkSession, out_dir)
                tables[name].merge(batch, batch_id)
                tables[name].remove_superseded()
        finally:
            batch.unpersist()

    return process


def start_line_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    outputs=ALL_OUTPUTS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming query over the streaming frame ``lines``.

    With ``available_now`` it processes what is available and stops, in as
    many micro-batches as the source's rate limit gives; otherwise it runs on
    ``processing_time`` triggers until stopped.
    """
    writer = lines.writeStream.foreachBatch(batch_writer(out_dir, outputs)).option(
        "checkpointLocation", checkpoint_dir
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_clean_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every clean line written so far (the batch column dropped)."""
    return spark.read.parquet(os.path.join(out_dir, CLEAN)).drop(BATCH)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, QUARANTINE)).drop(BATCH)
