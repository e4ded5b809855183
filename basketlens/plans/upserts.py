"""Daily merges of newly loaded lines into customer tables.

Lines are batched by the calendar day of ``loaded_at`` and merged oldest first.
A table knows its last merged day, so a run takes only what came later and
running again changes nothing. The first run over a long history merges all but
the last days in one batch: the result is the same as day by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import rfm
from basketlens.operators.cleaning import CLEAN_LINES_WHERE_SQL
from basketlens.streaming.customers import CustomerTable
from basketlens.streaming.keyed_table import KeyedTable

_FIRST_DAY = dt.date(1970, 1, 1)

SEGMENT_SCHEMA = "customer_id long, recency long, frequency long, monetary double, segment string, changed_at timestamp_ntz"

# The customer totals table after every day is merged, stated over all lines
# at once: the daily merges must add up to it.
CUSTOMER_TOTALS_AFTER_MERGES_SQL = f"""
SELECT customer_id, count(DISTINCT invoice) AS total_transaction, sum(quantity) AS total_unit,
       sum(quantity * price) AS total_price, max(loaded_at) AS last_loaded
FROM invoice_lines
WHERE {CLEAN_LINES_WHERE_SQL} AND quantity > 0
GROUP BY customer_id
"""


def merge_new_days(lines: DataFrame, table: CustomerTable, single_days: int = 1) -> list[dt.date]:
    """Merge the lines of all days after the last merged one.

    The last ``single_days`` are merged one by one and the days before them
    together. Returns the last day of each batch.
    """
    merged = table.customers.last_batch
    day = F.to_date("loaded_at")
    new = lines if merged is None else lines.where(day > F.lit(_FIRST_DAY + dt.timedelta(merged)))
    days = sorted(row[0] for row in new.select(day).distinct().collect())
    ends = days[-single_days - 1 :] if single_days else days[-1:]
    after = None
    for end in ends:
        batch = new.where(day <= F.lit(end))
        table.merge(batch if after is None else batch.where(day > F.lit(after)), (end - _FIRST_DAY).days)
        after = end
    return ends


def customer_totals_upsert(lines: DataFrame, folder: str, single_days: int = 1) -> DataFrame:
    """Merge the new days into the customer table in ``folder``; returns the totals."""
    table = CustomerTable(lines.sparkSession, folder)
    merge_new_days(lines, table, single_days)
    return table.totals()


def rfm_segment_upsert(lines: DataFrame, folder: str, as_of=rfm.DEFAULT_AS_OF, single_days: int = 0,
                       block_rows: int | None = None) -> DataFrame:
    """Merge the new days, then bring the segment table in ``folder`` up to date.

    Quintile edges move with every new customer, so scores are recomputed over
    all kept customers; only buckets with a changed customer are written. A
    customer whose spend falls to zero or below leaves the table.
    ``changed_at`` is the latest load time of the customer's lines.
    """
    spark = lines.sparkSession
    table = CustomerTable(spark, folder)
    segments = KeyedTable(spark, f"{folder}/segments", ("customer_id",), SEGMENT_SCHEMA)
    merge_new_days(lines, table, single_days)
    if table.customers.last_batch is not None and not segments.has_merged(table.customers.last_batch):
        scored = rfm.score_rfm(table.rfm_metrics(as_of), block_rows, keep=("changed_at",))
        segments.update(scored.select(*rfm.RFM_COLUMNS, "segment", "changed_at"), table.customers.last_batch)
    return segments.read()
