"""RFM segments at many as-of dates in one set of distributed passes.

Scoring each snapshot separately repeats every ranking pass per date. Here
each line is tagged with the first snapshot it counts for, customers get one
cumulative row per snapshot from a window over their (at most one per
snapshot) partial rows, and ranks are taken within each snapshot: global
blocked positions over ``(snapshot, key)`` minus the snapshot's offset. The
number of snapshots bounds everything collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import add_money, as_timestamp, elapsed_days, money, quantile_bucket, rfm_segment, sum_money
from basketlens.operators.ranking import with_rows_before
from basketlens.session import materialize

SNAP = "snapshot"


def _snapshot_literal(snapshots: list[dt.datetime], index: Column) -> Column:
    return F.element_at(F.array(*[as_timestamp(d) for d in snapshots]), index + 1)


def snapshot_metrics(clean_lines: DataFrame, snapshots: list[dt.datetime]) -> DataFrame:
    """Per snapshot ``i`` and customer with a line dated before ``snapshots[i]``:
    recency to that date, distinct invoices and net spend of those lines."""
    snapshots = sorted(snapshots)
    count = len(snapshots)
    first = F.lit(0)
    for d in snapshots:
        first = first + F.when(F.col("invoice_date") >= as_timestamp(d), 1).otherwise(0)
    tagged = clean_lines.withColumn("_first", first).where(F.col("_first") < count)
    partial = tagged.groupBy("customer_id", "invoice", "_first").agg(
        sum_money("total_price").alias("spend"), F.max("invoice_date").alias("last_date")
    )
    new_invoices = (
        partial.groupBy("customer_id", "invoice").agg(F.min("_first").alias("_first"))
        .groupBy("customer_id", "_first").agg(F.count(F.lit(1)).alias("new_invoices"))
    )
    activity = partial.groupBy("customer_id", "_first").agg(
        add_money("spend").alias("spend"), F.max("last_date").alias("last_date")
    )
    deltas = (
        activity.unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id", "_first")
        .agg(
            add_money("spend").alias("spend"),
            F.max("last_date").alias("last_date"),
            F.coalesce(F.sum("new_invoices"), F.lit(0)).alias("new_invoices"),
        )
    )
    # Each customer has at most one row per snapshot, so this window is small
    # for every customer, however many lines a customer has.
    running = Window.partitionBy("customer_id").orderBy("_first").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = deltas.select(
        "customer_id",
        "_first",
        add_money("spend", running).alias("monetary"),
        F.max("last_date").over(running).alias("last_purchase"),
        F.sum("new_invoices").over(running).cast("long").alias("frequency"),
        F.coalesce(
            F.lead("_first").over(Window.partitionBy("customer_id").orderBy("_first")),
            F.lit(count),
        ).alias("_next"),
    )
    spread = cumulative.select(
        "*", F.explode(F.sequence(F.col("_first"), F.col("_next") - 1)).alias(SNAP)
    )
    as_of = _snapshot_literal(snapshots, F.col(SNAP))
    return spread.select(
        F.col(SNAP).cast("int").alias(SNAP),
        as_of.alias("as_of"),
        "customer_id",
        elapsed_days(F.col("last_purchase"), as_of).alias("recency"),
        "frequency",
        money("monetary").alias("monetary"),
    )


def _group_offsets(df: DataFrame, weight: str | None = None) -> tuple[Column, Column]:
    """Columns for each row's snapshot: rows in earlier snapshots, and rows
    in its own snapshot."""
    w = F.col(weight) if weight else F.lit(1)
    sizes = dict(df.groupBy(SNAP).agg(F.sum(w).alias("_n")).collect())
    top = max(sizes, default=-1)
    starts, running = [], 0
    counts = []
    for g in range(top + 1):
        starts.append(running)
        counts.append(int(sizes.get(g, 0) or 0))
        running += counts[-1]
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts] or [F.lit(0).cast("long")]),
                         F.col(SNAP) + 1)
    size = F.element_at(F.array(*[F.lit(c).cast("long") for c in counts] or [F.lit(0).cast("long")]),
                        F.col(SNAP) + 1)
    return start, size


def _first_position(b: int, n: Column, q: int) -> Column:
    """Column form of the smallest position reaching bucket ``b`` (b >= 2)."""
    need = F.lit(b) * (n - 1) - n + 2
    return F.when(n <= 1, n + 1).otherwise(F.greatest(F.lit(1), 1 + F.ceil(need / F.lit(float(q)))))


def _grouped_rank_cuts(df: DataFrame, column: str, q: int, block_rows: int | None) -> dict:
    """Per snapshot, the smallest value of each bucket 2..q by rank."""
    hist = df.groupBy(SNAP, column).agg(F.count(F.lit(1)).alias("_count")).persist()
    try:
        start, size = _group_offsets(hist, "_count")
        ranked = with_rows_before(hist, [SNAP, column], weight="_count", block_rows=block_rows)
        rank = F.col("_before") - start + 1
        rows = ranked.groupBy(SNAP).agg(
            *[F.min(F.when(rank >= _first_position(b, size, q), F.col(column))).alias(f"t{b}")
              for b in range(2, q + 1)]
        ).collect()
    finally:
        hist.unpersist()
    return {r[SNAP]: [r[f"t{b}"] for b in range(2, q + 1)] for r in rows}


def _bucket_by_group(value: Column, cuts: dict, q: int) -> Column:
    expr = F.lit(1)
    for i in range(q - 1):
        table = F.create_map(*[x for g, ts in cuts.items() for x in (F.lit(g), F.lit(ts[i]))]) \
            if cuts else F.create_map()
        t = F.element_at(table, F.col(SNAP))
        expr = expr + F.when(value >= t, 1).otherwise(0)
    return expr.cast("int")


def score_snapshots(metrics: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Scores and segment of each (snapshot, customer) with positive spend,
    quintiles taken within each snapshot."""
    kept = materialize(metrics.where(F.col("monetary") > 0))
    recency_cuts = _grouped_rank_cuts(kept, "recency", 5, block_rows)
    start, size = _group_offsets(kept)
    positioned = with_rows_before(kept, [SNAP, "frequency", "customer_id"], block_rows=block_rows)
    position = F.col("_before") - start + 1
    scored = positioned.select(
        *metrics.columns,
        (6 - _bucket_by_group(F.col("recency"), recency_cuts, 5)).cast("int").alias("recency_score"),
        quantile_bucket(position, size, 5).alias("frequency_score"),
    )
    return scored.withColumn("segment", rfm_segment(F.col("recency_score"), F.col("frequency_score")))
