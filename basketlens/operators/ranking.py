"""Exact global ranks, positions and order statistics without a global window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Here the sort key is cut into ordered blocks instead:

1. cut points are taken from a bounded random sample and fixed as literals,
   so every re-execution of the plan (for example after a lost executor)
   sees the same blocks;
2. one aggregation counts (or sums weights of) each block; the block totals,
   one row per block, go to the driver and become running offsets;
3. a window partitioned by block adds the rank inside the block.

Blocks only affect balance, never the answer. With a unique sort key every
block holds about the same number of rows, however skewed one column is.
Ties on a single value (ranks that share the lowest position) are handled by
ranking the distinct values of a histogram, which is unique by construction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import first_position_of_bucket, quantile_bucket

DEFAULT_ROWS_PER_BLOCK = 1_000_000
# A block expression is a binary tree of comparisons; keep it small enough for
# generated code.
MAX_BLOCKS = 1024
SAMPLES_PER_BLOCK = 64
ROWS_PER_BLOCK_CONF = "spark.basketlens.rowsPerBlock"


def rows_per_block(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    conf = df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BLOCK


def _key_struct(keys: Sequence[str]) -> Column:
    if len(keys) == 1:
        return F.col(keys[0])
    return F.struct(*[F.col(k) for k in keys])


def _literal_key(df: DataFrame, keys: Sequence[str], values) -> Column:
    types = dict(df.dtypes)
    if len(keys) == 1:
        return F.lit(values[0]).cast(types[keys[0]])
    return F.struct(*[F.lit(v).cast(types[k]).alias(k) for k, v in zip(keys, values)])


def _block_expr(df: DataFrame, keys: Sequence[str], cuts: list[tuple]) -> Column:
    """Index of the block holding the key: the number of cut points <= key."""
    key = _key_struct(keys)

    def build(lo: int, hi: int) -> Column:
        # Cut points cuts[lo:hi]; the answer lies in [lo, hi].
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= _literal_key(df, keys, cuts[mid]), build(mid + 1, hi)).otherwise(
            build(lo, mid)
        )

    return build(0, len(cuts))


def _cut_points(df: DataFrame, keys: Sequence[str], n: int, blocks: int, seed: int) -> list[tuple]:
    """Up to ``blocks - 1`` increasing cut points from a bounded sample."""
    fraction = min(1.0, SAMPLES_PER_BLOCK * blocks / max(n, 1))
    sample = [tuple(r) for r in df.select(*keys).sample(False, fraction, seed).collect()]
    sample.sort()
    if not sample:
        return []
    step = len(sample) / blocks
    cuts: list[tuple] = []
    for i in range(1, blocks):
        c = sample[min(len(sample) - 1, int(i * step))]
        if not cuts or c > cuts[-1]:
            cuts.append(c)
    return cuts


def with_rows_before(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    out: str = "_before",
    n: int | None = None,
    block_rows: int | None = None,
    seed: int = 7,
) -> DataFrame:
    """Add ``out``: the total weight (row count by default) of rows whose key
    sorts strictly before this row's key, ascending, over the whole frame.

    ``keys`` must be non-null and unique across rows for positions; with a
    ``weight`` column the frame is typically a histogram of distinct values.
    The input should be materialised (persisted or checkpointed): it is read
    up to three times.
    """
    keys = list(keys)
    w_col = F.col(weight) if weight else F.lit(1)
    if n is None:
        n = df.count()
    per_block = rows_per_block(df, block_rows)
    blocks = max(1, min(MAX_BLOCKS, math.ceil(n / per_block)))
    cuts = _cut_points(df, keys, n, blocks, seed) if blocks > 1 else []
    blocked = df.withColumn("_block", _block_expr(df, keys, cuts))
    if cuts:
        totals = dict(
            blocked.groupBy("_block").agg(F.sum(w_col).alias("_w")).collect()
        )
        offsets, running = [], 0
        for b in range(len(cuts) + 1):
            offsets.append(running)
            running += int(totals.get(b, 0) or 0)
        offset = F.element_at(
            F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_block") + 1
        )
    else:
        offset = F.lit(0).cast("long")
    win = (
        Window.partitionBy("_block")
        .orderBy(*[F.col(k).asc() for k in keys])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = offset + F.coalesce(F.sum(w_col).over(win), F.lit(0)).cast("long")
    return blocked.withColumn(out, before).drop("_block")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    out: str,
    n: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """1-based position of each row in ascending ``keys`` order (keys unique)."""
    ranked = with_rows_before(df, keys, out="_before", n=n, block_rows=block_rows)
    return ranked.withColumn(out, F.col("_before") + 1).drop("_before")


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_count"))
    )


def ranked_histogram(
    hist: DataFrame, column: str, block_rows: int | None = None
) -> DataFrame:
    """Add ``_before`` to a histogram of ``column`` (see :func:`value_histogram`):
    rows holding a smaller value. The rank of a value, with ties sharing the
    lowest rank, is ``_before + 1``."""
    return with_rows_before(hist, [column], weight="_count", block_rows=block_rows)


def rank_bucket_thresholds(
    df: DataFrame, column: str, q: int, n: int, block_rows: int | None = None
) -> list:
    """Smallest value of each bucket 2..q when values are cut into ``q``
    equal-count buckets by rank (ties share the lowest rank).

    Returns ``q - 1`` values; ``None`` marks a bucket no value reaches.
    """
    if n == 0:
        return [None] * (q - 1)
    hist = value_histogram(df, column).persist()
    try:
        ranked = ranked_histogram(hist, column, block_rows)
        aggs = []
        for b in range(2, q + 1):
            k_b = first_position_of_bucket(b, n, q)
            aggs.append(F.min(F.when(F.col("_before") + 1 >= k_b, F.col(column))).alias(f"t{b}"))
        row = ranked.agg(*aggs).collect()[0]
    finally:
        hist.unpersist()
    return [row[f"t{b}"] for b in range(2, q + 1)]


def bucket_from_thresholds(value: Column, thresholds: list) -> Column:
    """1 plus the number of thresholds at or below ``value``; null stays null."""
    expr = F.lit(1)
    for t in thresholds:
        if t is not None:
            expr = expr + F.when(value >= F.lit(t), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None)).otherwise(expr).cast("int")


def rank_bucket(
    df: DataFrame, column: str, q: int, out: str, block_rows: int | None = None
) -> DataFrame:
    """Add ``out``: the equal-count bucket 1..q of ``column`` by rank, ties
    sharing a bucket. Null values get a null bucket.
    """
    n = df.where(F.col(column).isNotNull()).count()
    thresholds = rank_bucket_thresholds(df, column, q, n, block_rows)
    return df.withColumn(out, bucket_from_thresholds(F.col(column), thresholds))


def position_bucket(df: DataFrame, keys: Sequence[str], q: int, out: str, n: int | None = None,
                    block_rows: int | None = None, keep_position: str | None = None) -> DataFrame:
    """Add ``out``: the equal-count bucket 1..q of each row's position in
    ascending ``keys`` order, so equal leading keys may fall in different
    buckets.
    """
    if n is None:
        n = df.count()
    pos_name = keep_position or "_position"
    ranked = with_row_number(df, keys, pos_name, n=n, block_rows=block_rows)
    ranked = ranked.withColumn(out, quantile_bucket(F.col(pos_name), n, q))
    return ranked if keep_position else ranked.drop(pos_name)


def column_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How often each value stands in each column: ``_column`` (its place in
    ``columns``), ``_value`` and ``_count``. Values are doubles; null and NaN are
    left out. Reads ``df`` once for all columns."""
    values = F.array(*[F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)])
    return df.select(F.inline(values)).where("_value IS NOT NULL AND NOT isnan(_value)").groupBy("_column", "_value").agg(F.count("*").alias("_count"))


def histogram_quantiles(hist: DataFrame, columns: Sequence[str], fractions: Sequence[float], block_rows: int | None = None) -> dict[str, list]:
    """Linearly interpolated quantiles of each column of a :func:`column_histogram`.

    The value at fraction ``f`` lies at 0-based position ``(n - 1) f`` of the
    column's sorted values. All columns are ranked together, one after the
    other, so memory does not grow with the row count.
    """
    counts = dict(hist.groupBy("_column").agg(F.sum("_count")).collect())
    starts = [sum(counts.get(j, 0) for j in range(i)) for i in range(len(columns))]
    places = {  # (column, fraction) -> positions on both sides among all values, and how far between them
        (i, f): (starts[i] + int(at), starts[i] + min(int(at) + 1, counts[i] - 1), at - int(at))
        for i in counts for f in fractions for at in [(counts[i] - 1) * f]}
    ranked = with_rows_before(hist, ["_column", "_value"], weight="_count", block_rows=block_rows)
    wanted = F.array(*[F.lit(place).cast("long") for place in sorted({x for low, high, _ in places.values() for x in (low, high)})])
    here = F.filter(wanted, lambda place: (place >= F.col("_before")) & (place < F.col("_before") + F.col("_count")))
    value = dict(ranked.select(F.explode(here), "_value").collect()) if places else {}

    def between(low: int, high: int, part: float) -> float:
        return value[low] + part * (value[high] - value[low]) if part else value[low]

    return {name: [between(*places[i, f]) if i in counts else None for f in fractions] for i, name in enumerate(columns)}


def exact_quantiles(df: DataFrame, columns: Sequence[str], fractions: Sequence[float], block_rows: int | None = None) -> dict[str, list]:
    """Quantiles of the non-null, non-NaN values of each column, from one scan."""
    hist = column_histogram(df, columns).persist()
    try:
        return histogram_quantiles(hist, columns, fractions, block_rows)
    finally:
        hist.unpersist()
