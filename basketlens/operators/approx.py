"""Cheaper, approximate versions of the exact profiles and scores.

Each trades a stated, bounded error for fewer passes: no sort, no window, and
aggregation buffers of fixed size per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import first_position_of_bucket, rfm_segment
from basketlens.operators.ranking import bucket_from_thresholds
from basketlens.operators.rfm import RFM_COLUMNS, positive_spenders
from basketlens.session import materialize

# percentile_approx accuracy: the rank error is at most about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_outlier_fences(lines: DataFrame, columns=("quantity", "price"),
                          accuracy: int = QUANTILE_ACCURACY) -> dict:
    """Fences from approximate 1st and 99th percentiles, both columns in one
    pass. The fence arithmetic is exact on the reported percentiles."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), [0.01, 0.99], accuracy).alias(c))
    row = lines.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        q = row[c]
        if not q:
            out[c] = {"p1": None, "p99": None, "lower": None, "upper": None}
            continue
        p1, p99 = float(q[0]), float(q[1])
        d = p99 - p1
        out[c] = {"p1": p1, "p99": p99, "lower": p1 - 1.5 * d, "upper": p99 + 1.5 * d}
    return out


def approx_top_products(lines: DataFrame, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """The ``k`` descriptions on the most lines, from a sketch that keeps
    ``tracked`` descriptions per task, however many there are."""
    top = lines.where(F.col("description").isNotNull()).agg(F.expr(f"approx_top_k(description, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("description"), F.col("count").cast("double").alias("lines"))


def approx_rfm_scores(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores cut at approximate quintile edges.

    * Recency and spend edges: the value at each edge's position from one
      ``percentile_approx`` pass; scores are a function of the value, so equal
      values share a score and scores are monotone.
    * Frequency edges: the approximate frequency at each edge, then the
      customer id inside that frequency from an exact count of the rows before
      it and a second ``percentile_approx`` pass over the tied rows only.

    Only customers within the rank error of an edge can move, by one score.
    """
    kept = materialize(positive_spenders(metrics).select(*RFM_COLUMNS))
    n = kept.count()
    if n == 0:
        return kept.select(
            *RFM_COLUMNS,
            F.lit(None).cast("int").alias("recency_score"),
            F.lit(None).cast("int").alias("frequency_score"),
            F.lit(None).cast("string").alias("segment"),
        )
    positions = [first_position_of_bucket(b, n, 5) for b in range(2, 6)]
    # Fraction whose interpolated percentile is the value at 1-based position k.
    fractions = [min(1.0, max(0.0, (k - 1) / max(n - 1, 1))) for k in positions]
    row = kept.agg(
        F.percentile_approx("recency", fractions, accuracy).alias("r"),
        F.percentile_approx("frequency", fractions, accuracy).alias("f"),
    ).collect()[0]
    freq_edges = [int(v) for v in row["f"]]
    tied = kept.agg(
        *[F.count_if(F.col("frequency") < f).alias(f"below{i}") for i, f in enumerate(freq_edges)],
        *[F.count_if(F.col("frequency") == f).alias(f"tied{i}") for i, f in enumerate(freq_edges)],
        *[F.count_if(F.col("recency") < v).alias(f"fresher{i}") for i, v in enumerate(row["r"])],
    ).collect()[0]
    # Ties share their lowest rank, so a tied group that begins before the edge
    # stays below it as a whole.
    recency_cuts = [
        None if k > n else v if tied[f"fresher{i}"] + 1 >= k else v + 1
        for i, (v, k) in enumerate(zip(row["r"], positions))
    ]
    id_aggs, id_fracs = [], []
    for i, (f, k) in enumerate(zip(freq_edges, positions)):
        inside = max(0, k - 1 - tied[f"below{i}"])
        count = tied[f"tied{i}"]
        frac = 0.0 if count <= 1 else min(1.0, inside / (count - 1))
        id_fracs.append((inside, count))
        id_aggs.append(
            F.percentile_approx(F.when(F.col("frequency") == f, F.col("customer_id")), frac, accuracy).alias(f"id{i}")
        )
    ids = kept.agg(*id_aggs).collect()[0]
    key = F.struct(F.col("frequency"), F.col("customer_id"))
    freq_score = F.lit(1)
    for i, (f, k) in enumerate(zip(freq_edges, positions)):
        if k > n:
            continue
        inside, count = id_fracs[i]
        if inside >= count:
            edge = F.struct(F.lit(f + 1).cast("long").alias("frequency"),
                            F.lit(-(2**63)).cast("long").alias("customer_id"))
        else:
            edge = F.struct(F.lit(f).cast("long").alias("frequency"),
                            F.lit(ids[f"id{i}"]).cast("long").alias("customer_id"))
        freq_score = freq_score + F.when(key >= edge, 1).otherwise(0)
    recency_score = (6 - bucket_from_thresholds(F.col("recency"), recency_cuts)).cast("int")
    scored = kept.select(
        *RFM_COLUMNS,
        recency_score.alias("recency_score"),
        freq_score.cast("int").alias("frequency_score"),
    )
    return scored.withColumn("segment", rfm_segment(F.col("recency_score"), F.col("frequency_score")))
