"""Recency, frequency and monetary (RFM) metrics, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    CLEAN_LINES_WHERE_SQL,
    SEGMENT_CASE_SQL,
    add_money,
    as_timestamp,
    bucket_sql,
    elapsed_days,
    money,
    rfm_score_code,
    rfm_segment,
    sum_money,
)
from basketlens.operators.ranking import (
    bucket_from_thresholds,
    position_bucket,
    rank_bucket_thresholds,
)
from basketlens.session import materialize

DEFAULT_AS_OF = "2025-12-21 00:00:00"

RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")


def invoice_partials(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): spend, units, first and last date.

    Aggregating invoices first makes the distinct-invoice count an ordinary
    count in the next step; both steps combine map-side, so a customer with a
    large share of all lines sends one row per partition, not per line.
    """
    return lines.groupBy("customer_id", "invoice").agg(
        sum_money("total_price").alias("spend"),
        F.sum("quantity").alias("units"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def rfm_metrics(clean_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer: whole days from the last purchase to ``as_of`` (negative
    for later purchases), distinct invoices and net spend. No spend filter."""
    per_customer = invoice_partials(clean_lines).groupBy("customer_id").agg(
        F.max("last_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        add_money("spend").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        elapsed_days(F.col("last_purchase"), as_timestamp(as_of)).alias("recency"),
        "frequency",
        money("monetary").alias("monetary"),
    )


def positive_spenders(metrics: DataFrame) -> DataFrame:
    """Customers with net spend above zero; null spend is dropped too."""
    return metrics.where(F.col("monetary") > 0)


def score_rfm(metrics: DataFrame, block_rows: int | None = None, keep: tuple = ()) -> DataFrame:
    """Scores and segment of every customer with positive spend.

    * ``recency_score``: 6 minus the rank quintile of recency, so the most
      recent score 5 and equal recencies share a score;
    * ``frequency_score``: quintile of the position by (frequency,
      customer_id), so equal frequencies can score differently;
    * ``monetary_score``: rank quintile of spend;
    * ``rfm_score`` and ``segment`` from the recency and frequency scores.

    Exact at any size: the two rank quintiles become four cut values each,
    and the position quintile uses blocked global positions. Columns named
    in ``keep`` pass through after the segment.
    """
    kept = materialize(positive_spenders(metrics).select(*RFM_COLUMNS, *keep))
    n = kept.count()
    recency_cuts = rank_bucket_thresholds(kept, "recency", 5, n, block_rows)
    monetary_cuts = rank_bucket_thresholds(kept, "monetary", 5, n, block_rows)
    scored = position_bucket(
        kept, ["frequency", "customer_id"], 5, "frequency_score", n=n, block_rows=block_rows
    )
    scored = scored.withColumn(
        "recency_score", (6 - bucket_from_thresholds(F.col("recency"), recency_cuts)).cast("int")
    ).withColumn("monetary_score", bucket_from_thresholds(F.col("monetary"), monetary_cuts))
    return scored.select(
        *RFM_COLUMNS,
        "recency_score",
        "frequency_score",
        "monetary_score",
        rfm_score_code(F.col("recency_score"), F.col("frequency_score")).alias("rfm_score"),
        rfm_segment(F.col("recency_score"), F.col("frequency_score")).alias("segment"),
        *keep,
    )


def segments(scored: DataFrame) -> DataFrame:
    """The customer table in its short form: metrics and segment."""
    return scored.select(*RFM_COLUMNS, "segment")


def customers_by_score(scored: DataFrame, code: str = "55") -> DataFrame:
    return scored.where(F.col("rfm_score") == F.lit(code)).select(*RFM_COLUMNS, "rfm_score")


def customers_by_segment(scored: DataFrame, segment: str = "need_attention") -> DataFrame:
    return scored.where(F.col("segment") == F.lit(segment)).select(*RFM_COLUMNS, "segment")


def segment_customer_ids(scored: DataFrame, segment: str = "new_customers") -> DataFrame:
    """One-column list of a segment's customer ids, for a campaign."""
    return scored.where(F.col("segment") == F.lit(segment)).select(
        F.col("customer_id").alias("new_customer_id")
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: mean and count of recency, frequency and spend."""
    aggs = []
    for c in ("recency", "frequency", "monetary"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.count(c).alias(f"{c}_count")]
    return scored.groupBy("segment").agg(*aggs)


# Reference SQL (DuckDB). Whole days are the floor of the microsecond gap.
RFM_METRICS_SQL = f"""
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '{DEFAULT_AS_OF}') - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT invoice) AS frequency,
       CAST(sum(quantity * price) AS DOUBLE) AS monetary
FROM invoice_lines WHERE {CLEAN_LINES_WHERE_SQL}
GROUP BY customer_id
"""


def _scores_sql(metrics: str) -> str:
    return f"""
WITH kept AS (SELECT customer_id, recency, frequency, monetary FROM ({metrics}) WHERE monetary > 0),
ranked AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency) AS kr,
         row_number() OVER (ORDER BY frequency, customer_id) AS kf,
         rank() OVER (ORDER BY monetary) AS km
  FROM kept
),
scored AS (
  SELECT customer_id, recency, frequency, monetary,
         6 - {bucket_sql('kr', 'n', 5)} AS r,
         {bucket_sql('kf', 'n', 5)} AS f,
         {bucket_sql('km', 'n', 5)} AS m
  FROM ranked
)
SELECT customer_id, recency, frequency, monetary,
       CAST(r AS INTEGER) AS recency_score, f AS frequency_score, m AS monetary_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) AS rfm_score,
       {SEGMENT_CASE_SQL} AS segment
FROM scored
"""


RFM_SCORES_SQL = _scores_sql(RFM_METRICS_SQL)
RFM_SEGMENTS_SQL = f"SELECT customer_id, recency, frequency, monetary, segment FROM ({RFM_SCORES_SQL})"
RFM_SCORES_FROM_METRICS_SQL = _scores_sql("SELECT * FROM rfm_metrics")
POSITIVE_SPENDERS_SQL = "SELECT * FROM rfm_metrics WHERE monetary > 0"
FREQUENCY_RANK_SQL = """
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM rfm_metrics
"""
RECENCY_SCORE_SQL = f"SELECT customer_id, recency, recency_score FROM ({RFM_SCORES_FROM_METRICS_SQL})"
FREQUENCY_SCORE_SQL = f"SELECT customer_id, frequency, frequency_score FROM ({RFM_SCORES_FROM_METRICS_SQL})"
MONETARY_SCORE_SQL = f"SELECT customer_id, monetary, monetary_score FROM ({RFM_SCORES_FROM_METRICS_SQL})"
CUSTOMERS_BY_SCORE_SQL = f"""
SELECT customer_id, recency, frequency, monetary, rfm_score
FROM ({RFM_SCORES_FROM_METRICS_SQL}) WHERE rfm_score = '55'
"""
CUSTOMERS_BY_SEGMENT_SQL = f"""
SELECT customer_id, recency, frequency, monetary, segment
FROM ({RFM_SCORES_FROM_METRICS_SQL}) WHERE segment = 'need_attention'
"""
SEGMENT_CUSTOMER_IDS_SQL = f"""
SELECT customer_id AS new_customer_id FROM ({RFM_SCORES_FROM_METRICS_SQL}) WHERE segment = 'new_customers'
"""
RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT segment,
       avg(recency) AS recency_mean, count(recency) AS recency_count,
       avg(frequency) AS frequency_mean, count(frequency) AS frequency_count,
       avg(monetary) AS monetary_mean, count(monetary) AS monetary_count
FROM ({RFM_SCORES_FROM_METRICS_SQL}) GROUP BY segment
"""
SEGMENT_CAMPAIGN_EXPORT_SQL = f"""
SELECT segment, customer_id AS new_customer_id FROM ({RFM_SCORES_SQL})
"""
