"""Sharding by rendezvous hashing, in DataFrame functions only.

Every record scores each shard with a hash of its own key and the shard's
number and goes to the highest score, weighted by the shard's share. A record's
shard depends on nothing else, so a new shard takes its part from all others
and no record moves between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.plans.io import table_path

#: Rows that one task numbers at a time.
SLOT_ROWS = 100_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (int, from 0) of ``key`` among ``len(weights)`` shards.

    A shard's expected share is its weight over the sum of all weights; a
    weight of 0 gives it nothing. A null key is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must hold a positive number and none below 0")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / 2.0**53
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best.getField("shard")).cast("int")


def number_in_groups(rows: DataFrame, group: str, order: list[str], into: str, group_count: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Groups may hold any part of the rows: each is cut into blocks of about
    ``SLOT_ROWS`` rows by a hash, blocks are counted, and rows are numbered
    inside their block on top of the rows in earlier blocks.
    """
    blocks = max(1, -(-rows.count() // (SLOT_ROWS * group_count)))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_block").count().select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(starts, [group, "_block"]).withColumn(into, F.col("_start") + F.col("_place")).drop("_block", "_place", "_start")


def shard_documents(docs: DataFrame, weights: list[float], grown: list[float]) -> DataFrame:
    """The shard of every document now and after shards are added.

    Returns per row ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``key``: only the id and the shards decide),
    ``shard``, ``slot`` (place in the shard, from 0) and ``grown_shard``, the
    shard under the weights ``grown``. A null text counts as empty. Rows with
    equal ids share a shard. Other columns are ignored; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
    ).withColumns({"shard": rendezvous_shard(F.col("doc_id"), weights), "grown_shard": rendezvous_shard(F.col("doc_id"), grown)})
    numbered = number_in_groups(rows, "shard", ["doc_id", "text_crc32", "size"], "slot", len(weights))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 16 equal shards, and where they go with a 17th."""
    return shard_documents(spark.read.parquet(table_path(tables_dir, "documents")), [1.0] * 16, [1.0] * 17)
