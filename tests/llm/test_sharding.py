"""Shares, slots and moves of sharded rows."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from basketlens.llm.sharding import rendezvous_shard, shard_documents


def test_rows_keep_their_shard_unless_the_new_one_takes_them(spark):
    texts = ["", None, "é", "same", "same"] + ["x" * (i % 50) for i in range(4000)]
    docs = spark.createDataFrame([(i, x, "y") for i, x in enumerate(texts)], "doc_id long, text string, shard string")
    found = shard_documents(docs, [1.0] * 16, [1.0] * 17).collect()
    slots = defaultdict(list)
    for x in found:
        text = (texts[x.doc_id] or "").encode()
        assert (x.size, x.text_crc32, x.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert x.grown_shard in (x.shard, 16)
        slots[x.shard].append(x.slot)
    assert len(found) == len(texts) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert min(map(len, slots.values())) > 190 and 150 < sum(x.grown_shard == 16 for x in found) < 330


def test_shares_follow_the_weights(spark):
    shards = Counter(x[0] for x in spark.range(20_000).select(rendezvous_shard(F.col("id"), [1.0, 0.0, 3.0])).collect())
    assert set(shards) == {0, 2} and abs(shards[2] / 20_000 - 0.75) < 0.02
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [0.0])


def test_shards_match_a_plain_calculation(spark):
    weights = [1.0, 2.5, 0.0, 0.5, 1.0]

    def score(key, shard):
        first = xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        bits = xxhash.xxh64(struct.pack("<i", shard), seed=first).intdigest() >> 11
        return weights[shard] / -math.log((bits + 0.5) / 2**53)

    keys = [*range(-50, 2000), 2**63 - 1, -(2**63)]
    found = spark.createDataFrame([(x,) for x in keys], "id long").select("id", rendezvous_shard(F.col("id"), weights)).collect()
    assert dict(map(tuple, found)) == {key: max((0, 1, 3, 4), key=lambda shard: score(key, shard)) for key in keys}


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a"), (3, "a"), (3, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    found = shard_documents(docs, [1.0], [1.0, 1.0]).collect()
    assert sorted(x.slot for x in found) == [0, 1, 2, 3, 4]
    assert shard_documents(docs.limit(0), [1.0], [1.0]).count() == 0
