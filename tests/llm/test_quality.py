"""The quality classifier on labelled documents that it never saw labels of."""

from __future__ import annotations

import os

import numpy as np

from basketlens.llm.quality import score_quality
from basketlens.llm.weak_labels import fit_votes


def test_agrees_with_held_out_labels(spark, medium_tables):
    read = lambda name: spark.read.parquet(os.path.join(medium_tables, f"{name}.parquet"))
    scored = score_quality(read("documents")).select("record.doc_id", "quality")
    rows = scored.withColumnRenamed("quality", "score").join(read("labels"), "doc_id").collect()
    good = [x.score >= 0.5 for x in rows if x.quality == 1]
    bad = [x.score >= 0.5 for x in rows if x.quality == 0]
    print("good kept", np.mean(good), "bad kept", np.mean(bad))
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, "Some words stand here.", "x"), (4, "word " * 100_000, "x")], "doc_id long, text string, quality string")
    found = {x.record.doc_id: x for x in score_quality(docs).collect()}
    assert [found[i].quality for i in (1, 2, 3)] == [0, 0, 0] and found[4].record.quality == "x" and len(found) == 5
    assert score_quality(docs.limit(0)).count() == 0


def test_reliability_is_learned_from_agreement():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.3
    votes = np.stack([np.where(rng.random(len(truth)) < p, truth, ~truth) for p in (0.95, 0.9, 0.85, 0.5)], 1) * 2 - 1
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_votes(rows, counts)
    assert abs(model.share - 0.3) < 0.03
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.94
    assert abs(model.rates[1, 0, 2] - 0.95) < 0.03 and abs(model.rates[1, 3, 2] - 0.5) < 0.05
