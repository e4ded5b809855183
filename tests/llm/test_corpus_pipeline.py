"""One document of each group of similar ones."""

from __future__ import annotations

import re

from corpus_pipeline import keep_one_of_similar


def test_one_of_similar_documents_stays_and_texts_are_shuffled_once(spark, request):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joined as large tables are
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (2, text + " end"), (2, text + " end"), (5, "something else"), (None, "no id"), (None, "no id"), (0, "zero")]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, text + " end"), (5, "something else"), (None, "no id"), (0, "zero")], key=str)
    assert not re.search(r"Exchange hashpartitioning\([^)]*text", kept._jdf.queryExecution().executedPlan().toString())
