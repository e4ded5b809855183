"""The three jobs on the hand-checked seventeen-line table."""

from __future__ import annotations

import pytest

from basketlens.operators import cleaning, historical, lifetime
from basketlens.plans.pipelines import historical_value_pipeline, rfm_scores_pipeline
from golden import AS_OF, golden_lines


def by_id(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rfm_segments(spark):
    scored = rfm_scores_pipeline(golden_lines(spark), AS_OF)
    got = by_id(scored, "recency", "frequency", "monetary", "recency_score",
                "frequency_score", "monetary_score", "segment")
    assert got == {
        1: (334, 1, 10.0, 1, 1, 1, "hibernating"),
        2: (270, 2, 40.0, 2, 2, 2, "hibernating"),
        3: (1, 3, 190.0, 5, 5, 5, "champions"),
        4: (15, 2, 64.0, 5, 3, 4, "potential_loyalists"),
        5: (66, 2, 30.0, 4, 4, 1, "loyal_customers"),
        7: (162, 1, 60.0, 3, 1, 3, "about_to_sleep"),
    }


def test_historical_value(spark):
    valued = historical_value_pipeline(golden_lines(spark), 0.10)
    got = by_id(valued, "total_transaction", "total_unit", "total_price", "cltv", "segment")
    expected = {
        1: (1, 2, 10.0, 2.5, "D"),
        2: (2, 5, 40.0, 40.0, "C"),
        3: (3, 17, 190.0, 902.5, "A"),
        4: (1, 10, 80.0, 160.0, "A"),
        5: (2, 6, 30.0, 22.5, "C"),
        6: (1, 1, 0.0, 0.0, "D"),
        7: (1, 3, 60.0, 90.0, "B"),
    }
    assert set(got) == set(expected)
    for cid, row in expected.items():
        assert got[cid][:3] == row[:3]
        assert got[cid][3] == pytest.approx(row[3], rel=1e-12)
        assert got[cid][4] == row[4]


def test_lifetime_summary(spark):
    capped, fences = cleaning.capped_lines(golden_lines(spark))
    summary = lifetime.lifetime_summary(capped, AS_OF)
    got = by_id(summary, "recency", "T", "frequency", "monetary")
    expected = {2: (13 / 7, 284 / 7, 2, 20.0), 3: (191 / 7, 192 / 7, 3, 190 / 3), 5: (0.0, 66 / 7, 2, 15.0)}
    assert set(got) == set(expected)
    for cid, row in expected.items():
        assert got[cid] == pytest.approx(row, rel=1e-12)


def test_zero_churn_gives_null_value_and_tier(spark):
    totals = spark.createDataFrame(
        [(1, 2, 3, 10.0), (2, 3, 4, 20.0)],
        "customer_id bigint, total_transaction bigint, total_unit bigint, total_price double",
    )
    rows = historical.historical_value(totals).collect()
    assert all(r["cltv"] is None and r["segment"] is None for r in rows)


def test_empty_input_keeps_schema(spark):
    empty = golden_lines(spark).limit(0)
    scored = rfm_scores_pipeline(empty, AS_OF)
    assert scored.count() == 0
    assert scored.columns[:4] == ["customer_id", "recency", "frequency", "monetary"]
    valued = historical_value_pipeline(empty)
    assert valued.count() == 0 and "segment" in valued.columns


def test_elapsed_days_rounds_down_and_ignores_time_zones(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from basketlens.functions.columns import elapsed_days

    a, b = dt.datetime(2010, 12, 9, 20, 1), dt.datetime(2010, 12, 11, 0, 0)
    df = spark.createDataFrame([(a, b)], "s timestamp_ntz, e timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(elapsed_days(F.col("s"), F.col("e")).alias("f"),
                            elapsed_days(F.col("e"), F.col("s")).alias("r")).collect()[0]
            assert (row["f"], row["r"]) == (1, -2)
        # Across a clock change: 2024-03-10 00:30 to 2024-03-11 00:30 is one day.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        dst = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0, 30), dt.datetime(2024, 3, 11, 0, 30))],
                                    "s timestamp_ntz, e timestamp_ntz")
        assert dst.select(elapsed_days(F.col("s"), F.col("e"))).collect()[0][0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
