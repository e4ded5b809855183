"""Lines that were delivered again."""

from __future__ import annotations

import datetime as dt

from basketlens.operators.cleaning import mark_resent
from basketlens.sources.lines import LINE_SCHEMA


def test_later_copies_are_marked_with_one_shuffle(spark):
    day = lambda n: dt.datetime(2025, 3, n)
    line = lambda price, loaded, code="10001": ("1", code, None, 2, day(1), price, None, "France", loaded)
    nan = float("nan")
    rows = [line(nan, day(2)), line(nan, day(2)), line(nan, day(5)), line(nan, day(9)), line(1.0, day(5)), line(nan, day(5), "10002")]
    marked = mark_resent(spark.createDataFrame(rows, LINE_SCHEMA))
    assert sorted((x.stock_code, str(x.price), x.loaded_at.day, x.resent) for x in marked.collect()) == [
        ("10001", "1.0", 5, False), ("10001", "nan", 2, False), ("10001", "nan", 2, False), ("10001", "nan", 5, True), ("10001", "nan", 9, True), ("10002", "nan", 5, False)]
    assert mark_resent(spark.createDataFrame(rows, LINE_SCHEMA))._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
