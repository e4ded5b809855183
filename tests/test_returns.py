"""Sales after returns against a stack of single units."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from basketlens.operators import returns
from basketlens.operators.returns import sales_after_returns
from basketlens.sources.lines import LINE_SCHEMA


def plain_matching(rows):
    """Undo unit by unit, in the order of the returns."""
    sold, returned, unmatched, units = Counter(), Counter(), Counter(), []
    complete = [x for x in rows if None not in x[:8] and x[5] == x[5]]
    for invoice, code, _, quantity, at, price, customer, *_ in complete:
        if "C" not in invoice and quantity > 0:
            sold[customer, code, invoice, at, price] += quantity
            units += [(at, invoice, price, customer, code)] * quantity
    units.sort()
    for invoice, code, _, quantity, at, _, customer, *_ in sorted(complete, key=lambda x: x[4]):
        for _ in range(-quantity if "C" in invoice else 0):
            found = [i for i, x in enumerate(units) if x[3:] == (customer, code) and x[0] <= at]
            if found:
                day, sale, price, *_ = units.pop(found[-1])
                returned[customer, code, sale, day, price] += 1
            else:
                unmatched[customer, code, at] += 1
    return {key: (n, returned[key], (n - returned[key]) * key[4]) for key, n in sold.items()}, dict(unmatched)


def invented_lines(n=900):
    rng, rows = random.Random(4), []
    for _ in range(n):
        at = dt.datetime(2024, 11, 1) + dt.timedelta(days=rng.randrange(0, 130, 3))
        back = rng.random() < 0.45
        invoice, quantity = f"{'C' if back else ''}{rng.randrange(40)}", rng.randrange(1, 6) * (-1 if back else 1)
        rows.append((invoice, rng.choice(["10001", "10001a", "10002"]), "MUG", quantity, at, rng.choice([0.0, 1.5, 2.0]), rng.randrange(1, 5), "France", at))
    at = dt.datetime(2025, 1, 1)
    odd = [("C1", "10001", "MUG", 5, at, 1.0, 1, "France", at), ("c1", "10001", "MUG", 2, at, 1.0, 1, "France", at),
           ("C1", "10001", None, -3, at, 1.0, 1, "France", at), ("C1", "10001", "MUG", -3, at, float("nan"), 1, "France", at),
           ("C1", "10001", "MUG", -3, at, 1.0, None, "France", at), ("7", "10001", "MUG", -3, at, 1.0, 1, "France", at)]
    return rows + rows[:50] + odd


def test_returns_undo_the_latest_sales(spark):
    rows = invented_lines()
    sales, unmatched = sales_after_returns(spark.createDataFrame(rows, LINE_SCHEMA))
    expected, left = plain_matching(rows)
    got = sales.collect()
    assert {(x.customer_id, x.stock_code, x.invoice, x.invoice_date, x.price): (x.sold, x.returned, x.total_price) for x in got} == expected
    assert len(got) == len(expected)
    assert {(x.customer_id, x.stock_code, x.invoice_date): x.units for x in unmatched.collect()} == left
    assert left and any(0 < back < n for n, back, _ in expected.values())


def test_no_lines(spark):
    sales, unmatched = sales_after_returns(spark.createDataFrame([], LINE_SCHEMA))
    assert sales.count() == unmatched.count() == 0


def test_matched_sales_are_kept_as_compressed_files(spark):
    sales, unmatched = sales_after_returns(spark.createDataFrame(invented_lines(50), LINE_SCHEMA))
    assert sales.inputFiles() and all(x.endswith(".parquet") for x in sales.inputFiles())


def test_lines_are_read_and_shuffled_once_for_both_sides_of_the_join(spark, tmp_path, monkeypatch):
    spark.createDataFrame(invented_lines(50), LINE_SCHEMA).write.parquet(str(tmp_path / "lines"))
    plans = []

    def planned(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(returns, "stored", planned)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shared shuffles only show while the query runs
    try:
        sales_after_returns(spark.read.schema(LINE_SCHEMA).parquet(str(tmp_path / "lines")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plans[0].count("FileScan") == plans[0].count("ReusedExchange") == 1
