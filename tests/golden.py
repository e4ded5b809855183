"""A seventeen-line invoice table small enough to check by hand.

The lines are made up for the tests. They hold a repeated line (1004), a
cancellation (C1007), a negative line that is not a cancellation (1009), two
invoices on one day (1010, 1011), a free item (1012), a null in an unused
column (1013), a null customer (1014), a ``C`` inside a number (10C15,
dropped) and a lower-case ``c`` (c1016, kept).
"""

from __future__ import annotations

import datetime as dt

from basketlens.sources.lines import LINE_SCHEMA

AS_OF = "2011-12-11 00:00:00"

_ROWS = [
    ("1001", "A1", "mug", 2, "2011-01-10 09:00:00", 5.00, 1, "UK"),
    ("1002", "A1", "mug", 4, "2011-03-01 18:00:00", 5.00, 2, "UK"),
    ("1003", "B2", "lamp", 1, "2011-03-15 08:00:00", 20.00, 2, "UK"),
    ("1004", "B2", "lamp", 3, "2011-06-01 10:00:00", 20.00, 3, "FR"),
    ("1004", "B2", "lamp", 3, "2011-06-01 10:00:00", 20.00, 3, "FR"),
    ("1005", "A1", "mug", 6, "2011-09-01 10:00:00", 5.00, 3, "FR"),
    ("1006", "D4", "tray", 5, "2011-12-09 20:01:00", 8.00, 3, "FR"),
    ("C1007", "D4", "tray", -5, "2011-12-10 09:00:00", 8.00, 3, "FR"),
    ("1008", "D4", "tray", 10, "2011-11-20 12:00:00", 8.00, 4, "DE"),
    ("1009", "D4", "tray", -2, "2011-11-25 12:00:00", 8.00, 4, "DE"),
    ("1010", "A1", "mug", 5, "2011-10-05 09:00:00", 5.00, 5, "UK"),
    ("1011", "A1", "mug", 1, "2011-10-05 15:00:00", 5.00, 5, "UK"),
    ("1012", "E5", "sample", 1, "2011-08-01 10:00:00", 0.00, 6, "UK"),
    ("1013", "B2", None, 1, "2011-12-01 10:00:00", 20.00, 1, "UK"),
    ("1014", "A1", "mug", 9, "2011-12-02 10:00:00", 5.00, None, "UK"),
    ("10C15", "A1", "mug", 7, "2011-12-03 10:00:00", 5.00, 2, "UK"),
    ("c1016", "B2", "lamp", 3, "2011-07-01 10:00:00", 20.00, 7, "UK"),
]


def golden_lines(spark):
    rows = []
    for inv, code, desc, qty, date, price, cust, country in _ROWS:
        when = dt.datetime.fromisoformat(date)
        rows.append((inv, code, desc, qty, when, price, cust, country, when + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, LINE_SCHEMA)
