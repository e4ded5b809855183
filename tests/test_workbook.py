"""Typing of workbook cells."""

from __future__ import annotations

import datetime as dt
import zipfile

from pyspark.sql import functions as F

from basketlens.sources.workbook import SHEET_HEADER, SHEET_ROW_SCHEMA, read_workbook_rows, type_sheet_rows


def test_type_sheet_rows(spark):
    # Made-up cells for the test, in the forms exported sheets use.
    rows = [
        ("a.xlsx", "Year 2024", 1, "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate",
         "Price", "Customer ID", "Country"),
        ("a.xlsx", "Year 2024", 2, "12345.0", "85123A", "  WHITE  MUG ", "6.0", "2024-03-01 10:15:00",
         "2.55", "17850.0", "United Kingdom"),
        ("a.xlsx", "Year 2024", 3, "C12346", "85123A", "WHITE MUG", "-6", "05/03/2024 09:30",
         "2.55", "17850", "United Kingdom"),
        ("a.xlsx", "Year 2024", 4, "12347", "POST", "POSTAGE", "1", "45482.470833", "18", "", "France"),
        ("a.xlsx", "Year 2024", 5, "12348", "22423", "CAKE STAND", "twelve", "2024-03-01 10:15:00",
         "12.75", "13047", "UK"),
        ("a.xlsx", "Year 2024", 6, "12349", "22423", "CAKE STAND", "2", "31/02/2025 10:00", "12.75",
         "13047", "UK"),
        ("a.xlsx", "Year 2024", 7, "TOTAL", None, None, "20", None, "99.0", None, None),
        ("a.xlsx", "Year 2024", 8, "", " ", None, None, None, None, None, None),
        ("a.xlsx", "Year 2024", 9, "12350", "1", "X", "1,200", "2024-03-01 10:15:00", "1", "1", "UK"),
        ("a.xlsx", "Year 2024", 10, "12351", "1", "X", "3", "2024-03-01 10:15:00", "n/a", "1", "UK"),
    ]
    lines, quarantine = type_sheet_rows(spark.createDataFrame(rows, SHEET_ROW_SCHEMA))
    got = {r["row_number"]: r for r in lines.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2]["invoice"] == "12345" and got[2]["customer_id"] == 17850
    assert got[2]["description"] == "WHITE  MUG" and got[2]["quantity"] == 6
    assert got[2]["invoice_date"] == dt.datetime(2024, 3, 1, 10, 15)
    assert got[3]["invoice"] == "C12346" and got[3]["invoice_date"] == dt.datetime(2024, 3, 5, 9, 30)
    assert got[4]["invoice_date"] == dt.datetime(2024, 7, 9, 11, 18)
    assert got[4]["customer_id"] is None and got[4]["price"] == 18.0
    reasons = {r["row_number"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {1: "label row", 5: "unreadable quantity", 6: "unreadable date",
                       7: "label row", 9: "unreadable quantity", 10: "unreadable price"}


def write_book(path, sheets: dict[str, list[str]], packing: int) -> None:
    """A workbook made up for the test: its first column, as shared texts."""
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    links = "http://schemas.openxmlformats.org/{}/relationships"
    texts = sorted({text for rows in sheets.values() for text in rows} | set(SHEET_HEADER))
    with zipfile.ZipFile(path, "w", packing) as book:
        names = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {space} xmlns:r="{links.format("officeDocument/2006")}"><sheets>{names}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="r{i}" Target="{("/xl/", "")[i % 2]}worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{links.format("package/2006")}">{targets}</Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst {space}>{"".join(f"<si><t>{text}</t></si>" for text in texts)}</sst>')
        for i, rows in enumerate(sheets.values()):
            cells = "".join(f'<row r="{n}"><c r="B{n}" t="s"><v>{texts.index(text)}</v></c><c r="C{n}"><v>{n}.5</v></c></row>' for n, text in enumerate(rows, 2))
            head = f'<row r="1"><c r="B1" t="s"><v>{texts.index("Invoice")}</v></c><c r="C1" t="inlineStr"><is><t>Price</t></is></c></row>'
            book.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {space}><sheetData>{head}{cells}</sheetData></worksheet>")


def test_sheets_of_one_workbook_are_read_by_different_tasks(spark, tmp_path):
    sheets = {"Year 2024": [str(i % 700) for i in range(25_000)], "Year 2025": ["x"] * 12_000, "Empty": []}
    write_book(tmp_path / "one.xlsx", sheets, zipfile.ZIP_DEFLATED)
    write_book(tmp_path / "two.xlsx", {"Only": ["a", "b"]}, zipfile.ZIP_STORED)
    rows = read_workbook_rows(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    found = {row["sheet_name"]: row for row in rows.groupBy("sheet_name").agg(
        F.count("*").alias("n"), F.min("row_number").alias("first"), F.sum(F.col("price_cell").cast("double")).alias("prices"),
        F.collect_set("task").alias("tasks"), F.count_distinct("invoice_cell").alias("texts"), F.count("country_cell").alias("none")).collect()}
    assert {name: (row["n"], row["first"], row["texts"], row["none"]) for name, row in found.items()} == {
        "Year 2024": (25_000, 2, 700, 0), "Year 2025": (12_000, 2, 1, 0), "Only": (2, 2, 2, 0)}
    assert found["Year 2025"]["prices"] == sum(n + 0.5 for n in range(2, 12_002))
    assert found["Year 2024"]["tasks"] != found["Year 2025"]["tasks"]
