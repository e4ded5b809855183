"""Spreadsheet workbooks: reading the files, and typing their cells.

Two steps, both distributed:

* :func:`read_workbook_rows` reads a folder of ``.xlsx`` files. A workbook is a
  zip of XML parts: one task takes the packed sheets out of it, then every sheet
  is unpacked and parsed by a task of its own as a stream of rows.
* :func:`type_sheet_rows` turns those text cells into typed invoice lines
  with column expressions only, and sets aside rows whose cells cannot be
  read, with their position and the reason.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import struct
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_COLUMNS = (
    "invoice_cell",
    "stock_code_cell",
    "description_cell",
    "quantity_cell",
    "invoice_date_cell",
    "price_cell",
    "customer_id_cell",
    "country_cell",
)
POSITION_COLUMNS = ("source_file", "sheet_name", "row_number")

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_number", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in CELL_COLUMNS],
    ]
)

# Header of the exported sheets, in column order, mapped to our cell columns.
SHEET_HEADER = {
    "Invoice": "invoice_cell",
    "StockCode": "stock_code_cell",
    "Description": "description_cell",
    "Quantity": "quantity_cell",
    "InvoiceDate": "invoice_date_cell",
    "Price": "price_cell",
    "Customer ID": "customer_id_cell",
    "Country": "country_cell",
}

# Day serials count from this date; the fraction is the time of day.
SERIAL_EPOCH = "1899-12-30 00:00:00"

_INTEGER = r"^[+-]?[0-9]+$"
_ZERO_FRACTION = r"^[+-]?[0-9]+\.0*$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SERIAL = r"^[0-9]+(\.[0-9]+)?$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def clean_cell(c: Column) -> Column:
    """Cell text without surrounding white space; empty text is null."""
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def integer_text(c: Column) -> Column:
    """Text of an integer, a trailing ``.0`` removed; null when not one."""
    stripped = F.regexp_replace(c, r"\.0$", "")
    return F.when(stripped.rlike(_INTEGER), stripped)


def parse_quantity(c: Column) -> Column:
    """Integer, or a number with a zero fraction."""
    whole = F.regexp_replace(c, r"\.0*$", "")
    return F.when(c.rlike(_INTEGER) | c.rlike(_ZERO_FRACTION), whole.try_cast("long"))


def parse_price(c: Column) -> Column:
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_invoice_date(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, ``DD/MM/YYYY HH:MM`` (a real date) or a day
    serial whose fraction is the time of day, to the nearest second."""
    seconds = F.round(c.try_cast("decimal(24,10)") * F.lit(86400)).cast("long")
    serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    iso = c.try_cast("timestamp_ntz")
    dmy = F.regexp_replace(c, r"^(..)/(..)/(....) (.*)$", "$3-$2-$1 $4:00").try_cast("timestamp_ntz")
    return (
        F.when(c.rlike(_ISO), iso)
        .when(c.rlike(_DMY), dmy)
        .when(c.rlike(_SERIAL), serial)
    )


def type_sheet_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines and the quarantined rows of raw sheet rows
    (:func:`mark_sheet_rows` then :func:`split_marked`)."""
    return split_marked(mark_sheet_rows(rows))


def mark_sheet_rows(rows: DataFrame) -> DataFrame:
    """Raw sheet rows with typed columns, their cleaned cells and ``reason``:
    null for a good row, else why the row is set aside.

    Rows whose eight cells are all empty are skipped. A row is quarantined
    when its invoice cell is a header or total label, or when a present
    quantity, price, customer or date cell cannot be read; the reason names
    the first failing check. Copies of a row (same file, sheet and row
    number) are kept once.
    """
    cells = {c: clean_cell(F.col(c)) for c in CELL_COLUMNS}
    cleaned = rows.select(*POSITION_COLUMNS, *[v.alias(k) for k, v in cells.items()])
    any_cell = F.lit(False)
    for c in CELL_COLUMNS:
        any_cell = any_cell | F.col(c).isNotNull()
    cleaned = cleaned.where(any_cell).dropDuplicates(list(POSITION_COLUMNS))

    inv, qty, date, price, cust = (F.col(c) for c in (
        "invoice_cell", "quantity_cell", "invoice_date_cell", "price_cell", "customer_id_cell"))
    typed = cleaned.select(
        *POSITION_COLUMNS,
        F.regexp_replace(inv, r"\.0$", "").alias("invoice"),
        F.col("stock_code_cell").alias("stock_code"),
        F.col("description_cell").alias("description"),
        parse_quantity(qty).alias("quantity"),
        parse_invoice_date(date).alias("invoice_date"),
        parse_price(price).alias("price"),
        integer_text(cust).try_cast("long").alias("customer_id"),
        F.col("country_cell").alias("country"),
        *CELL_COLUMNS,
    )
    reason = (
        F.when(F.lower(inv).isin("invoice", "total"), F.lit("label row"))
        .when(qty.isNotNull() & F.col("quantity").isNull(), F.lit("unreadable quantity"))
        .when(price.isNotNull() & F.col("price").isNull(), F.lit("unreadable price"))
        .when(cust.isNotNull() & F.col("customer_id").isNull(), F.lit("unreadable customer"))
        .when(date.isNotNull() & F.col("invoice_date").isNull(), F.lit("unreadable date"))
    )
    return typed.withColumn("reason", reason)


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines (good rows) and quarantine rows (position, reason
    and the cells as read) of :func:`mark_sheet_rows`."""
    lines = marked.where(F.col("reason").isNull()).select(
        *POSITION_COLUMNS, "invoice", "stock_code", "description", "quantity",
        "invoice_date", "price", "customer_id", "country",
    )
    quarantine = marked.where(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", *CELL_COLUMNS
    )
    return lines, quarantine


# --------------------------------------------------------------------------
# Reading workbook files


_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_SHEET_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_LINK = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"

#: Packed bytes unpacked at a time, and rows handed on at a time.
CHUNK_BYTES, BATCH_ROWS = 1 << 16, 10_000


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _packed_part(content: bytes, part: zipfile.ZipInfo) -> bytes:
    """A part of a zip file as it is stored, as a deflate stream."""
    name, extra = struct.unpack_from("<HH", content, part.header_offset + 26)
    start = part.header_offset + 30 + name + extra
    data = content[start : start + part.compress_size]
    if part.compress_type == zipfile.ZIP_DEFLATED:
        return data
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    return packer.compress(data) + packer.flush()


def packed_sheets(content: bytes) -> Iterator[tuple[str, bytes, bytes]]:
    """(name, packed sheet, packed shared texts) of every sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = {part.filename: part for part in book.infolist()}
        links = "xl/_rels/workbook.xml.rels"
        targets = {link.get("Id"): link.get("Target") for link in ET.fromstring(book.read(links)).iter(_LINK)} if links in parts else {}
        texts = _packed_part(content, parts["xl/sharedStrings.xml"]) if "xl/sharedStrings.xml" in parts else b""
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet"):
            part = posixpath.normpath(posixpath.join("/xl", targets.get(sheet.get(_SHEET_ID), ""))).lstrip("/")
            if part in parts:
                yield sheet.get("name"), _packed_part(content, parts[part]), texts


def _elements(packed: bytes, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a packed XML part, one at a time."""
    parser, unpack = ET.XMLPullParser(["end"]), zlib.decompressobj(-zlib.MAX_WBITS)
    for start in range(0, len(packed), CHUNK_BYTES):
        data = packed[start : start + CHUNK_BYTES]
        while data:  # very repetitive parts grow a lot, so they are unpacked in steps too
            parser.feed(unpack.decompress(data, 16 * CHUNK_BYTES))
            data = unpack.unconsumed_tail
            for _, element in parser.read_events():
                if element.tag == _MAIN + tag:
                    yield element
                    element.clear()


def sheet_rows(packed: bytes, packed_texts: bytes) -> Iterator[tuple]:
    """(row number, 8 cells) of every row below a sheet's header, which tells
    the columns. Numbers keep the text that was stored (``12345`` or ``12345.5``)."""
    text_of = lambda element: "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))
    shared, columns = [text_of(item) for item in _elements(packed_texts, "si")], None
    for row in _elements(packed, "row"):
        values = {}
        for cell in row.findall(f"{_MAIN}c"):
            kind, value = cell.get("t"), cell.findtext(f"{_MAIN}v")
            if kind == "inlineStr":
                value = text_of(cell)
            elif kind == "s" and value is not None:
                value = shared[int(value)]
            elif kind == "b" and value is not None:
                value = "TRUE" if value == "1" else "FALSE"
            values[_column_index(cell.get("r"))] = value
        if columns is None:
            columns = {SHEET_HEADER.get((text or "").strip()): i for i, text in values.items()}
        else:
            yield int(row.get("r")), *[values.get(columns.get(name)) for name in CELL_COLUMNS]


def _take_out_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for name, sheet, texts in packed_sheets(content.as_py()):
                yield pa.record_batch({"source_file": [path.as_py()], "sheet_name": [name], "sheet": [sheet], "texts": pa.array([texts], pa.binary())})


def _parse_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] + [pa.string()] * len(CELL_COLUMNS)
    for batch in batches:
        for sheet in batch.to_pylist():
            rows = sheet_rows(sheet["sheet"], sheet["texts"])
            while part := list(itertools.islice(rows, BATCH_ROWS)):
                place = [pa.array([sheet[name]] * len(part), pa.string()) for name in ("source_file", "sheet_name")]
                yield pa.record_batch(place + [pa.array(x, kind) for x, kind in zip(zip(*part), types)], SHEET_ROW_SCHEMA.names)


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every sheet row of every workbook under ``folder``, cells as text.

    Sheets are dealt out one by one, so the large sheets of one workbook are
    parsed by different tasks. A task holds one packed sheet, its workbook's
    shared texts and a batch of rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    sheets = files.mapInArrow(_take_out_sheets, "source_file string, sheet_name string, sheet binary, texts binary")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return sheets.repartition(tasks).mapInArrow(_parse_sheets, SHEET_ROW_SCHEMA)
