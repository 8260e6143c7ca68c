"""Spreadsheet workbooks (.xlsx) read as Spark rows.

A workbook is a ZIP of XML parts.  Each task unpacks whole workbooks (one per
input row of a ``binaryFile`` scan) with ``zipfile`` and ``xml.etree`` and emits
one row per non-empty cell; Spark then lays the cells out as columns under the
header row and types them, so a folder of any number of workbooks is read in
parallel and nothing passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import spreadsheet_date

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"^([A-Z]+)(\d+)$")
CELL_SCHEMA = "path string, sheet string, row int, col int, value string"


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, int, str]]:
    """(sheet, row, column, text) for every non-empty cell of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = {r.get("Id"): r.get("Target") for r in
                ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)}
        sheets = [(s.get("name"), rels[s.get(f"{{{_NS['r']}}}id")]) for s in book.find("m:sheets", _NS)]
        name, target = next((s for s in sheets if sheet is None or s[0] == sheet), (None, None))
        if name is None:
            return
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        for c in ET.fromstring(z.read(part)).iter(f"{{{_NS['m']}}}c"):
            m = _CELL.match(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = _text(c)
            elif kind == "s" and v is not None:
                text = shared[int(v.text)]
            else:
                text = v.text if v is not None else None
            if text is not None:
                yield name, int(m.group(2)), column_number(m.group(1)), text


def read_cells(spark: SparkSession, folder: str, sheet: str | None = None, glob: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of the chosen sheet of every workbook."""
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(path, *cell) for path, content in zip(pdf["path"], pdf["content"])
                    for cell in workbook_cells(content, sheet)]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value"])

    books = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return books.mapInPandas(cells, CELL_SCHEMA)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.when(text.rlike(r"^\d+(\.\d+)?$"), spreadsheet_date(F.floor(text.cast("double")))),
                          text.try_cast("date"))
    if isinstance(dtype, T.TimestampNTZType):
        serial = text.try_cast("double")
        from_serial = F.timestamp_add("SECOND", F.round((serial - F.floor(serial)) * 86400).cast("long"),
                                      spreadsheet_date(F.floor(serial)).cast("timestamp_ntz"))
        return F.coalesce(F.when(text.rlike(r"^\d+(\.\d+)?$"), from_serial), text.try_cast("timestamp_ntz"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return text.try_cast("double").try_cast(dtype)
    return text.try_cast(dtype)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, sheet: str | None = None,
                   header_row: int = 1, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows below ``header_row`` of a folder of workbooks, one column per
    header name in ``columns`` (default: the schema's fields), typed by the
    schema; cells under other headers are ignored, blank rows dropped."""
    wanted = list(columns or schema.fieldNames())
    cells = read_cells(spark, folder, sheet)
    headers = (cells.filter(F.col("row") == header_row)
               .select("path", "col", F.trim("value").alias("header"))
               .filter(F.col("header").isin(*wanted)))
    body = cells.filter(F.col("row") > header_row).join(headers, ["path", "col"])
    wide = body.groupBy("path", "row").agg(
        *[F.max(F.when(F.col("header") == h, F.col("value"))).alias(h) for h in wanted])
    types = {f.name: f.dataType for f in schema.fields}
    return wide.select(*[_typed(F.col(h), types.get(h, T.StringType())).alias(h) for h in wanted])


def form_cells(spark: SparkSession, folder: str, spec: dict[str, tuple[int, int]], sheet: str | None = None) -> DataFrame:
    """One row per form workbook from fixed cell addresses: ``spec`` maps a
    field name to its (row, column)."""
    cells = read_cells(spark, folder, sheet)
    picks = [F.max(F.when((F.col("row") == r) & (F.col("col") == c), F.col("value"))).alias(name)
             for name, (r, c) in spec.items()]
    return cells.groupBy("path").agg(*picks)
