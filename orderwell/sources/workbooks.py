"""Decode a folder of export spreadsheets (``.xlsx``) and CSV files into landing rows.

Files are read with Spark's ``binaryFile`` source and decoded on the executors with
``mapInArrow`` (one task per file, since a workbook cannot be split): the first sheet,
the first row as header, every cell as text. A first pass collects only the header
names of every file, so the output schema is the union of all headers; the second pass
emits the rows. Each row is tagged with its file's base name and its 1-based row number.

The ``.xlsx`` decoder reads the Office Open XML parts directly with ``zipfile`` and the
standard XML parsers: shared and inline strings, numbers (whole numbers without a decimal
point), booleans, sparse cells, and date-styled serial numbers (as ``yyyy-MM-dd HH:mm``).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice, zip_longest
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.sources.landing import with_source_file

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}

#: Values read as missing, as a spreadsheet reader with default settings would.
MISSING_MARKERS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null"}

#: Rows of a file that are decoded before they are handed on.
BLOCK_ROWS = 5_000

#: Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and "e" not in raw.lower():
        return str(int(value))
    return raw


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    styles = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid):
            styles.add(i)
    return styles


def _first_sheet(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def xlsx_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet as text cells (None for empty cells), read as asked for."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _date_styles(zf)
        sheet = zf.open(_first_sheet(zf))
    return _sheet_rows(sheet, shared, dates)


def _sheet_rows(sheet: BinaryIO, shared: list[str], dates: set[int]) -> Iterator[list[str | None]]:
    """Rows of a sheet, from the parser's events: no element is built for a cell."""
    row_tag, cell_tag, value_tag, inline_tag, text_tag = (f"{_NS['m']} {t}" for t in ("row", "c", "v", "is", "t"))
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    rows: list[list[str | None]] = []
    pieces: list[str] = []
    columns: dict[str, int] = {}
    row: list[str | None] = []
    cell: dict[str, str] = {}
    value = inline = None

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row, cell, value, inline
        if tag == text_tag or tag == value_tag:
            parser.CharacterDataHandler = pieces.append
        elif tag == cell_tag:
            cell, value, inline = attributes, None, None
        elif tag == row_tag:
            row = []

    def end(tag: str) -> None:
        nonlocal value, inline
        if tag == text_tag:
            parser.CharacterDataHandler = None
        elif tag == inline_tag:
            inline = "".join(pieces)
            pieces.clear()
        elif tag == value_tag:
            parser.CharacterDataHandler = None
            value = "".join(pieces)
            pieces.clear()
        elif tag == cell_tag:
            letters = cell["r"].rstrip("0123456789")
            at = columns.get(letters)
            if at is None:
                at = columns[letters] = _column_index(letters)
            if at >= len(row):
                row.extend([None] * (at + 1 - len(row)))
            row[at] = inline if cell.get("t") == "inlineStr" else _cell_text(cell, value, shared, dates)
        elif tag == row_tag:
            rows.append(row)

    parser.StartElementHandler, parser.EndElementHandler = start, end
    while chunk := sheet.read(1 << 16):
        parser.Parse(chunk)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)
    yield from rows


def _cell_text(cell: dict[str, str], value: str | None, shared: list[str], dates: set[int]) -> str | None:
    """What a cell with the attributes ``cell`` shows for its stored value."""
    kind = cell.get("t", "n")
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "True" if value == "1" else "False"
    if not value:
        return None
    if kind in ("str", "e"):
        return value
    if int(cell.get("s", "0")) in dates:
        return (_EXCEL_EPOCH + dt.timedelta(days=float(value))).strftime("%Y-%m-%d %H:%M")
    return _number_text(value)


def csv_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of a UTF-8 CSV file (with or without a byte-order mark)."""
    text = content.decode("utf-8-sig")
    return csv.reader(io.StringIO(text))


def decode(path: str, content: bytes) -> Iterator[list[str | None]]:
    return xlsx_rows(content) if path.lower().endswith(".xlsx") else csv_rows(content)


def _headers_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for i, h in enumerate(next(decode(path, content), [])):
                out.append((str(h), i))
        yield pd.DataFrame(out, columns=["header", "position"])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Landing rows from every matching file below ``path``: the union of all headers
    as text columns, then ``source_file`` and ``source_row``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    headers = (files.mapInPandas(_headers_of, "header string, position int")
               .groupBy("header").agg(F.min("position").alias("position"))
               .orderBy("position", "header").collect())
    names = [r["header"] for r in headers]
    schema = ", ".join(f"`{n}` string" for n in names) + ", source_file string, source_row long"

    missing = {None, *MISSING_MARKERS}

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                rows = decode(file_path.as_py(), content.as_py())
                index = {str(h): i for i, h in enumerate(next(rows, []))}
                name, n = posixpath.basename(file_path.as_py()), 0
                while block := list(islice(rows, BLOCK_ROWS)):
                    cells = dict(enumerate(zip_longest(*block)))
                    empty = (None,) * len(block)
                    found = [pa.array([None if v in missing else v for v in cells.get(index.get(h), empty)], pa.string())
                             for h in names]
                    yield pa.record_batch([*found, pa.array([name] * len(block)),
                                           pa.array(range(n + 1, n + 1 + len(block)), pa.int64())],
                                          [*names, "source_file", "source_row"])
                    n += len(block)

    return files.mapInArrow(rows_of, schema)


def read_csv_exports(spark: SparkSession, path: str, infer: bool = False,
                     file_column: str = "source_file") -> DataFrame:
    """Headed UTF-8 CSV (a leading byte-order mark is dropped), all text unless ``infer``;
    quoted fields may span lines. An empty cell is NULL, a quoted one without text is an
    empty text. Tagged with the file's base name in ``file_column``."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          # By default a quoted empty text would be NULL too.
          .option("nullValue", "\0")
          .option("inferSchema", infer).csv(path))
    return with_source_file(df, file_column)


#: Rows of one CSV part file at most. Fields may span lines, so that a file is read by one task.
CSV_FILE_ROWS = 100_000


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Headed CSV part files in a new folder, outer spaces kept; with ``bom`` the first
    header carries a byte-order mark so spreadsheet programs detect UTF-8."""
    out = df.withColumnRenamed(df.columns[0], "\ufeff" + df.columns[0]) if bom else df
    (out.write.option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
