"""Spreadsheet and CSV decoding, CSV writing and the JDBC sink."""

from __future__ import annotations

import io
import os
import tracemalloc
import uuid
import zipfile

from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.session import workspace_root
from orderwell.sources import tables, workbooks
from tests.conftest import rows_of

CONTENT_TYPES = ('<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                 '<Default Extension="xml" ContentType="application/xml"/></Types>')
RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
        'worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
BOOK = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
STYLES = ('<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
SHARED = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
          '<si><t>Mã đơn hàng</t></si><si><t>Số lượng</t></si><si><t>Ngày</t></si><si><t>Ghi chú</t></si>'
          '<si><t>NA</t></si></sst>')
# Made-up sheet: shared and inline strings, a whole number, a decimal, a date-styled
# serial, an empty (absent) cell and a missing-value marker.
SHEET = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
         '<sheetData>'
         '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
         '<c r="D1" t="s"><v>3</v></c></row>'
         '<row r="2"><c r="A2" t="inlineStr"><is><t>220101AAA</t></is></c><c r="B2"><v>2</v></c>'
         '<c r="C2" s="1"><v>44562.5</v></c><c r="D2" t="s"><v>4</v></c></row>'
         '<row r="3"><c r="A3" t="inlineStr"><is><t>220101BBB</t></is></c><c r="B3"><v>0.05</v></c>'
         '</row></sheetData></worksheet>')


def _workbook(sheet: str = SHEET) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("[Content_Types].xml", CONTENT_TYPES)
        zf.writestr("xl/workbook.xml", BOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/sharedStrings.xml", SHARED)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_xlsx_cells():
    rows = list(workbooks.xlsx_rows(_workbook()))
    assert rows[0] == ["Mã đơn hàng", "Số lượng", "Ngày", "Ghi chú"]
    assert rows[1] == ["220101AAA", "2", "2022-01-01 12:00", "NA"]
    assert rows[2] == ["220101BBB", "0.05"]


def test_memory_of_decoding_does_not_grow_with_the_rows():
    peaks = []
    for n in (2_000, 40_000):
        rows = "".join(f'<row r="{k}"><c r="B{k}"><v>{k}</v></c></row>' for k in range(1, n + 1))
        content = _workbook(SHEET[:SHEET.index("<row")] + rows + "</sheetData></worksheet>")
        tracemalloc.start()
        assert sum(row == [None, str(k)] for k, row in enumerate(workbooks.xlsx_rows(content), 1)) == n
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0], peaks


def test_read_folder_of_workbooks_and_csv(spark):
    folder = f"{workspace_root(spark)}/test-books-{uuid.uuid4().hex}".replace("file:", "")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(_workbook())
    with open(os.path.join(folder, "two.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write("Mã đơn hàng,Mã bưu chính\n220102CCC,70000\n")
    df = workbooks.read_workbooks(spark, folder, "*.{xlsx,csv}")
    assert df.columns == ["Mã đơn hàng", "Số lượng", "Ngày", "Ghi chú", "Mã bưu chính", "source_file", "source_row"] \
        or set(df.columns) == {"Mã đơn hàng", "Số lượng", "Ngày", "Ghi chú", "Mã bưu chính", "source_file", "source_row"}
    rows = {(r["source_file"], r["source_row"]): r for r in df.collect()}
    assert rows[("one.xlsx", 1)]["Ghi chú"] is None
    assert rows[("one.xlsx", 2)]["Số lượng"] == "0.05"
    assert rows[("two.csv", 1)]["Mã bưu chính"] == "70000" and rows[("two.csv", 1)]["Ngày"] is None


def test_csv_round_trip_with_bom(spark):
    folder = f"{workspace_root(spark)}/test-csv-{uuid.uuid4().hex}"
    df = spark.createDataFrame([("a,1", "x\ny"), ("b", None)], "k string, v string")
    workbooks.write_csv(df, folder, bom=True)
    back = workbooks.read_csv_exports(spark, folder)
    assert back.columns[:2] == ["k", "v"]
    assert sorted((r.k, r.v) for r in back.collect()) == [("a,1", "x\ny"), ("b", None)]


def test_csv_files_stay_small_enough_for_one_task(spark):
    folder = f"{workspace_root(spark)}/test-csv-{uuid.uuid4().hex}"
    workbooks.write_csv(spark.range(workbooks.CSV_FILE_ROWS + 1).coalesce(1), folder)
    back = workbooks.read_csv_exports(spark, folder)
    assert back.count() == workbooks.CSV_FILE_ROWS + 1
    assert back.groupBy("source_file").count().count() == 2


def test_merged_exports_keep_every_row_and_value(spark, odd_dir):
    merged = jobs.merge_exports(spark, odd_dir)
    assert merged.filter("merged_file IS NULL").isEmpty()
    want = tables.export_rows(spark, odd_dir).unionByName(tables.legacy_export_rows(spark, odd_dir),
                                                          allowMissingColumns=True)
    want = want.select(*[F.col(c).cast("string") for c in want.columns])
    assert rows_of(merged.drop("merged_file").collect()) == rows_of(want.collect())
