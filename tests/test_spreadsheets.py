"""Tests for spreadsheet ingestion, using synthetic workbooks."""

import datetime
import io
import zipfile

import pyarrow as pa

from tests.support import (
    add_file,
    read_json_documents,
    get_file_mtimes,
    collect_rows,
    get_fixture_dir,
    collect_sorted_tuples,
)
from wardlake.plans.ingestion import ingest_spreadsheets

SHEET_XML = """
    <row r="1">
        <c r="A1" t="s"><v>0</v></c><c t="inlineStr"><is><t>Test Value</t></is></c>
        <c r="C1" t="str"><v>spare</v></c><c r="AA1" t="str"><v>name.given</v></c>
    </row>
    <row r="2">
        <c r="A2" t="s"><v>1</v></c><c r="B2" s="3"><f>1/8</f><v>0.125</v></c>
        <c r="C2" t="e"><v>#N/A</v></c><c r="AA2" t="b"><v>1</v></c>
    </row>
    <row r="4">
        <c r="A4" s="1"><v>45658.999999</v></c><c r="B4" t="str"><v>7</v></c>
        <c r="C4" t="inlineStr"><is><t/></is></c><c r="AA4" s="2"><v>1</v></c>
    </row>
    <row r="9"><c r="A9" s="1"/></row>"""


def make_relationships_xml(*targets):
    elements = (
        f'<Relationship Id="r{rel_id}" Type="x/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in targets
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook(rows_xml: str) -> bytes:
    parts = {
        "_rels/.rels": make_relationships_xml((1, "officeDocument", "xl/book.xml")),
        "xl/book.xml": '<workbook xmlns="m" xmlns:r="r"><sheets>'
        '<sheet r:id="r2"/><sheet r:id="r1"/></sheets></workbook>',
        "xl/_rels/book.xml.rels": make_relationships_xml(
            (1, "worksheet", "legend.xml"),
            (2, "worksheet", "/xl/records.xml"),
            (3, "sharedStrings", "strings.xml"),
            (4, "styles", "styles.xml"),
        ),
        "xl/legend.xml": "<worksheet><sheetData/></worksheet>",
        "xl/records.xml": f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/strings.xml": "<sst><si><t>Patient</t></si>"
        "<si><r><t> N</t></r><r><t>A_x000D_</t></r><rPh><t>reading</t></rPh></si></sst>",
        "xl/styles.xml": '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; mg/dl&quot;"/></numFmts><cellXfs><xf/>'
        '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def test_preserves_cell_types_and_rejects_invalid_workbooks(spark, lake, tmp_path):
    valid_workbook = make_workbook(SHEET_XML)
    files = {
        "labs.XLS": valid_workbook,
        "labs cut.xlsx": valid_workbook[:-40],
        "labs page.xls": b"<html></html>",
        "labs clash.xlsx": make_workbook(SHEET_XML.replace("spare", "Patient ID")),
        "labs blank.xlsx": make_workbook(""),
    }
    archive = {
        "file_id": range(len(files)),
        "file_name": list(files),
        "modified_at": [datetime.datetime(2025, 2, 2)] * len(files),
        "content": list(files.values()),
    }
    add_file(tmp_path, "spreadsheet_files", pa.table(archive))
    cells_df = ingest_spreadsheets(spark, tmp_path, lake.root)
    assert collect_sorted_tuples(cells_df.drop("file_id", "dataset")) == [
        (2, "name_given", "true", None),
        (2, "patient_id", " NA\r", None),
        (2, "test_value", None, 0.125),
        (4, "name_given", "1900-01-01T00:00:00Z", None),
        (4, "patient_id", "2025-01-02T00:00:00Z", None),
        (4, "test_value", "7", None),
    ]
    assert lake.raw_records.read().count() == 3
    statuses = sorted(
        entry["status"] for entry in read_json_documents(lake.log("rejected_files"))
    )
    assert statuses == ["empty", "unreadable", "unreadable", "unreadable"]

    mtimes_before = get_file_mtimes(lake.root)
    ingest_spreadsheets(spark, tmp_path, lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_fixture_workbooks_are_unreadable_only_when_malformed(spark, lake):
    cells = collect_rows(
        ingest_spreadsheets(spark, get_fixture_dir("sf0.01"), lake.root)
    )
    assert cells and all(
        (c["text_value"] is None) != (c["number_value"] is None) for c in cells
    )
    for entry in read_json_documents(lake.log("rejected_files")):
        if entry["status"] == "unreadable":
            assert "not a zip file" in entry["reason"] or "one name" in entry["reason"]
