"""Spreadsheet parsing.

Reads the first worksheet of an Office Open XML workbook. Row 1 is the header, and each later row up
to the last non-empty one is a record; columns without a header are dropped. Formulas use their
cached result, and blank and error cells are null. Date-formatted numbers become timestamps.
"""

import datetime
import posixpath
import re
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

import pyarrow as pa

from wardlake.sources.contents import RecordBlock

# IDs of the built-in date and time number formats.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_MAX_ROWS = 1 << 20
_LITERAL_IN_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def read_sheet(file: BinaryIO) -> RecordBlock:
    """Read the records of a workbook's first sheet. Record n maps to sheet row n + 1."""
    with ZipFile(file) as archive:
        rows = dict(_Workbook(archive).rows())
    if max(rows, default=0) > _MAX_ROWS:
        raise ValueError("a row lies beyond the end of any sheet")
    header = rows.pop(1, {})
    records = [
        rows.get(row_number, {}) for row_number in range(2, max(rows, default=1) + 1)
    ]
    columns = [[record.get(col_number) for record in records] for col_number in header]
    return RecordBlock(
        len(records),
        [_cell_to_text(name) for name in header.values()],
        [pa.array(map(_cell_to_text, column), pa.string()) for column in columns],
        numbers=[
            [i for i, c in enumerate(row) if isinstance(c, float)]
            for row in zip(*columns)
        ],
    )


def _cell_to_text(cell: str | float | None) -> str | None:
    return repr(cell).removesuffix(".0") if isinstance(cell, float) else cell


class _Workbook:
    """Reader for the workbook parts needed to resolve cell values in the first sheet."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        workbook_path = self._related("")["officeDocument"]
        workbook = self._xml(workbook_path)
        self._parts = self._related(workbook_path)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        self._sheet = self._parts[rel_id]
        self._strings = [
            _parse_rich_text(item)
            for item in self._part("sharedStrings").iterfind("{*}si")
        ]
        self._date_styles = _date_styles(self._part("styles"))
        properties = workbook.iterfind("{*}workbookPr")
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in properties
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str | float]]]:
        """Yield (row number, values by column number) for each non-empty row."""
        row_number = 0
        with self._open(self._sheet) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag.rpartition("}")[2] != "row":
                    continue
                row_number, col_number, values = (
                    int(row.get("r", row_number + 1)),
                    0,
                    {},
                )
                for cell in row.iterfind("{*}c"):
                    col_number = (
                        _parse_column_number(cell.get("r", "")) or col_number + 1
                    )
                    if (value := self._value(cell)) not in (None, ""):
                        values[col_number] = value
                row.clear()
                if values:
                    yield row_number, values

    def _value(self, cell: Element) -> str | float | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
        if cell_type == "e" or not raw_value:
            return None
        match cell_type:
            case "s":
                return self._strings[int(raw_value)]
            case "b":
                return "true" if raw_value in ("1", "true") else "false"
            case "d":
                return _format_timestamp(datetime.datetime.fromisoformat(raw_value))
            case "n" if int(cell.get("s", 0)) in self._date_styles:
                return _format_timestamp(self._moment(float(raw_value)))
            case "n":
                return float(raw_value)
        return _unescape(raw_value)

    def _moment(self, days: float) -> datetime.datetime:
        if self._from_1904:
            return datetime.datetime(1904, 1, 1) + datetime.timedelta(days)
        # The 1900 date system counts the nonexistent 29 February 1900 as serial day 60.
        return datetime.datetime(1899, 12, 30) + datetime.timedelta(days + (days < 60))

    def _related(self, part_path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part_path)
        targets = {}
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _part(self, rel_type: str) -> Element:
        return (
            self._xml(self._parts[rel_type])
            if rel_type in self._parts
            else Element(rel_type)
        )

    def _xml(self, part_path: str) -> Element:
        with self._open(part_path) as stream:
            return ElementTree.parse(stream).getroot()

    def _open(self, part_path: str) -> BinaryIO:
        try:
            return self._archive.open(part_path)
        except RuntimeError as error:
            raise ValueError(
                f"{part_path} is encrypted or packed in an unknown way"
            ) from error


def _date_styles(styles: Element) -> set[int]:
    """Return the indices of cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _LITERAL_IN_FORMAT.sub("", custom_format.attrib["formatCode"])
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("(?i)[dmyhs]", format_tokens)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _parse_rich_text(item: Element) -> str:
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(_unescape(run.text or "") for run in runs)


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    letters = reversed(cell_ref.rstrip("0123456789").upper())
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power for power, letter in enumerate(letters)
    )


def _format_timestamp(timestamp: datetime.datetime) -> str:
    rounded = timestamp.replace(tzinfo=None) + datetime.timedelta(seconds=0.5)
    return f"{rounded.isoformat(timespec='seconds')}Z"
