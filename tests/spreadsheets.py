"""Builds ``.xlsx`` test files covering the cell encodings used by real spreadsheet programs."""

import io
import zipfile
from collections.abc import Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

from tests.fleets import START

HEADERS = ["Preset_1", "Preset_2", "s1", "s2", "s3", "s4", "s5", "s6", "Fail"]

# Integers are built-in format IDs; strings are custom format codes.
NUMBER_FORMATS = [0, 14, "DD.MM.YYYY hh:mm", '[Red]0.0 "days"\\d']

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell's type attribute, XML content and style index into ``NUMBER_FORMATS``."""

    kind: str
    content: str
    style: int = 0


EMPTY_CELL = RawCell("n", "")
ERROR_CELL = RawCell("e", "<v>#N/A</v>")


def make_formatted_cell(number: float, number_format: int | str) -> RawCell:
    """Build a numeric cell styled with one of the ``NUMBER_FORMATS``."""
    return RawCell("n", f"<v>{number}</v>", NUMBER_FORMATS.index(number_format))


def make_workbook(
    rows: Sequence[Sequence],
    shared: bool = True,
    addressed: bool = True,
    date_1904: bool = False,
    damage: tuple[str, str] = ("", ""),
) -> bytes:
    """Build a workbook whose first tab holds ``rows`` but follows a dummy sheet in the archive.

    ``None`` omits a cell. Text is split into two runs and stored as a shared or inline string.
    ``damage`` is an ``(old, new)`` replacement used to corrupt the sheet's XML.
    """
    shared_strings, xml_rows = [], []
    for row_number, row in enumerate(rows, start=1):
        cells = []
        for col_index, value in enumerate(row):
            if value is not None:
                cell_type, content, style = _to_raw_cell(
                    value, shared_strings if shared else None
                )
                letters = (chr(64 + col_index // 26) if col_index >= 26 else "") + chr(
                    65 + col_index % 26
                )
                address = f' r="{letters}{row_number}"' if addressed else ""
                cells.append(f'<c{address} t="{cell_type}" s="{style}">{content}</c>')
        xml_rows.append(
            (f'<row r="{row_number}">' if addressed else "<row>")
            + "".join(cells)
            + "</row>"
        )

    sheet_template = (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    sheets_xml = '<sheet name="Log" sheetId="2" r:id="link1"/><sheet name="B" sheetId="1" r:id="link0"/>'
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f'<workbookPr date1904="{date_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
                ("styles", "styles.xml"),
            ]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(
            "".join(xml_rows).replace(*damage)
        ),
        "xl/styles.xml": _styles_xml(),
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return content.getvalue()


def make_valid_workbook(*sensor_values: float) -> bytes:
    """Build a valid workbook with one healthy row per sensor value."""
    return make_workbook(
        [HEADERS, *([1, 1, *[value] * 6, False] for value in sensor_values)]
    )


def make_upload_row(workbook_id: int, path: str, content: bytes | None) -> dict:
    """Build a row for the ``workbooks`` table."""
    metadata = {
        "workbook_id": workbook_id,
        "file_path": path,
        "equipment_id": 100 + workbook_id,
    }
    return metadata | {"uploaded_at": START, "file_bytes": content}


def _to_raw_cell(value, shared_strings: list[str] | None) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return RawCell("b", f"<v>{value:d}</v>")
    if not isinstance(value, str):
        return RawCell("n", f"<v>{value}</v>")
    runs = "".join(
        f'<r><t xml:space="preserve">{escape(part)}</t></r>'
        for part in (value[:2], value[2:])
    )
    if shared_strings is None:
        return RawCell("inlineStr", f"<is>{runs}</is>")
    shared_strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
    return RawCell("s", f"<v>{len(shared_strings) - 1}</v>")


def _styles_xml() -> str:
    custom_formats = {
        164 + i: code for i, code in enumerate(NUMBER_FORMATS) if isinstance(code, str)
    }
    format_elements = (
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
        for i, code in custom_formats.items()
    )
    format_ids = (
        164 + i if isinstance(code, str) else code
        for i, code in enumerate(NUMBER_FORMATS)
    )
    styles = "".join(f'<xf numFmtId="{i}"/>' for i in format_ids)
    return (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{"".join(format_elements)}</numFmts>'
        f"<cellXfs>{styles}</cellXfs></styleSheet>"
    )


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="link{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'
