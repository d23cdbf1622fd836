"""Parse the first sheet of ``.xlsx`` files into raw cells. Casting and validation run in Spark."""

import io
import math
import posixpath
import re
import sys
import unicodedata
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Types of non-empty cells. Numbers and booleans populate `number`; the others populate `text`.
NUMBER, BOOLEAN, TEXT, ERROR, DATE = range(5)

ROWS_PER_RECORD = 1_000
_PARSE_CHUNK_BYTES = 16 << 10

# XLSX sheet limits, built-in date format IDs, and the epochs of the 1900 and 1904 date systems.
_MAX_ROW, _MAX_COLUMN = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, 50, 51, 54, 57, 58}
_DAY_ZERO_1900 = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)

Cell = tuple[int, float | None, str | None]


def sheet_records(
    schema: pa.Schema, free_form: bool, uploads: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse uploads, replacing ``file_bytes`` with ``problem``, ``header`` and ``rows``.

    The header lists each column's number, title and key, and each row's cells are aligned with it.
    Long sheets are split into several records. Any other file produces exactly one, with
    ``problem`` set if it is unreadable. By default, a column's key is its title. With
    ``free_form``, keys come from ``normalize_column_name``, missing or duplicate titles are
    replaced with unique ones, and dates are distinguished from numbers.
    """
    for batch in uploads:
        metadata = batch.drop_columns("file_bytes").to_pylist()
        for upload, content in zip(metadata, batch["file_bytes"], strict=True):
            # Buffer the whole sheet, since corruption may only surface at the end of the file.
            # XLSX limits a sheet to about a million rows.
            try:
                sheet_rows = read_first_sheet_rows(
                    content.as_py() or b"", with_dates=free_form
                )
                output_batches = [
                    pa.RecordBatch.from_pylist([upload | record], schema)
                    for record in _iter_records(sheet_rows, free_form)
                ]
            except MemoryError:
                raise
            except Exception as error:
                # A corrupt file can raise almost any exception and must not block the other files.
                record = {
                    "problem": f"{type(error).__name__}: {error}",
                    "header": [],
                    "rows": [],
                }
                output_batches = [pa.RecordBatch.from_pylist([upload | record], schema)]
            yield from output_batches


def read_first_sheet_rows(
    content: bytes, with_dates: bool
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield the first sheet's non-empty rows as (row number, cells by column), both 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        rel_id = {
            name.rpartition("}")[2]: value for name, value in first_sheet.attrib.items()
        }["id"]
        reader = _CellReader(archive, workbook, dict(rels.values()), with_dates)

        row_no = 0
        for element in _iter_row_elements(archive.open(rels[rel_id][1])):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                if not 1 <= row_no <= _MAX_ROW:
                    raise ValueError(f"no sheet has a row {row_no}")
                if cells := reader.cells(element):
                    yield row_no, cells


def _iter_row_elements(sheet_file: BinaryIO) -> Iterator[ElementTree.Element]:
    """Parse incrementally, yielding and pruning the completed children of ``sheetData``.

    Event-based parsing would add Python overhead for every cell and every value.
    """
    builder = ElementTree.TreeBuilder()
    root = builder.start("file", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet_file.read(_PARSE_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in root.iterfind("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from root.iterfind("*/{*}sheetData/*")


def normalize_column_name(name: str) -> str:
    """Casefold a name, strip accents, and collapse whitespace and underscores."""
    casefolded = unicodedata.normalize("NFKD", name.upper()).casefold()
    without_accents = re.sub(r"[\u0300-\u036f]", "", casefolded)
    return "_".join(without_accents.replace("_", " ").split())


class _Header:
    """A sheet's columns as (number, title, key) tuples, in insertion order."""

    def __init__(self, free_form: bool):
        self.free_form = free_form
        self.columns: dict[int, tuple[int, str, str]] = {}
        self._keys: set[str] = set()

    def add(self, column_no: int, title: str = "") -> None:
        key = title
        if self.free_form:
            title = base_title = (
                " ".join(title.split())
                if normalize_column_name(title)
                else f"column {column_no}"
            )
            suffix = 1
            while (key := normalize_column_name(title)) in self._keys:
                suffix += 1
                title = f"{base_title} ({suffix})"
            self._keys.add(key)
        self.columns[column_no] = (column_no, title, key)

    def record(self, rows: list[tuple[int, dict[int, Cell]]]) -> dict:
        aligned_rows = [
            (row_no, list(map(cells.get, self.columns))) for row_no, cells in rows
        ]
        return {"header": list(self.columns.values()), "rows": aligned_rows}


def _iter_records(
    sheet_rows: Iterator[tuple[int, dict[int, Cell]]], free_form: bool
) -> Iterator[dict]:
    header, rows = _Header(free_form), []
    for row_no, cells in sheet_rows:
        if row_no == 1:
            for column_no, (_, number, text) in sorted(cells.items()):
                header.add(column_no, text or f"{number:.15g}")
            continue
        if free_form:
            for column_no in sorted(cells.keys() - header.columns.keys()):
                header.add(column_no)
        if len(rows) == ROWS_PER_RECORD:
            yield header.record(rows)
            rows = []
        rows.append((row_no, cells))
    yield header.record(rows)


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the relationships of ``part`` as a mapping from ID to (type, target path)."""
    directory, filename = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", directory, rel.attrib["Target"])
            ).lstrip("/"),
        )
        for rel in rels
    }


class _CellReader:
    """Parses cells using a workbook's shared strings, styles and date system."""

    def __init__(
        self,
        archive: zipfile.ZipFile,
        workbook: ElementTree.Element,
        part_paths: dict[str, str],
        with_dates: bool,
    ):
        self.with_dates = with_dates
        self.shared = []
        self.date_styles = set()
        self.column_of = {}
        if "sharedStrings" in part_paths:
            shared_strings = ElementTree.fromstring(
                archive.read(part_paths["sharedStrings"])
            )
            self.shared = [_extract_text(item) for item in shared_strings]
        if with_dates and "styles" in part_paths:
            self.date_styles = _find_date_style_ids(
                ElementTree.fromstring(archive.read(part_paths["styles"]))
            )
        is_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self.day_zero = _DAY_ZERO_1904 if is_1904 else _DAY_ZERO_1900

    def cells(self, row: ElementTree.Element) -> dict[int, Cell]:
        cells = {}
        column_no = 0
        value_tag = row.tag.removesuffix("row") + "v"
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in self.column_of:
                self.column_of[letters] = reduce(
                    lambda acc, c: 26 * acc + ord(c) - 64, letters, 0
                )
            column_no = self.column_of[letters] or column_no + 1
            if not 1 <= column_no <= _MAX_COLUMN:
                raise ValueError(f"no sheet has a column {letters or column_no}")
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                value = "".join(map(_extract_text, cell.iterfind("{*}is")))
            elif cell_type == "s" and value:
                value = self.shared[int(value)]
            if not value:
                continue
            if cell_type == "n" and math.isfinite(number := float(value)):
                is_date = self.date_styles and cell.get("s", "0") in self.date_styles
                cells[column_no] = (
                    self._date(number) if is_date else (NUMBER, number, None)
                )
            elif cell_type == "b":
                cells[column_no] = (BOOLEAN, float(value in ("1", "true")), None)
            elif cell_type == "d" and self.with_dates:
                cells[column_no] = (DATE, None, value)
            else:
                cells[column_no] = (
                    ERROR if cell_type in ("e", "n") else TEXT,
                    None,
                    _unescape_text(value),
                )
        return cells

    def _date(self, days: float) -> Cell:
        try:
            timestamp = self.day_zero + timedelta(milliseconds=round(days * 86_400_000))
        except OverflowError:
            return NUMBER, days, None
        return DATE, None, timestamp.isoformat()


def _find_date_style_ids(styles: ElementTree.Element) -> set[str]:
    """Return the IDs of cell styles whose number format includes a day, month name or year."""
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date[custom_format.get("numFmtId")] = bool(
            re.search("d|y|mmm", tokens.lower())
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string element, excluding phonetic hints."""
    return "".join(
        t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.iterfind(path)
    )


def _unescape_text(text: str) -> str:
    """Decode escaped UTF-16 code units such as ``_x000D_``."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
