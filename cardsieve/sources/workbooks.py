"""Read the first sheet of ``.xlsx`` workbooks into the same record format as text files.

A workbook is a zip archive and is not splittable, so Spark distributes whole files across tasks,
which decompress them. The format itself limits a sheet to about a million rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import batched
from math import floor
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.session import runs_on_executors
from cardsieve.settings import Feed

# Excel serial dates are stored as days since this epoch.
SERIAL_EPOCH = date(1899, 12, 30)

_RECORD_SCHEMA = "file_path string, fields array<string>, reason string, detail string"
_RECORDS_PER_BATCH = 20_000
# Exceptions raised by the zip, XML and number parsers on a corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = str | Decimal


def read_workbooks(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse workbooks, given as ``file_path`` and ``file_bytes``, into records.

    A corrupt workbook produces a single ``unreadable_file`` record and no data rows.
    """
    header = feed.header
    date_columns = {
        name
        for name, sql_type in zip(header, feed.source.columns.values())
        if sql_type == "date"
    }
    partitioned_df = files.select("file_path", "file_bytes").repartition("file_path")
    return partitioned_df.mapInArrow(
        lambda batches: _iter_record_batches(batches, header, date_columns),
        _RECORD_SCHEMA,
    )


@runs_on_executors
def _iter_record_batches(
    batches: Iterator[pa.RecordBatch], header: Sequence[str], dates: Collection[str]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    rows = read_sheet_values(content.as_py(), header, dates)
                except _CORRUPT_FILE_ERRORS as error:
                    yield {
                        "file_path": path,
                        "reason": "unreadable_file",
                        "detail": str(error),
                    }
                else:
                    yield from ({"file_path": path, "fields": row} for row in rows)

    string_type = pa.string()
    schema = pa.schema(
        {
            "file_path": string_type,
            "fields": pa.list_(string_type),
            "reason": string_type,
            "detail": string_type,
        }
    )
    for chunk in batched(iter_records(), _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def read_sheet_values(
    content: bytes, header: Sequence[str], dates: Collection[str] = ()
) -> list[list[str | None]]:
    """Read the first sheet's ``header`` columns as strings, skipping rows where all are empty.

    Numeric values in the ``dates`` columns are converted to ``yyyy-MM-dd``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise zipfile.BadZipFile(f"{corrupt_member} is damaged")
        rows = _iter_first_sheet_rows(archive)
        column_numbers = {
            name: column for column, name in reversed(next(rows, {}).items())
        }
        if missing := [name for name in header if name not in column_numbers]:
            raise ValueError(f"missing columns: {', '.join(missing)}")
        return [
            [
                _as_text(cells.get(column_numbers[name]), name in dates)
                for name in header
            ]
            for cells in rows
            if any(column_numbers[name] in cells for name in header)
        ]


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[dict[int, Cell]]:
    """Yield each row's non-empty cells, keyed by column number."""
    parts_by_id, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part_path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, part_path, "si")
            ]
    sheet_ids = [
        value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    for row in _iter_elements(archive, parts_by_id[sheet_ids[0]], "row"):
        cells, column = {}, 0
        for cell in _find_children(row, "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                cells[column] = value
        yield cells


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _find_children(element: ElementTree.Element, tag: str) -> list[ElementTree.Element]:
    return [child for child in element if child.tag.rpartition("}")[2] == tag]


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number: 1 for ``A7``, 27 for ``AA7``, 0 for an empty cell reference."""
    letters = cell_ref.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**i
        for i, letter in enumerate(reversed(letters))
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    parents = [item, *_find_children(item, "r")]
    fragments = (
        node.text or "" for parent in parents for node in _find_children(parent, "t")
    )
    return "".join(map(_unescape, fragments))


def _unescape(text: str) -> str:
    """Decode each ``_xHHHH_`` escape as a UTF-16 code unit."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _parse_cell_value(cell: ElementTree.Element, shared_strings: Sequence[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, _find_children(cell, "is")))
    raw_value = "".join(node.text or "" for node in _find_children(cell, "v"))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n":
        return Decimal(raw_value)
    return _unescape(raw_value)


def _as_text(value: Cell | None, is_date: bool) -> str | None:
    if not isinstance(value, Decimal):
        return value
    if is_date:
        in_date_range = (
            (date.min - SERIAL_EPOCH).days <= value < (date.max - SERIAL_EPOCH).days + 1
        )
        return (
            str(SERIAL_EPOCH + timedelta(days=floor(value))) if in_date_range else None
        )
    return str(int(value)) if value == value.to_integral_value() else str(value)
