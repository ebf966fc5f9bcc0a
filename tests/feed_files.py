"""Helpers for building test feed files: delimited text and minimal XLSX workbooks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

from cardsieve.settings import BLACKLIST_FILES, TERMINAL_FILES, TRANSACTION_FILES

# XML namespaces used in XLSX workbooks.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

TRANSACTIONS_HEADER = ";".join(TRANSACTION_FILES.header)


def transactions_file(*lines: str) -> bytes:
    """Build a transactions file with the standard header and the given lines."""
    return "".join(f"{line}\n" for line in (TRANSACTIONS_HEADER, *lines)).encode()


def terminals_file(*rows: Sequence) -> bytes:
    """Build a terminal workbook with the standard header."""
    return workbook([TERMINAL_FILES.header, *rows])


def blacklist_file(*rows: Sequence) -> bytes:
    """Build a blacklist workbook with the standard header."""
    return workbook([BLACKLIST_FILES.header, *rows])


def workbook(*sheets: Iterable[Sequence], inline: bool = False) -> bytes:
    """Build an XLSX workbook whose worksheet parts are numbered in reverse sheet order.

    A cell value is a string, a tuple of rich text runs, a number, or None to omit the cell.
    """
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, int | float):
            return f'<c r="{address}"><v>{value}</v></c>'
        if isinstance(value, tuple):
            text = "".join(f"<r><t>{escape(run)}</t></r>" for run in value)
        else:
            text = f"<t>{escape(value)}</t>"
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{c}{number}", v)
            for c, v in zip("ABCDEFG", values)
            if v is not None
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    parts, sheet_entries = {}, ""
    rels = f'<Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for n, rows in zip(range(len(sheets), 0, -1), sheets):
        part = f"worksheets/sheet{n}.xml"
        data = "".join(render_row(*r) for r in enumerate(rows, 1))
        parts[part] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
        )
        sheet_entries += f'<sheet name="S{n}" sheetId="{n}" r:id="r{n}"/>'
        rels += f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="{part}"/>'
    parts["sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels}</Relationships>'
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def to_file_table_rows(files: Mapping[str, bytes]) -> list[tuple]:
    """Convert a path-to-content mapping to file table rows."""
    return [(path, datetime(2024, 4, 1), content) for path, content in files.items()]


def drop(root: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under ``root`` and return the root path."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
