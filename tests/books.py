"""Test helpers for building and parsing XLSX files, independent of the library code."""

from __future__ import annotations

import io
import re
import zipfile
from string import ascii_uppercase
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


def build_sheet_xml(rows: list[list]) -> str:
    """Build row XML from a grid of strings and numbers, omitting cells that are None."""

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            build_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(COLUMN_LETTERS, row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def build_workbook(
    sheets: dict[str, list[list] | str], shared_strings: tuple[str, ...] = ()
) -> bytes:
    """Build an XLSX file from sheets given as grids or row XML.

    Parts are numbered in reverse, so readers must follow relationships to get the sheet order.
    """

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="id{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = [f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    files = {
        "_rels/.rels": build_rels_xml(("officeDocument", "/xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            *[("worksheet", part) for part in parts],
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    for part, rows in zip(parts, sheets.values()):
        body = rows if isinstance(rows, str) else build_sheet_xml(rows)
        files[f"xl/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in files.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def parse_workbook(content: bytes) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each sheet's cell text keyed by (row, column), or None if the file is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None

    def find_elements(part: str, tag: str) -> list:
        return parts[part].getElementsByTagName(tag) if part in parts else []

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for el in node.getElementsByTagName(tag)
            for child in el.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet_element in find_elements("xl/workbook.xml", "sheet"):
        grid = sheets[sheet_element.getAttribute("name")] = {}
        for cell in find_elements(
            "xl/" + targets[sheet_element.getAttribute("r:id")], "c"
        ):
            if cell.hasAttribute("r"):
                letters, digits = re.fullmatch(
                    r"(\D+)(\d+)", cell.getAttribute("r")
                ).groups()
                address = int(digits), COLUMN_LETTERS.index(letters) + 1
            else:
                row = cell.parentNode
                address = (
                    row.parentNode.childNodes.index(row) + 1,
                    row.childNodes.index(cell) + 1,
                )
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell_type != "e" and cell.childNodes:
                grid[address] = (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
    return sheets
