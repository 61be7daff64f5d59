"""Parse cell text from the bytes of a single XLSX file (ECMA-376) inside a Spark task.

This module only extracts raw text. The values are interpreted later by Spark expressions.
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

# Maximum sheet size allowed by the format.
MAX_ROWS = 1_048_576
# Date-formatted cells store the number of days since this epoch.
EXCEL_EPOCH = datetime.date(1899, 12, 30)
MAX_COLUMNS = 16_384

# Sheets whose XML exceeds this size are validated and then streamed instead of held in memory.
MAX_HELD_BYTES = 64 * 2**20

# Cell storage types.
TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"

_CHUNK_BYTES = 8192
# IDs of the built-in date number formats.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
# Matches literal text and colour or locale specifiers in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Row = tuple[int, list[str | None]]


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a complete XLSX workbook."""


class Sheet(NamedTuple):
    """A sheet's name and (row number, cell texts) pairs. ``rows`` is None if not selected."""

    name: str
    rows: Iterable[Row] | None


def read_sheets(
    content: bytes, sheet_selector: int | str | None, with_types: bool = False
) -> list[Sheet]:
    """Return all sheets in tab order, loading rows only for the selected ones.

    ``sheet_selector`` is a 1-based position, a sheet name, or None for all sheets. Unselected
    sheets are still validated, so a corrupt file is rejected regardless of which sheet is read.
    If ``with_types`` is set, each cell is a (text, storage type) pair.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _parse_sheets(archive, sheet_selector, with_types)
    except _CORRUPT_FILE_ERRORS as exc:
        raise UnreadableWorkbookError(f"{type(exc).__name__}: {exc}") from exc


def _parse_sheets(
    archive: zipfile.ZipFile, sheet_selector: int | str | None, with_types: bool
) -> list[Sheet]:
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    shared_strings = []
    if strings_part := dict(relationships.values()).get("sharedStrings"):
        shared_strings = [
            _parse_string_item(item)
            for item in _children(archive.open(strings_part), "{*}sst")
        ]
    date_styles = (
        _read_date_styles(archive, dict(relationships.values()).get("styles"))
        if with_types
        else None
    )
    sheets = []
    sheet_elements = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )
    for position, sheet_element in enumerate(sheet_elements, start=1):
        attributes = {
            key.rpartition("}")[2]: value for key, value in sheet_element.items()
        }
        name = attributes["name"]
        part = relationships[attributes["id"]][1]
        if sheet_selector in (None, position, name):
            sheets.append(
                Sheet(
                    name,
                    _read_validated_rows(archive, part, shared_strings, date_styles),
                )
            )
        else:
            expat.ParserCreate().ParseFile(archive.open(part))
            sheets.append(Sheet(name, None))
    if not sheets:
        raise ValueError("the workbook has no sheet")
    return sheets


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and its target's path in the archive."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _children(stream: IO[bytes], parent_path: str) -> Iterator[ElementTree.Element]:
    """Yield an element's children, releasing each once read so the XML is never fully in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := stream.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for parent in document.findall(parent_path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates."""
    if not part:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        if re.search(
            "(?i)[dy]", _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        ):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _read_validated_rows(
    archive: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    date_styles: set[str] | None,
) -> Iterable[Row]:
    rows = _rows(archive.open(part), shared_strings, date_styles)
    if archive.getinfo(part).file_size <= MAX_HELD_BYTES:
        return list(rows)
    for _ in rows:
        pass
    return _rows(archive.open(part), shared_strings, date_styles)


def _rows(
    stream: IO[bytes], shared_strings: list[str], date_styles: set[str] | None
) -> Iterator[Row]:
    row_no = 0
    for row in _children(stream, "*/{*}sheetData"):
        prev_row_no = row_no
        row_no = int(row.get("r") or row_no + 1)
        if not prev_row_no < row_no <= MAX_ROWS:
            raise ValueError(f"row {row_no} is out of place")
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        texts = []
        for cell in row.findall(namespace + "c"):
            if address := cell.get("r"):
                texts += [None] * _count_skipped_cells(address, len(texts))
            cell_type = cell.get("t")
            value = cell.findtext(value_tag)
            texts.append(
                _text(cell, cell_type, value, shared_strings) if cell_type else value
            )
            if date_styles is not None:
                texts[-1] = texts[-1], _resolve_cell_type(
                    cell_type, cell.get("s", "0") in date_styles
                )
        yield row_no, texts


def _resolve_cell_type(cell_type: str | None, has_date_style: bool) -> str:
    if cell_type in (None, "n"):
        return DATE if has_date_style else NUMBER
    return {"b": BOOLEAN, "d": DATE}.get(cell_type, TEXT)


def _count_skipped_cells(address: str, cells_before: int) -> int:
    column = 0
    for letter in address.rstrip("0123456789").upper():
        column = column * 26 + ord(letter) - ord("A") + 1
    if not cells_before < column <= MAX_COLUMNS:
        raise ValueError(f"cell {address} is out of place")
    return column - cells_before - 1


def _text(
    cell: ElementTree.Element,
    cell_type: str,
    value: str | None,
    shared_strings: list[str],
) -> str | None:
    if cell_type == "inlineStr":
        return "".join(map(_parse_string_item, cell))
    if cell_type == "e" or not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value in ("1", "true") else "FALSE"
    return _unescape(value)


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _parse_string_item(child)
    return text


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
