"""Serialize pre-rendered row XML to an XLSX file (ECMA-376), for use inside a Spark task."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Mapping
from xml.sax.saxutils import escape, quoteattr

TEXT_CELL = ('<c t="str"><v>', "</v></c>")
SPACED_TEXT_CELL = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
NUMBER_CELL = ("<c><v>", "</v></c>")
BOOLEAN_CELL = ('<c t="b"><v>', "</v></c>")
# In the stylesheet below, style 1 formats a serial day number as a date and style 2 is a datetime.
DATE_CELL = ('<c s="1"><v>', "</v></c>")
TIME_CELL = ('<c s="2" t="d"><v>', "</v></c>")
EMPTY_CELL = "<c/>"

# Characters that XML forbids or would normalize. XLSX escapes them as _xHHHH_.
UNSAFE_CHARACTERS = "[\\x00-\\x08\\x0b-\\x1f\U0000fffe\U0000ffff]"

_NEEDS_ESCAPE = re.compile(UNSAFE_CHARACTERS + "|_(?=x[0-9A-Fa-f]{4})")
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_MEDIA_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf xfId="0"/><xf xfId="0" numFmtId="164" applyNumberFormat="1"/>'
    '<xf xfId="0" numFmtId="22" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)
# Wide enough for a date, which a narrower column would show as ########.
_COLUMN_WIDTH_XML = '<sheetFormatPr baseColWidth="12" defaultRowHeight="15"/>'


def escape_unsafe(row_xml: str) -> str:
    """Escape unsafe characters, and underscores that could be misread as starting an escape."""
    return _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", row_xml)


def build_text_row_xml(values: Iterable[str]) -> str:
    cells = "".join(escape(value).join(SPACED_TEXT_CELL) for value in values)
    return escape_unsafe(f"<row>{cells}</row>")


def serialize_workbook(sheets: Mapping[str, Iterable[str]]) -> bytes:
    """Serialize ``sheets`` in order to XLSX bytes, streaming the rows into the archive."""
    sheet_paths = {
        name: f"worksheets/sheet{sheet_no}.xml"
        for sheet_no, name in enumerate(sheets, 1)
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for path, xml in _build_package_parts(sheet_paths).items():
            archive.writestr(path, _XML_DECLARATION + xml)
        for name, rows in sheets.items():
            entry = archive.open(f"xl/{sheet_paths[name]}", "w")
            with io.TextIOWrapper(entry, encoding="utf-8", newline="") as writer:
                writer.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}">{_COLUMN_WIDTH_XML}<sheetData>'
                )
                writer.writelines(rows)
                writer.write("</sheetData></worksheet>")
    return buffer.getvalue()


def _build_package_parts(sheet_paths: Mapping[str, str]) -> dict[str, str]:
    workbook_rels = {
        **dict.fromkeys(sheet_paths.values(), "worksheet"),
        "styles.xml": "styles",
    }
    content_types = {"workbook.xml": "sheet.main", **workbook_rels}
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_MEDIA_TYPE}.{content_type}+xml"/>'
        for part, content_type in content_types.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_no}" r:id="rId{sheet_no}"/>'
        for sheet_no, name in enumerate(sheet_paths, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_MEDIA_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(workbook_rels),
        "xl/styles.xml": _STYLES_XML,
    }


def _build_relationships_xml(rel_types: Mapping[str, str]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(rel_types.items(), 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
    )
