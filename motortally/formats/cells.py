"""Between Arrow columns and the cells of a sheet, a whole column at a time."""

from __future__ import annotations

import datetime
import re
from collections.abc import Collection

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import types

from motortally.functions.text import MISSING_MARKERS
from motortally.sinks import xlsx
from motortally.sources.xlsx import BOOLEAN, DATE, EXCEL_EPOCH, NUMBER, TEXT

# The fields of a struct that is written as one cell: its value or, if that is null, the other.
FALLBACK_FIELDS = ["value", "otherwise"]

_INTEGER, _TIMESTAMP = "integer", "timestamp"
# From narrow to wide, the types that can hold some kinds of cell. Any other mixture is text.
_COLUMN_TYPES = (
    ({TEXT}, types.StringType()),
    ({BOOLEAN}, types.BooleanType()),
    ({_INTEGER}, types.LongType()),
    ({_INTEGER, NUMBER}, types.DoubleType()),
    ({DATE}, types.DateType()),
    ({DATE, _TIMESTAMP}, types.TimestampNTZType()),
)
_UNIX_EPOCH_SERIAL = (datetime.date(1970, 1, 1) - EXCEL_EPOCH).days
# The day numbers from 1900-03-01 to 9999-12-31, which all spreadsheets show as the same dates.
_DATE_SERIAL_RANGE = (61, 2_958_465)
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_WHOLE_DAY_PATTERN = re.compile(r"[0-9-]+(\.0*)?")
_MISSING_MARKER_SET = frozenset(MISSING_MARKERS)


def is_writable_type(kind: types.DataType) -> bool:
    if isinstance(kind, types.StructType):
        return kind.names == FALLBACK_FIELDS and all(
            is_writable_type(f.dataType) for f in kind
        )
    times = types.DateType | types.TimestampType | types.TimestampNTZType
    return isinstance(
        kind, types.StringType | types.NumericType | types.BooleanType | times
    )


def rows_to_xml(columns: list[pa.Array]) -> list[str]:
    """The XML of each row. Nulls, infinities and NaN are empty cells."""
    cells = [pc.fill_null(_cells_to_xml(column), xlsx.EMPTY_CELL) for column in columns]
    rendered = pc.binary_join_element_wise("<row>", *cells, "</row>", "")
    rows = rendered.to_pylist()
    unusual = pc.match_substring_regex(rendered, f"{xlsx.UNSAFE_CHARACTERS}|_x")
    for index in pc.indices_nonzero(unusual).to_pylist():
        rows[index] = xlsx.escape_unsafe(rows[index])
    return rows


def parse_column(texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """Stored cell texts as values. Missing-value markers are null; any other misfit raises."""
    texts = pc.if_else(pc.is_in(texts, pa.array(MISSING_MARKERS)), None, texts)
    if pa.types.is_string(kind):
        return texts
    texts = pc.utf8_trim_whitespace(texts)
    if pa.types.is_integer(kind):
        # A decimal reads "3.0" and "1E3" too, and loses no digit of a large integer.
        return texts.cast(pa.decimal128(38, 0)).cast(kind)
    if not pa.types.is_temporal(kind):
        return texts.cast(kind)
    is_spelled = pc.match_substring_regex(texts, "^[0-9]+-")
    days = pc.subtract(
        pc.if_else(is_spelled, None, texts).cast(pa.float64()), _UNIX_EPOCH_SERIAL
    )
    counted = (
        pc.round(pc.multiply(days, 86_400_000))
        .cast(pa.int64())
        .cast(pa.timestamp("ms"))
    )
    spelled = pc.if_else(is_spelled, texts, None).cast(pa.timestamp("us"))
    return pc.coalesce(spelled, counted.cast(pa.timestamp("us"))).cast(kind)


def infer_cell_kind(text: str | None, stored_as: str) -> str | None:
    """What a cell says about its column's type; nothing if it is missing."""
    if text is None or text in _MISSING_MARKER_SET:
        return None
    if (
        stored_as == NUMBER
        and _INTEGER_PATTERN.fullmatch(text)
        and -(2**63) <= int(text) < 2**63
    ):
        return _INTEGER
    return (
        _TIMESTAMP
        if stored_as == DATE and not _WHOLE_DAY_PATTERN.fullmatch(text)
        else stored_as
    )


def infer_column_type(kinds: Collection[str]) -> types.DataType:
    """The narrowest type for cells of these kinds. Text that looks like a number stays text."""
    fitting = (column for held, column in _COLUMN_TYPES if held.issuperset(kinds))
    return next(fitting, types.StringType())


def _cells_to_xml(values: pa.Array) -> pa.Array:
    kind = values.type
    if pa.types.is_struct(kind):
        return pc.coalesce(*map(_cells_to_xml, values.flatten()))
    if pa.types.is_boolean(kind):
        return _wrap_in_tags(values.cast(pa.int8()), xlsx.BOOLEAN_CELL)
    if pa.types.is_floating(kind):
        # A whole value keeps a decimal point, by which a reader knows the column's type.
        digits = pc.if_else(pc.is_finite(values), values, None).cast(pa.string())
        point = pc.if_else(pc.ascii_is_decimal(pc.ascii_ltrim(digits, "-")), ".0", "")
        return _wrap_in_tags(
            pc.binary_join_element_wise(digits, point, ""), xlsx.NUMBER_CELL
        )
    if pa.types.is_integer(kind) or pa.types.is_decimal(kind):
        return _wrap_in_tags(values, xlsx.NUMBER_CELL)
    if pa.types.is_timestamp(kind):
        spelled = values.cast(pa.timestamp("us")).cast(pa.string())
        return _wrap_in_tags(pc.replace_substring(spelled, " ", "T"), xlsx.TIME_CELL)
    if pa.types.is_date(kind):
        days = pc.add(values.cast(pa.int32()), _UNIX_EPOCH_SERIAL)
        shown = pc.and_(
            pc.greater_equal(days, _DATE_SERIAL_RANGE[0]),
            pc.less_equal(days, _DATE_SERIAL_RANGE[1]),
        )
        return pc.if_else(
            shown,
            _wrap_in_tags(days, xlsx.DATE_CELL),
            _wrap_in_tags(values, xlsx.TEXT_CELL),
        )
    return _text_cells_to_xml(values.cast(pa.string()))


def _text_cells_to_xml(texts: pa.Array) -> pa.Array:
    """The short form of a text cell, unless a reader could lose its padding or take it as empty."""
    is_plain = pc.and_(
        pc.not_equal(texts, ""), pc.equal(pc.ascii_trim(texts, " \t\n"), texts)
    )
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        texts = pc.replace_substring(texts, character, entity)
    forms = [
        _wrap_in_tags(texts, tags) for tags in (xlsx.TEXT_CELL, xlsx.SPACED_TEXT_CELL)
    ]
    return pc.if_else(is_plain, *forms)


def _wrap_in_tags(values: pa.Array, tags: tuple[str, str]) -> pa.Array:
    return pc.binary_join_element_wise(tags[0], values.cast(pa.string()), tags[1], "")
