import pytest
from pyarrow import parquet

from motortally.operators.audit import audit_files
from motortally.queries import workbooks
from motortally.sources.drop_folder import read_drop_folder
from motortally.sources.workbooks import (
    ROWS_PER_BLOCK,
    read_blocks,
    explode_sheet_cells,
)
from motortally.sources.xlsx import UnreadableWorkbookError, read_sheets
from tests import plain_python
from tests.books import build_workbook
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import make_df


def test_parses_all_cell_types():
    shared_strings = (
        '<si><r><rPr><b/></rPr><t>AL</t></r><r><t xml:space="preserve">PHA </t></r></si>',
        "<si><t>one_x000D__x005F_x0041_</t><rPh><t>hint</t></rPh></si>",
    )
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="E2" s="3"/></row>
        <row><c><v>1.50E2</v></c><c t="e"><v>#REF!</v></c><c t="b"><v>1</v></c></row>
        <row r="7"><c t="str"><f>UPPER("a")</f><v>A</v></c><c><f>1+1</f><v>2</v></c>
            <c r="AB7" t="inlineStr"><is><t>a &amp; b</t></is></c></row>
    """
    (sheet,) = read_sheets(build_workbook({"Data": rows_xml}, shared_strings), None)
    assert sheet.rows == [
        (2, [None, "ALPHA ", "one\r_x0041_", None, None]),
        (3, ["1.50E2", None, "TRUE"]),
        (7, ["A", "2", *[None] * 25, "a & b"]),
    ]


@pytest.mark.parametrize("wanted", [2, "Revised"])
def test_selects_sheet_by_position_or_name(wanted):
    sheets = read_sheets(
        build_workbook({"Data": [["a"]], "Revised": [["b"]], "Notes": []}), wanted
    )
    assert sheets == [("Data", None), ("Revised", [(1, ["b"])]), ("Notes", None)]


# Synthetic workbooks, deliberately corrupted for testing.
CORRUPT_WORKBOOKS = {
    "empty": b"",
    "web page": b"<html><body>Sign in</body></html>",
    "cut off": build_workbook({"Data": [["a"]]})[:-40],
    "no sheet": build_workbook({}),
    "broken late": build_workbook({"Data": '<row r="1"><c><v>1</v></c></row><row>'}),
    "broken other tab": build_workbook({"Data": [["a"]], "Notes": "<row>"}),
    "unknown string": build_workbook({"Data": '<row><c t="s"><v>4</v></c></row>'}),
    "row out of range": build_workbook({"Data": '<row r="99999999999"/>'}),
    "row twice": build_workbook({"Data": '<row r="2"/><row r="2"/>'}),
    "column out of range": build_workbook({"Data": '<row><c r="ZZZZZZZ1"/></row>'}),
}


@pytest.mark.parametrize("content", CORRUPT_WORKBOOKS.values(), ids=CORRUPT_WORKBOOKS)
def test_rejects_corrupt_workbook_entirely(content):
    with pytest.raises(UnreadableWorkbookError):
        read_sheets(content, 1)


def test_sheet_over_memory_limit_is_validated_then_streamed(monkeypatch):
    monkeypatch.setattr("motortally.sources.xlsx.MAX_HELD_BYTES", 10)
    (sheet,) = read_sheets(build_workbook({"Data": [[i] for i in range(5000)]}), 1)
    assert next(sheet.rows) == (1, ["0"]) and len(list(sheet.rows)) == 4999
    with pytest.raises(UnreadableWorkbookError):
        read_sheets(CORRUPT_WORKBOOKS["broken late"], 1)


def test_single_byte_corruption_raises_only_unreadable_workbook_error():
    content = build_workbook({"Data": [["Maker", 1]]}, ("<si><t>a</t></si>",))
    rejected_count = 0
    for offset in range(len(content)):
        for bit_mask in (0x01, 0xFF):
            corrupted = bytearray(content)
            corrupted[offset] ^= bit_mask
            try:
                (sheet,) = read_sheets(bytes(corrupted), 1)
            except UnreadableWorkbookError:
                rejected_count += 1
            else:
                assert (sheet.name, list(sheet.rows)) == ("Data", [(1, ["Maker", "1"])])
    assert rejected_count > len(content)


def test_large_sheet_is_split_into_blocks_without_data_loss(spark):
    num_rows = 20 * ROWS_PER_BLOCK + 3
    content = build_workbook({"Data": [[row_no] for row_no in range(1, num_rows + 1)]})
    files_df = make_df(
        spark, "file_path STRING, file_bytes BINARY", [("a.xlsx", content)]
    )
    cells = collect_sorted_rows(
        explode_sheet_cells(read_blocks(files_df)), "row_no", "cell"
    )
    assert cells == [(row_no, str(row_no)) for row_no in range(1, num_rows + 1)]


def test_drop_folder_preserves_special_characters_in_file_names(spark, tmp_path):
    folder = tmp_path / "raw data 100%"
    (folder / "year=2020").mkdir(parents=True)
    input_files = [
        "2W 2023.xlsx",
        "3W+EV 100% \N{LATIN SMALL LETTER E WITH ACUTE}%20 [1].xlsx",
    ]
    ignored_files = ["a.csv", "year=2020/b.xlsx"]
    for i, name in enumerate(input_files + ignored_files):
        (folder / name).write_bytes(build_workbook({"Data": [["Maker"], [i]]}))
    assert collect_sorted_rows(read_drop_folder(spark, str(folder)), "file_path") == [
        (n,) for n in input_files
    ]
    audit_df = audit_files(read_drop_folder(spark, f"{folder}/", all_files=True))
    expected = [(name, "loaded") for name in input_files] + [
        (name, "ignored") for name in ignored_files
    ]
    assert collect_sorted_rows(audit_df, "file_path", "status") == expected


def test_drop_folder_includes_hidden_and_empty_files_under_bracketed_path(
    spark, tmp_path
):
    folder = tmp_path / "returns [2023]"
    folder.mkdir()
    (folder / "empty.xlsx").touch()
    file_names = [".3W_2023.xlsx", "2W_2023_Jan.xlsx", "_2W_2023_Feb.xlsx"]
    for name in file_names:
        (folder / name).write_bytes(build_workbook({"Data": [["Maker"], [name]]}))
    audit_df = audit_files(read_drop_folder(spark, str(folder), all_files=True))
    expected = [
        *((name, "loaded") for name in file_names),
        ("empty.xlsx", "unreadable"),
    ]
    assert collect_sorted_rows(audit_df, "file_path", "status") == expected


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_drop_folder(spark, str(tmp_path / "nowhere"))


def test_reads_all_cells_from_all_sheets(spark, any_dir):
    expected = [
        (path, sheet_no, *address, sheet_name, text)
        for path, sheets in plain_python.read_input_workbooks(any_dir).items()
        for sheet_no, (sheet_name, grid) in enumerate(sheets.items(), 1)
        for address, text in grid.items()
        if text not in plain_python.NULL_MARKERS
    ]
    assert_same_rows(
        collect_sorted_rows(workbooks.read_workbook_cells(spark, any_dir)), expected
    )


@pytest.mark.parametrize("sheet_name", ["Revised", "Notes"])
def test_reads_cells_from_named_sheet(spark, data_dir, sheet_name):
    expected = [
        (path, row_no, column_name, text, plain_python.number(text))
        for path, sheets in plain_python.read_input_workbooks(data_dir).items()
        for row_no, row in plain_python.parse_sheet_records(sheets.get(sheet_name, {}))[
            1
        ].items()
        for column_name, text in row.items()
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(workbooks.read_named_sheet(spark, data_dir, sheet_name)),
        expected,
    )


def test_audit_matches_reference(spark, any_dir):
    readable_workbooks = plain_python.read_input_workbooks(any_dir)
    files = (
        parquet.read_table(f"{any_dir}/workbooks.parquet")
        .sort_by("file_path")
        .to_pylist()
    )
    expected, first_path_by_content = [], {}
    for file in files:
        path = file["file_path"]
        if path not in readable_workbooks:
            is_input = path.endswith(".xlsx") and "/" not in path
            expected.append(
                (path, "unreadable" if is_input else "ignored", None, None, None)
            )
            continue
        grid = next(iter(readable_workbooks[path].values()))
        data_row_nos = {
            row_no
            for (row_no, _), text in grid.items()
            if text not in plain_python.NULL_MARKERS
        } - {1}
        original_path = first_path_by_content.setdefault(file["file_bytes"], path)
        duplicate_of = original_path if data_row_nos and original_path != path else None
        status = "loaded" if data_row_nos else "empty"
        expected.append(
            (
                path,
                status,
                len(readable_workbooks[path]),
                len(data_row_nos),
                duplicate_of,
            )
        )
    assert_same_rows(
        collect_sorted_rows(workbooks.audit_drop_folder(spark, any_dir)), expected
    )
