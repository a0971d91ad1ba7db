from datetime import datetime

import pytest

from rowkeep.session import from_records
from rowkeep.sources.files import scan_contents
from rowkeep.sources.layout import WORKBOOK, FileLayout
from rowkeep.sources.sheets import DECODING_ERRORS, read_xlsx
from tests.support.compare import assert_rows
from tests.support.workbooks import (
    ERROR,
    FORMATTED_BLANK_CELL,
    RawCell,
    build_xlsx,
    build_zip,
)


def scan_workbooks(spark, contents, **options):
    files_df = from_records(spark, contents.items(), "file_name STRING, content BINARY")
    return scan_contents(files_df, FileLayout(WORKBOOK, ("id", "name"), **options))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (RawCell("><v>40.0</v>"), "40"),
        (RawCell("><v>-0</v>"), "0"),
        (RawCell("><v>12.300000000000001</v>"), "12.3"),
        (RawCell("><v>1E-7</v>"), "0.0000001"),
        (RawCell("><v>1.5E+20</v>"), "150000000000000000000"),
        (9007199254740993, "9007199254740993"),
        (-9007199254740993, "-9007199254740993"),
        (False, "False"),
        (RawCell('s="1"><v>45352</v>'), "2024-03-01 00:00:00"),
        (RawCell('s="2"><v>45352.9999999</v>'), "2024-03-02 00:00:00"),
        (RawCell('s="3"><v>2.5</v>'), "2.5"),
        (RawCell('t="d"><v>2024-03-01T08:30:00Z</v>'), "2024-03-01 08:30:00"),
        (RawCell("><f>1+1</f><v>2</v>"), "2"),
        (RawCell('t="str"><f>A1</f><v></v>'), ""),
        (
            RawCell(
                't="inlineStr"><is><r><t>in </t></r><r><t>runs</t></r><rPh><t>guide</t></rPh></is>'
            ),
            "in runs",
        ),
        ("a_x000D_b _x005F_x000D_", "a\rb _x000D_"),
        (ERROR, None),
    ],
)
def test_converts_cell_values_to_text(cell, text):
    assert list(read_xlsx(build_xlsx([[cell]]))) == [(1, [text])]


def test_preserves_column_positions_and_skips_blank_rows():
    rows = [[], [None, "b", None, "d", FORMATTED_BLANK_CELL], [FORMATTED_BLANK_CELL]]
    assert list(read_xlsx(build_xlsx(rows))) == [(2, [None, "b", None, "d"])]


def test_rows_and_cells_without_references_use_next_position():
    sheet_xml = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert list(read_xlsx(build_xlsx([], sheet_data=sheet_xml))) == [
        (3, [*[None] * 26, "1", "2"]),
        (4, ["3"]),
    ]


def test_supports_1904_date_system():
    content = build_xlsx(
        [[RawCell('s="1"><v>1</v>')]], book_settings='<workbookPr date1904="1"/>'
    )
    assert list(read_xlsx(content)) == [(1, ["1904-01-02 00:00:00"])]


def test_skip_rows_counts_empty_rows_omitted_from_file(spark):
    content = build_xlsx(
        [
            [],
            ["Title", "wider", "than", "header"],
            [],
            ["NAME", "id"],
            [datetime(2024, 3, 1), 1],
        ]
    )
    assert_rows(
        scan_workbooks(spark, {"a": content}, skip_rows=2).records(),
        [("a", "1", "2024-03-01 00:00:00")],
    )


def test_large_sheet_drops_only_header_and_footer(spark):
    content = build_xlsx(
        [
            ["id"],
            *([number] for number in range(45_000)),
            ["Total"],
            [FORMATTED_BLANK_CELL],
        ]
    )
    scan = scan_workbooks(spark, {"a": content}, skip_rows=-1)
    assert_rows(scan.records(), [(str(number),) for number in range(45_000)], "id")
    assert_rows(scan.report(), [(45_000,)], "records")


def test_reports_faults_for_malformed_workbooks(spark):
    # These synthetic workbooks are intentionally malformed.
    contents = {
        "UNREADABLE": build_xlsx([["id"]])[:-30],
        "UNREADABLE sheet": build_xlsx([], sheet_data="<row"),
        "NO_HEADER": build_xlsx([[FORMATTED_BLANK_CELL]]),
        "BAD_HEADER": build_xlsx([["id", None, "name"]]),
        "LONG_RECORD": build_xlsx([["id"], [1, ERROR]]),
    }
    assert_rows(
        scan_workbooks(spark, contents).report(),
        [(name, name.split()[0]) for name in contents],
        "file_name",
        "fault",
    )


def test_legacy_workbook_formats_are_unreadable(spark):
    # Synthetic stubs that mimic only the container structure of each format.
    contents = {
        "a.xls": bytes.fromhex("d0cf11e0a1b11ae1") + bytes(504),
        "a.xlsb": build_zip({"xl/workbook.bin": b"\x83\x01\x00"}),
        "a.obf": build_zip(
            {
                "mimetype": "application/vnd.oasis.opendocument.spreadsheet",
                "content.xml": "<content/>",
            }
        ),
    }
    assert_rows(
        scan_workbooks(spark, contents).report(), [("UNREADABLE",)] * 3, "fault"
    )


def test_corrupt_workbooks_raise_only_decoding_errors():
    content = build_xlsx([["id"], [1]])
    # Simulate corruption: truncate at every offset and replace each byte with a few different values.
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            *(
                content[:offset] + byte + content[offset + 1 :]
                for byte in (b"\0", b"\x0c", b"\x0e", b"\xff")
            ),
        ):
            try:
                list(read_xlsx(corrupted))
            except DECODING_ERRORS:
                continue
