import random
from unittest import mock

import pytest

from fieldbook.plans.imports import steps
from fieldbook.plans.imports.importer import manifest_import
from fieldbook.sources.cell_formats import is_date_format
from fieldbook.sources.workbooks import CorruptWorkbookError, Workbook, to_dense_rows
from tests.awkward_files import ImportFixtureBuilder
from tests.support import assert_same_rows, write_tables
from tests.workbook_files import build_text_rows_xml, xlsx


def table(workbook):
    return dict(to_dense_rows(workbook.rows()))


def test_reads_all_cell_types_from_active_sheet():
    shared_strings = """<si><t xml:space="preserve"> a&amp;b </t></si>
        <si><r><t>bo</t></r><r><rPr><b/></rPr><t>ld</t></r><rPh><t>hint</t></rPh></si>
        <si><t>x_x000D_y_x005F_x000D__xD83D__xDE00_</t></si>"""
    sheet_data = """<row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3" s="0"/><c r="B3" t="str"><f>""</f><v></v></c></row>
        <row r="5"><c r="B5"><f>1+0.5</f><v>1.50</v></c></row>
        <row><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c><c t="d"><v>2000-01-02T03:04:05.6Z</v></c>
             <c r="AA6" t="inlineStr"><is><t>far</t></is></c><c r="AB6"/></row>"""
    workbook = Workbook(xlsx(sheet_data, shared_strings))
    assert workbook.sheet_name == "R&D"
    assert table(workbook) == {
        2: [" a&b ", "bold", "", "x\ry_x000D_😀"],
        5: ["", "1.50", "", ""],
        6: ["0", "#N/A", "2000-01-02 03:04:06", *[""] * 23, "far"],
    }


@pytest.mark.parametrize(
    "serial, from_1904, text",
    [
        ("36845.6041666666", False, "2000-11-15 14:30:00"),
        ("35383.99999999", True, "2000-11-16 00:00:00"),
        ("59", False, "1900-02-28 00:00:00"),
        ("61", False, "1900-03-01 00:00:00"),
        ("1E+300", False, "1E+300"),
    ],
)
def test_parses_serial_dates_in_1900_and_1904_systems(serial, from_1904, text):
    content = xlsx(
        f'<row><c s="1"><v>{serial}</v></c></row>', formats=[14], from_1904=from_1904
    )
    assert table(Workbook(content)) == {1: [text]}


def test_is_date_format_ignores_letters_in_literals_and_colours():
    assert all(map(is_date_format, [r"yyyy\-mm", "[$-409]d-mmm;@", "[h]:mm", "HH:MM"]))
    assert not any(
        map(
            is_date_format,
            ["General", '0 "days"', r"0\h", "[Red]0.0", "0.00E+00", "@", "[$USD] 0"],
        )
    )


def test_random_corruption_raises_only_corrupt_workbook_error():
    # Fuzz the reader by overwriting random bytes of a valid workbook.
    rng = random.Random(0)
    n_rejected = 0
    valid_content = xlsx(build_text_rows_xml(["ab"]))
    for _ in range(1500):
        content = bytearray(valid_content)
        for _ in range(4):
            content[rng.randrange(min(2600, len(content)))] = rng.randrange(256)
        try:
            table(Workbook(bytes(content)))
        except CorruptWorkbookError:
            n_rejected += 1
    assert n_rejected > 100


@pytest.mark.parametrize(
    "cell",
    [
        '<c t="s"><v>7</v></c>',
        '<c s="x"><v>1</v></c>',
        '<c t="d"><v>noon</v></c>',
        "<c>",
    ],
)
def test_malformed_cells_raise_corrupt_workbook_error(cell):
    with pytest.raises(CorruptWorkbookError):
        table(Workbook(xlsx(f"<row>{cell}</row>")))


def test_internal_reader_error_is_not_reported_as_corruption():
    with mock.patch.object(Workbook, "_cell", side_effect=KeyError), pytest.raises(
        KeyError
    ):
        table(Workbook(xlsx(build_text_rows_xml(["ab"]))))


def test_binary_xls_file_is_logged_as_load_error(spark, tmp_path, warehouse):
    # Synthetic file containing only the xls signature and zero padding.
    builder = ImportFixtureBuilder().send(
        "old.xls", bytes.fromhex("d0cf11e0a1b11ae1") + bytes(504), "timecards", "xls"
    )
    manifest_import(
        spark,
        write_tables(tmp_path / "tables", **builder.tables()),
        warehouse=warehouse,
    )
    assert_same_rows(
        warehouse.table("load_errors").select("file_name", "stage"),
        [("old.xls", "convert")],
    )


def test_partially_corrupt_workbook_yields_no_records(spark, tmp_path):
    # The sheet XML is deliberately malformed after many valid rows.
    builder = ImportFixtureBuilder().send(
        "cut.xlsx",
        xlsx(build_text_rows_xml(["ab"] * 2000) + "<row><c>"),
        "t",
        "xlsx",
        remote=True,
    )
    data_dir = write_tables(tmp_path, **builder.tables())
    for read_records in (steps.workbook_records, steps.remote_records):
        assert_same_rows(read_records(spark, data_dir), [(1, None, None, "unreadable")])


def test_selects_sheet_by_name():
    content = xlsx(build_text_rows_xml(["ab"]))
    assert table(Workbook(content, "R&D")) == {1: ["a", "b"]}
    with pytest.raises(CorruptWorkbookError, match="no sheet Sales"):
        Workbook(content, "Sales")
