import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.plans.imports import file_checks, steps
from fieldbook.plans.imports.importer import manifest_import
from fieldbook.sources.delimited import (
    Dialect,
    split_at_row_boundaries,
    write_csv_files,
)
from fieldbook.sources.files import ReadOptions, read_rows
from fieldbook.sources.folders import Folder, SourceFolders
from tests.awkward_files import ImportFixtureBuilder
from tests.import_model import csv_rows
from tests.support import assert_same_rows, write_tables

# Synthetic fragments that, concatenated at random, produce every kind of malformed CSV.
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    " ",
    "\\",
    "😀",
    "\0",
]


@pytest.fixture(scope="module")
def parse(spark, tmp_path_factory):
    """Return a function that writes the given contents to files and returns each file's parsed rows."""

    def parse_files(*contents, **options):
        source_dir = tmp_path_factory.mktemp("files")
        for import_id, content in enumerate(contents):
            (source_dir / str(import_id)).write_bytes(content)
        manifest_df = make_manifest_entries(spark, len(contents))
        rows = sorted(
            read_rows(
                manifest_df, SourceFolders(source_dir), ReadOptions(**options)
            ).collect()
        )
        return [
            [row.cells for row in rows if row.import_id == import_id]
            for import_id in range(len(contents))
        ]

    return parse_files


def make_manifest_entries(spark, n_files):
    return spark.range(n_files).selectExpr(
        "id AS import_id",
        "'t' AS target_table",
        "'csv' AS reader",
        "false AS is_remote",
        "string(id) AS source_path",
    )


def test_preserves_cell_text_verbatim(parse):
    content = '\ufeff"h",i\r\n\r\n a ,"b,""c""\r\n\r\nd",\\,007,5" nail\n""\n,'.encode()
    assert parse(content)[0] == [
        ["h", "i"],
        [" a ", 'b,"c"\r\n\r\nd', "\\", "007", '5" nail'],
        [""],
        ["", ""],
    ]


def test_cell_length_is_unlimited(parse):
    assert parse(b'"' + b"x\n" * 2_000_000 + b'"')[0] == [["x\n" * 2_000_000]]


@settings(deadline=None, database=None, max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40), min_size=40, max_size=40
    )
)
def test_reader_matches_reference_parser(parse, files):
    contents = ["".join(fragments).encode() for fragments in files]
    assert parse(*contents) == list(map(csv_rows, contents))


@pytest.mark.parametrize("sep", ";|\t^")
def test_supports_custom_delimiters_and_encodings(parse, sep):
    content = 'a,b;"c;\nd"\né;"€"\n;'.replace(";", sep).encode("cp1252")
    expected = [["a,b", f"c{sep}\nd"], ["é", "€"], ["", ""]]
    assert parse(content, dialect=Dialect(sep, "cp1252"), part_bytes=4) == [expected]


@pytest.mark.parametrize(
    "dialect", [{"sep": '"'}, {"sep": "::"}, {"encoding": "utf-16"}]
)
def test_rejects_invalid_dialects(dialect):
    with pytest.raises(ValueError):
        Dialect(**dialect)


def test_headers_only_reads_long_header_without_data_rows(parse):
    column_name = "x\n" * 5000
    assert parse(
        f'\n\n"{column_name}",b\n'.encode() + b"1,2\n" * 9000, headers_only=True
    ) == [[[column_name, "b"]]]


def test_undecodable_bytes_fail_import_unless_matching_encoding_is_set(
    spark, tmp_path, warehouse
):
    builder = ImportFixtureBuilder().send(
        "a.csv", "h\n1,a,b,1\n2,René,b,1".encode("cp1252"), "managers"
    )
    builder.send("b.csv", "Prénom\n3,a,b,1".encode("cp1252"), "managers")
    builder.send("c.csv", "h\n4,\N{REPLACEMENT CHARACTER},b,1", "managers")
    data_dir = write_tables(tmp_path / "tables", **builder.tables())
    assert [
        row.failed_stage for row in sorted(manifest_import(spark, data_dir).collect())
    ] == ["load", "load", None]
    assert_same_rows(
        file_checks.import_quarantine(spark, data_dir),
        [(1, 2, 0, None, "encoding", None)],
    )
    manifest_import(
        spark,
        data_dir,
        warehouse=warehouse,
        options=ReadOptions(Dialect(encoding="cp1252")),
    )
    assert warehouse.table("managers").where("mgr_id = 2").first().first_name == "René"


def test_scan_supports_explicit_schema_and_headerless_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **ImportFixtureBuilder().send("a.csv", "1,x\n,y\nz", "t").tables()
    )
    records_df = steps.csv_records(
        spark, data_dir, options=ReadOptions(header=False), schema="n int, s string"
    )
    assert_same_rows(
        records_df,
        [(1, 1, 1, "x", None), (1, 2, None, "y", None), (1, 3, None, None, None)],
    )


@pytest.mark.parametrize("part_bytes", [1, 7, 50])
def test_split_reads_match_whole_file_for_any_block_boundary(
    spark, tmp_path, part_bytes
):
    rng = random.Random(part_bytes)
    prefixes = ["", "", "\ufeff", "\n" * 60, "\ufeff\r\n"]
    bodies = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(120))) for _ in range(150)
    ]
    files = [(rng.choice(prefixes) + body).encode() for body in bodies]
    for import_id, content in enumerate(files):
        (tmp_path / str(import_id)).write_bytes(content)
    options = ReadOptions(part_bytes=part_bytes)
    rows = read_rows(
        make_manifest_entries(spark, len(files)), SourceFolders(tmp_path), options
    ).collect()
    rows.sort(key=lambda row: (row.import_id, row.part, row.position))
    expected = [
        (import_id, index == 0, cells)
        for import_id, file in enumerate(files)
        for index, cells in enumerate(csv_rows(file))
    ]
    assert [(row.import_id, row.position == 0, row.cells) for row in rows] == expected
    assert len({(row.import_id, row.part) for row in rows}) > len(files)


def test_file_appended_to_or_deleted_after_listing_does_not_block_other_files(
    spark, tmp_path
):
    for name in "012":
        (tmp_path / name).write_text("header\n")
    rows_df = read_rows(make_manifest_entries(spark, 3), SourceFolders(tmp_path))
    (tmp_path / "0").write_text("header\nhalf a rec")
    (tmp_path / "1").unlink()
    assert {row.import_id: row.problem for row in rows_df.collect()} == {
        0: "missing",
        1: "missing",
        2: None,
    }


def test_large_file_is_not_split_when_probe_fails(spark, tmp_path):
    missing_file_df = make_manifest_entries(spark, 1).selectExpr(
        "*", "1000L AS n_bytes"
    )
    splits_df = split_at_row_boundaries(
        missing_file_df, SourceFolders(tmp_path), block_bytes=100, n_tasks=1
    )
    assert splits_df.select("part", "part_end").collect() == [(0, 1000)]


def test_csv_round_trip_preserves_row_order(spark, tmp_path):
    expected = [[str(position), ' a,"b"\r\n', "", "\\"] for position in range(50)]
    rows = [
        ("in/full.csv", position, cells) for position, cells in enumerate(expected)
    ][::-1] + [("empty.csv", None, None)]
    write_csv_files(
        spark.createDataFrame(rows, "path string, position int, cells array<string>"),
        Folder(tmp_path),
    )
    assert csv_rows((tmp_path / "in/full.csv").read_bytes()) == expected
    assert (tmp_path / "empty.csv").read_bytes() == b""
