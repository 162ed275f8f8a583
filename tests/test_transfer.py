import pytest
from fieldbook.plans.imports.conversion import workbooks_to_csv
from fieldbook.sources.folders import Folder
from fieldbook.sources.tables import read_table

REFUSED = ["refused"] * 2


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "a").write_text("old")
    folder = Folder(tmp_path)
    with pytest.raises(ConnectionError), folder.draft_of(
        "a"
    ) as staging_path, folder.create(staging_path) as file:
        file.write(b"half")
        raise ConnectionError
    assert read_folder_contents(tmp_path) == {"a": "old"}


def test_folder_rejects_path_traversal_and_invalid_paths(tmp_path):
    (tmp_path / "outside").write_text("x")
    (tmp_path / "in/sub").mkdir(parents=True)
    paths = [
        "../outside",
        str(tmp_path / "outside"),
        "sub/../../outside",
        "",
        "sub",
        "a\0b",
        "x" * 300,
    ]
    assert [Folder(tmp_path / "in").size(path) for path in paths] == [None] * len(paths)
