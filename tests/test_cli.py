import pyarrow.parquet as pq
import pytest

from fieldbook.cli import find_jobs, main
from tests.support import read_table_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {"nightly_run", "manifest_import", "stream_job_load"} <= find_jobs().keys()
    assert all(name in help_text for name in find_jobs())


def test_job_accepts_options_and_updates_specified_warehouse(
    small_dir, warehouse, tmp_path
):
    def run_load(output_dir, *options):
        path_args = [
            "--data-dir",
            small_dir,
            "--warehouse",
            warehouse.root,
            "--output",
            str(output_dir),
        ]
        main(["load_new_jobs", *path_args, *options])
        return pq.read_table(output_dir)["job_id"].to_pylist()

    appended_ids = run_load(tmp_path / "first", "--as-of", "now")
    assert set(appended_ids) == {
        row["job_id"] for row in read_table_rows(small_dir, "job_export")
    }
    assert warehouse.table("loaded_jobs").count() == len(
        read_table_rows(small_dir, "loaded_jobs")
    ) + len(appended_ids)
    assert set(run_load(tmp_path / "second", "--lookback-days", "none")) <= {None}


def test_rejects_nonexistent_folder_before_running_job(
    spark, small_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "nightly_run",
                "--data-dir",
                small_dir,
                "--local-folder",
                str(tmp_path / "typo"),
            ]
        )
    assert "there is no folder" in capsys.readouterr().err
