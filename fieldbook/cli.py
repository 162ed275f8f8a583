"""Command-line interface: ``python -m fieldbook JOB --data-dir FOLDER [options]``.

Every public library function that takes a SparkSession and a data directory is exposed as a job.
Its remaining parameters become command-line options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from fieldbook import plans, streaming
from fieldbook.runtime import build_session
from fieldbook.sources.delimited import Dialect
from fieldbook.sources.files import ReadOptions
from fieldbook.sources.folders import Folder, SourceFolders
from fieldbook.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]


def clock(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def number_or_none(text: str) -> int | None:
    return None if text == "none" else int(text)


# argparse settings for each option, keyed by the parameter's type annotation.
_OPTIONS = {
    "datetime": {"type": clock, "metavar": "TIME|now"},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "int": {"type": int},
    "int | None": {"type": number_or_none, "metavar": "N|none"},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "str": {},
    "str | None": {},
}


def find_jobs() -> dict[str, Job]:
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _has_job_signature(inspect.signature(function))
    }


def _has_job_signature(signature: inspect.Signature) -> bool:
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder or warehouse that holds the tables",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "warehouse":
            parser.add_argument(
                "--warehouse",
                help="the folder of the tables to change (default: scratch copies)",
            )
        elif name == "folders":
            for folder_type, default in (
                ("local", "the table landing_files"),
                ("remote", "the local folder"),
            ):
                help_text = f"the base of {folder_type} paths (default: {default})"
                parser.add_argument(f"--{folder_type}-folder", help=help_text)
        elif name == "options":
            parser.add_argument(
                "--sep",
                default=",",
                help="what separates the cells of CSV files (default: a comma)",
            )
            parser.add_argument(
                "--encoding",
                default="utf-8",
                help="that of the CSV files (default: %(default)s)",
            )
            parser.add_argument(
                "--header",
                default=True,
                help="whether files start with one",
                **_OPTIONS["bool"],
            )
            parser.add_argument(
                "--sheet",
                help="the sheet to read in each workbook (default: the active one)",
            )
        elif parameter.annotation in _OPTIONS:
            flag = f"--{name.replace('_', '-')}"
            default = "now" if name == "as_of" else parameter.default
            parser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_OPTIONS[parameter.annotation],
            )


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="fieldbook", description="Run one of the back office's data jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = re.sub(":func:|`", "", inspect.getdoc(job))
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    local_dir = options.pop("local_folder", None)
    remote_dir = options.pop("remote_folder", None)
    if remote_dir and not local_dir:
        parser.error("--remote-folder needs --local-folder")
    spark = build_session()
    # Fail fast on a mistyped path; otherwise an import would record every file as missing.
    for path in filter(None, (local_dir, remote_dir)):
        if not Folder(path).exists():
            parser.error(f"there is no folder at {path}")
    if local_dir:
        options["folders"] = SourceFolders(local_dir, remote_dir)
    if "sep" in options:
        dialect = Dialect(options.pop("sep"), options.pop("encoding"))
        options["options"] = ReadOptions(
            dialect, options.pop("header"), options.pop("sheet")
        )
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
