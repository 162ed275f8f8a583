"""Filesystem access to source folders from Spark tasks.

Each task opens the files referenced by its own rows. File listings are never collected centrally,
and file names are treated literally, with no glob expansion.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

BUFFER_BYTES = 1 << 20

# Non-retryable errors that affect a single file. All other errors fail the task.
FILE_UNAVAILABLE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)

_MAX_NAME_BYTES = 255
_REDUNDANT_PATH_PATTERN = r"(?<![^/])\./+|(?<=/)/+"


def normalize_path(column: str) -> Column:
    """Remove ``./`` segments and repeated slashes so that equivalent paths compare equal."""
    return F.regexp_replace(column, _REDUNDANT_PATH_PATTERN, "")


def is_safe_relative_path(path: str) -> bool:
    """Return whether ``path`` is a valid relative file path with no directory traversal."""
    segments = re.sub(_REDUNDANT_PATH_PATTERN, "", path).split("/")
    is_valid = "\0" not in path and all(
        len(segment.encode()) <= _MAX_NAME_BYTES for segment in segments
    )
    return is_valid and {"", ".", ".."}.isdisjoint(segments)


def _qualify_location(location: str) -> str:
    """Return a fully qualified location, resolving paths without a scheme as Spark would."""
    if (
        re.match(r"[\w+]+:/", location)
        or (spark := SparkSession.getActiveSession()) is None
    ):
        return location
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


class Folder:
    """A directory tree on a mounted filesystem, HDFS or an object store."""

    def __init__(self, location: str):
        self.location = _qualify_location(str(location))
        if re.match(r"(?!file:)[\w+]+://", self.location):
            self._files, self._base = FileSystem.from_uri(
                re.sub(r"\As3a://", "s3://", self.location)
            )
        else:
            self._files, self._base = LocalFileSystem(), os.path.abspath(
                re.sub(r"\Afile:(//)?", "", self.location)
            )

    @property
    def prefix(self) -> str:
        """The path prefix shared by all files in this folder."""
        return posixpath.join(self._base, "")

    def exists(self) -> bool:
        return self._files.get_file_info(self._base).type == FileType.Directory

    def make(self) -> None:
        self._files.create_dir(self._base)

    def resolve(self, path: str) -> str:
        if not is_safe_relative_path(path):
            raise ValueError(f"{path!r} is not a path inside {self.location}")
        return self.prefix + path

    def size(self, path: str) -> int | None:
        """Return the file's size in bytes, or None if the file is unavailable or the path is unsafe."""
        with suppress(*FILE_UNAVAILABLE_ERRORS):
            if (
                is_safe_relative_path(path)
                and (info := self._files.get_file_info(self.resolve(path))).type
                == FileType.File
            ):
                return info.size
        return None

    def open(self, path: str) -> pa.NativeFile:
        return self._files.open_input_file(self.resolve(path))

    def create(self, path: str) -> pa.NativeFile:
        return self._files.open_output_stream(
            self.resolve(path), compression=None, buffer_size=BUFFER_BYTES
        )

    @contextmanager
    def draft_of(self, path: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to. The file is moved to ``path`` on success and deleted on error."""
        final_path = self.resolve(path)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        self._files.create_dir(posixpath.dirname(final_path))
        try:
            yield temp_path
            self._files.move(self.resolve(temp_path), final_path)
        except BaseException:
            with suppress(OSError):
                self._files.delete_file(self.resolve(temp_path))
            raise


class SourceFolders:
    """The base folders for a manifest's local and remote paths. ``remote`` defaults to ``local``."""

    def __init__(self, local: str, remote: str | None = None):
        self.local = Folder(local)
        self.remote = Folder(remote or local)

    def of(self, is_remote: bool) -> Folder:
        return self.remote if is_remote else self.local
