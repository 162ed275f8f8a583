"""Putting files into folders from tasks. A file gets its name only when it is whole, so tasks may be repeated."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

from fieldbook.operators.tasks import flat_map, force_evaluation, spread
from fieldbook.runtime import new_scratch_path, register_module_by_value
from fieldbook.sources.folders import (
    BUFFER_BYTES,
    FILE_UNAVAILABLE_ERRORS,
    Folder,
    SourceFolders,
    is_safe_relative_path,
)

register_module_by_value(__name__)


def write_landing_files(
    landing_files: DataFrame, location: str | None = None
) -> SourceFolders:
    """Write each row's ``content`` to its ``path`` below ``location``, by default a scratch folder."""
    folders = SourceFolders(
        location or new_scratch_path(landing_files.sparkSession, "landing")
    )

    def write(path: str, content: bytes) -> Iterator[tuple]:
        with folders.local.draft_of(path) as draft, folders.local.create(draft) as file:
            file.write(content)
        yield (path,)

    force_evaluation(
        flat_map(
            spread(landing_files.select("path", "content"), "path"),
            write,
            "path string",
        )
    )
    return folders


def _fingerprint(
    folder: Folder, path: str, copy: pa.NativeFile | None = None
) -> tuple[int, str]:
    """A file's size and SHA-256 digest. Its bytes also go to ``copy``, if there is one."""
    digest = hashlib.sha256()
    with folder.open(path) as file:
        while chunk := file.read(BUFFER_BYTES):
            digest.update(chunk)
            if copy is not None:
                copy.write(chunk)
        return file.tell(), digest.hexdigest()


def compute_file_digests(entries: DataFrame, folders: SourceFolders) -> DataFrame:
    """The ``sha256`` of each entry's source file, unless that has gone."""

    def digest(import_id: int, is_remote: bool, source_path: str) -> Iterator[tuple]:
        with suppress(*FILE_UNAVAILABLE_ERRORS):
            yield import_id, _fingerprint(folders.of(is_remote), source_path)[1]

    files = spread(entries.select("import_id", "is_remote", "source_path"), "import_id")
    return flat_map(files, digest, "import_id bigint, sha256 string")


def _copy_and_verify(
    folders: SourceFolders, source_path: str, local_path: str
) -> tuple[int, str]:
    with folders.local.draft_of(local_path) as draft:
        with folders.local.create(draft) as file:
            fingerprint = _fingerprint(folders.remote, source_path, file)
        if _fingerprint(folders.local, draft) != fingerprint:
            raise OSError(f"the copy of {source_path} differs from the original")
    return fingerprint


def fetch(files: DataFrame, folders: SourceFolders) -> DataFrame:
    """Read each remote ``source_path`` and, if the row ``stays``, put a copy at its ``local_path``.

    A copy gets its name only after it has been read back and found equal. The ``status`` is
    ``fetched``, or ``refused`` if either path may not be used.
    """

    def copy(
        import_id: int, source_path: str, local_path: str, stays: bool
    ) -> Iterator[tuple]:
        try:
            if not is_safe_relative_path(local_path):
                yield import_id, "refused"
            elif stays:
                yield import_id, "fetched", *_copy_and_verify(
                    folders, source_path, local_path
                )
            else:
                yield import_id, "fetched", *_fingerprint(folders.remote, source_path)
        except FILE_UNAVAILABLE_ERRORS:
            yield import_id, "refused"

    copies = spread(
        files.select("import_id", "source_path", "local_path", "stays"), "import_id"
    )
    return flat_map(
        copies, copy, "import_id bigint, status string, n_bytes bigint, sha256 string"
    )
