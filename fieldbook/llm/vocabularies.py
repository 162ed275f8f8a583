"""Read tokenizer files and cache results for frequent words."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Tokenizer files are shipped with every task, so reject any larger than this.
MAX_FILE_BYTES = 1 << 26

_MAX_CACHE_BYTES = 20_000_000
_BYTES_PER_ENTRY = 10


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the submitting machine. Relative paths resolve against ``TOKENIZER_DIR``, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is larger than {MAX_FILE_BYTES} bytes")
    return file.read_bytes()


class WordCache:
    """Caches the per-word results of a batch function. The cache is cleared once it reaches its size limit."""

    def __init__(self):
        self._results, self._size = {}, 0

    def results(
        self, distinct_words: pa.Array, compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        if self._size >= _MAX_CACHE_BYTES:
            self._results, self._size = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        uncached = list(itertools.filterfalse(self._results.__contains__, words))
        self._results.update(zip(uncached, compute(uncached)))
        self._size += sum(map(len, uncached)) + _BYTES_PER_ENTRY * len(uncached)
        return list(map(self._results.__getitem__, words))
