"""NumPy and Arrow helpers with which a task handles many texts at once."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

_SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Like :func:`owners`, for some positions only."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers in some half-open ranges, one range after another."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, whether one of the half-open ranges holds it. They may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of whole texts. Each holds less than ``max_bytes`` before its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    cuts = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1, append=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise(cuts))


def encode_texts(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_texts(texts: pa.Array, end: bytes = b"") -> tuple[bytes, np.ndarray]:
    """The bytes of all texts, each followed by ``end``, and their offsets."""
    values = encode_texts(texts)
    return end.join([*values, b""]), lengths_to_offsets(
        [len(value) + len(end) for value in values]
    )


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`joined`, for many short values that are not null, without a Python object for each."""
    whole = pc.binary_join(list_array([0, len(values)], values.cast(pa.binary())), b"")[
        0
    ].as_buffer()
    return np.frombuffer(whole, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def dictionary_encode_segments(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct pieces between the offsets, and each piece's place among them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy()


class Words(NamedTuple):
    """The words of some texts. In ``data``, one space follows each of them."""

    data: bytes
    offsets: np.ndarray
    first_words: np.ndarray

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        return dictionary_encode_segments(self.data, self.offsets)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lower-case A to Z and split at ``separators``, which are ASCII characters and include the space."""
    spelling = bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    raw, text_offsets = concat_texts(texts, b" ")
    data = np.frombuffer(raw.translate(spelling), np.uint8)
    wanted = data != _SPACE
    ends = np.flatnonzero(wanted[:-1] & ~wanted[1:]) + 1
    wanted[ends] = True
    data = data[wanted]
    offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    return Words(data.tobytes(), offsets, np.searchsorted(ends, text_offsets))
