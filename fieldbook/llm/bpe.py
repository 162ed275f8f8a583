"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Texts are split into chunks on whitespace, and each distinct chunk is encoded once. The configured normalization and
pre-tokenization are delegated to ``tokenizers`` wherever they depend on its Unicode tables. The ``merges`` module
applies BPE merges on contiguous rank arrays; decoding is implemented here.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldbook.llm.arrays import (
    get_data_and_offsets,
    dictionary_encode_segments,
    concat_texts,
    list_array,
    lengths_to_offsets,
    iter_slices,
    struct_array,
)
from fieldbook.llm.merges import MergeRules
from fieldbook.llm.vocabularies import WordCache, read_tokenizer_file
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"

_SLICE_BYTES = 1 << 21

# Unicode whitespace. A chunk is a whitespace run plus the non-whitespace after it; words never span chunks.
_ASCII_SPACES = b"\t\n\v\f\r "
_OTHER_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_IS_SPACE = bytes(byte in _ASCII_SPACES for byte in range(256))
_SPACE_ENDINGS = [int.from_bytes(chr(code).encode()[-2:]) for code in _OTHER_SPACES]

# Stages of a tokenizer that lowercases and removes whitespace. All Unicode tables agree on printable Latin-1.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STAGES = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN1_PATTERN = r"^[\t-\r -~¡-ÿ]*$"

# Byte-level alphabet: printable bytes map to the same code point; the rest map, in order, to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE}
_CHAR_TO_BYTE |= {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}), 0x100)
}


def _read_tokenizer_config(tokenizer: str) -> bytes:
    """Read a tokenizer file and validate that it is byte-level BPE with no unsupported options."""
    content = read_tokenizer_file(tokenizer)
    config = json.loads(content)
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        config["normalizer"] and token["normalized"] for token in config["added_tokens"]
    ]
    options += ['"add_prefix_space": true' in json.dumps(config["pre_tokenizer"])]
    suffixes = "", model.get("end_of_word_suffix") or ""
    is_byte_bpe = model["type"] == "BPE" and all(
        c + s in model["vocab"] for c in _CHAR_TO_BYTE for s in suffixes
    )
    if any(options) or not is_byte_bpe or decoder["type"] != "ByteLevel":
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    return content


def _has_word_stages(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    return (
        normalizers + config["pre_tokenizer"].get("pretokenizers", []) == _WORD_STAGES
    )


def _pretokenize_latin1(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize Latin-1 chunks as ``_WORD_STAGES`` would. Return the words and per-chunk word offsets."""
    text = pc.binary_join(list_array([0, len(chunks)], chunks), " \0 ")[
        0
    ].as_py() + " \0" * bool(len(chunks))
    words = pa.array(regex.findall(_WORD_PATTERN, text.lower()), pa.binary())
    is_sentinel = pc.equal(words, b"\0").to_numpy(zero_copy_only=False)
    return words.filter(~is_sentinel), np.append(
        0, np.flatnonzero(is_sentinel) - np.arange(len(chunks))
    )


class _Codec:
    """BPE encoder and decoder, instantiated once per task."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            token: token_id.to_bytes(4, "little")
            for token, token_id in added_vocab.items()
        }
        self._find_added = re.compile(
            (
                "|".join(map(re.escape, sorted(added_vocab, reverse=True))) or "(?!)"
            ).encode()
        )
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner, self._final = (
            np.array([vocab[c + s] for c in alphabet]) for s in ("", suffix)
        )
        preprocessor_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._has_word_stages = _has_word_stages(config)
        self._remembered = WordCache()

        self._is_verbatim = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_vocab).items()
        }
        token_bytes = map(
            _token_to_bytes if self._is_verbatim else str.encode, id_to_token.values()
        )
        self._known = pa.array(list(id_to_token), pa.int64())
        self._spellings = pa.array(token_bytes, pa.binary())

    def _library_words(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize arbitrary chunks with ``tokenizers``. Return the word bytes and per-chunk word offsets."""
        pretokenized = [self._split(self._normalize(chunk)) for chunk in chunks]
        words = pa.array(
            [_token_to_bytes(word) for splits in pretokenized for word, _ in splits],
            pa.binary(),
        )
        return words, lengths_to_offsets(list(map(len, pretokenized)))

    def _merge(self, words: pa.Array, chunk_word_offsets: np.ndarray) -> list[bytes]:
        """Apply BPE merges to the words and return the packed token IDs for each chunk."""
        data, offsets = get_data_and_offsets(words)
        initial_ids = self._inner[data]
        initial_ids[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        token_ids, offsets = self._merges.apply(initial_ids, offsets)
        packed_ids = token_ids.astype("<u4").tobytes()
        byte_offsets = 4 * offsets[chunk_word_offsets]
        return [
            packed_ids[start:end]
            for start, end in itertools.pairwise(byte_offsets.tolist())
        ]

    def _pack_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        chunk_texts = pa.array(chunks, pa.binary()).cast(pa.string())
        is_latin1 = pc.and_(
            pc.match_substring_regex(chunk_texts, _LATIN1_PATTERN),
            self._has_word_stages,
        )
        is_latin1 = pc.and_not(
            is_latin1, pc.is_in(chunk_texts, pa.array(list(self._added), pa.string()))
        )
        fallback_chunks = chunk_texts.filter(pc.invert(is_latin1)).to_pylist()
        packed_iters = {
            True: iter(
                self._merge(*_pretokenize_latin1(chunk_texts.filter(is_latin1)))
            ),
            False: map(
                self._added.get,
                fallback_chunks,
                self._merge(*self._library_words(fallback_chunks)),
            ),
        }
        return map(
            next,
            map(packed_iters.get, is_latin1.to_numpy(zero_copy_only=False).tolist()),
        )

    def _chunk_offsets(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return chunk offsets. Each text and whitespace run starts a chunk, and each added token is its own chunk."""
        data = np.frombuffer(raw, np.uint8)
        is_space = np.frombuffer(raw.translate(_IS_SPACE), bool)
        starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[starts] = ~np.isin(
            data[starts - 2].astype(np.int32) << 8 | data[starts - 1], _SPACE_ENDINGS
        )
        is_boundary[text_offsets] = True
        for text_span in itertools.pairwise(text_offsets.tolist()):
            for start, end in map(
                re.Match.span, self._find_added.finditer(raw, *text_span)
            ):
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True
        return np.flatnonzero(is_boundary)

    def pack(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text. Chunks are cached to avoid re-encoding them."""
        raw, text_offsets = concat_texts(texts)
        offsets = self._chunk_offsets(raw, text_offsets)
        unique_chunks, chunk_indices = dictionary_encode_segments(raw, offsets)
        packed_ids = pa.array(
            self._remembered.results(unique_chunks, self._pack_chunks), pa.binary()
        )
        return pc.binary_join(
            list_array(
                np.searchsorted(offsets, text_offsets), packed_ids.take(chunk_indices)
            ),
            b"",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _unpack_token_ids(self.pack(texts))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        vocab_indices = pc.index_in(token_ids.flatten().cast(pa.int64()), self._known)
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        offsets = lengths_to_offsets(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
        tokens = list_array(offsets, self._spellings.take(vocab_indices.drop_null()))
        texts = pc.binary_join(tokens, b"" if self._is_verbatim else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        packed_ids = self.pack(texts)
        return struct_array(
            packed_ids=packed_ids, decoded=self.decode(_unpack_token_ids(packed_ids))
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _unpack_token_ids(packed_ids: pa.Array) -> pa.ListArray:
    data, offsets = get_data_and_offsets(packed_ids)
    return list_array(offsets // 4, data.view("<i4"))


def _apply_codec(
    column: str,
    tokenizer: str,
    method: Callable[[_Codec, pa.Array], pa.Array],
    data_type: str,
) -> Column:
    content = _read_tokenizer_config(tokenizer)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for batch in batches:
            codec = codec or _Codec(content)
            yield from (
                method(codec, batch[row_slice])
                for row_slice in iter_slices(batch, _SLICE_BYTES)
            )

    return F.arrow_udf(process_batches, data_type).asNondeterministic()(
        F.make_valid_utf8(column)
    )


def encode(column: str, tokenizer: str = WORD_TOKENIZER) -> Column:
    """Encode each text as an array of token IDs, without truncation.

    Null or empty text yields an empty array, and invalid UTF-8 is replaced with U+FFFD. Special tokens are not added,
    but any that appear in the text are mapped to their IDs. Rows are encoded independently.
    """
    return _apply_codec(column, tokenizer, _Codec.encode, "array<int>")


def decode(token_ids: str | Column, tokenizer: str = WORD_TOKENIZER) -> Column:
    """Decode each array of token IDs to text, including special tokens.

    Null and unknown IDs are skipped, and a null array yields an empty string. If the tokenizer has no decoder, tokens
    are joined with spaces.
    """
    content = _read_tokenizer_config(tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(content).decode, batches)

    return F.arrow_udf(decode_batches, "string")(token_ids)


def round_trip(column: str, tokenizer: str = WORD_TOKENIZER) -> Column:
    """Run :func:`encode` and :func:`decode` in one pass, returning a struct of ``packed_ids`` and ``decoded``.

    Token IDs are packed as little-endian unsigned 32-bit integers, so a training job can memory-map them directly.
    """
    return _apply_codec(
        column, tokenizer, _Codec.round_trip, "packed_ids binary, decoded string"
    )
