"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every occurrence of a vocabulary piece. The Viterbi algorithm then tracks the best score
and the piece count of the best path at each position, so no path is stored or backtracked. Texts are split into *words*
at boundaries that no piece can span, and each distinct word is counted once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldbook.llm.arrays import (
    dictionary_encode_segments,
    concat_texts,
    lengths_to_offsets,
    iter_slices,
)
from fieldbook.llm.vocabularies import WordCache, read_tokenizer_file
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

PIECE_MODEL = "piece_bpe_32k.model"

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 1 << 21


def _build_boundary_table(pieces: list[bytes], byte_fallback: bool) -> np.ndarray:
    """Build a lookup table marking the byte pairs that are split in every segmentation."""
    is_boundary = np.ones((256, 256), bool)
    if not byte_fallback:
        # Adjacent unknown characters are merged, so one side must be known. A single byte only shows that for ASCII.
        is_known = np.isin(
            np.arange(256), [piece[0] for piece in pieces if len(piece) == 1]
        )
        is_boundary = is_known[:, None] | is_known
    is_boundary[:, 0x80:0xC0] = False
    piece_bytes = np.frombuffer(b"\xff".join(pieces), np.uint8)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    return is_boundary.ravel()


class UnigramCounter:
    """Counts the pieces in the best segmentation of normalised text.

    Ties are broken as in the tokenizer: among the best-scoring paths to a position, the one whose last piece starts
    earliest is chosen. An out-of-vocabulary character can always be consumed as unknown. With ``byte_fallback`` it
    counts as one token per byte; otherwise a run of unknown characters counts as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._is_cut = _build_boundary_table(
            [piece.encode() for piece in scores], byte_fallback
        )
        self._remembered = WordCache()

    def count(self, text: str) -> int:
        return int(self.count_each(pa.array([text]))[0])

    def count_each(self, texts: pa.Array) -> np.ndarray:
        raw, text_offsets = concat_texts(texts)
        data = np.frombuffer(raw, np.uint8)
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        distinct_words, word_ids = dictionary_encode_segments(raw, word_offsets)
        counts = self._remembered.results(
            distinct_words,
            lambda uncached: map(self._count_whole, map(bytes.decode, uncached)),
        )
        return np.diff(
            lengths_to_offsets(np.array(counts, np.int64)[word_ids])[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Iterate over matches as ``(last_index, (length, score, n_tokens))``, ordered by end and then by start.

        ``n_tokens`` is 0 for an unknown character without byte fallback.
        """
        if self._characters.issuperset(text):
            return self._automaton.iter(text)
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for index, character in enumerate(text)
            if character not in self._scores
        )
        return heapq.merge(
            self._automaton.iter(text), unknown_matches, key=lambda match: match[0]
        )

    def _count_whole(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        last_piece_tokens = [1] * (len(text) + 1)
        for last_index, (length, score, n_tokens) in self._matches(text):
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], last_piece_tokens[end] = path_score, n_tokens
                counts[end] = counts[start] + (n_tokens or last_piece_tokens[start] > 0)
        return counts[-1]


def build_unigram_counter(model: SentencePieceProcessor) -> UnigramCounter:
    """Build a counter from the normal (non-special) pieces of a SentencePiece model and their scores."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    return UnigramCounter(
        scores, byte_fallback=model.is_byte(model.piece_to_id("<0x00>"))
    )


def count_tokens(column: str, model_path: str = PIECE_MODEL) -> Column:
    """Count the tokens in the best unigram segmentation of each full text, after the model's normalisation.

    ``model_path`` is a SentencePiece file. Its scores are summed in double precision regardless of the model type, so
    for a BPE model the count only approximates the result of applying its merges.

    Null or empty text has 0 tokens, and invalid UTF-8 is treated as U+FFFD. Each row is counted independently.
    """
    model_bytes = read_tokenizer_file(model_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_bytes)
        counter = None
        for texts in (
            batch[part].to_pylist()
            for batch in batches
            for part in iter_slices(batch, _SLICE_BYTES)
        ):
            counter = counter or build_unigram_counter(processor)
            yield pa.array(
                counter.count_each(
                    pa.array([processor.normalize(text or "") for text in texts])
                )
            )

    return F.arrow_udf(count_batch_tokens, "bigint").asNondeterministic()(
        F.make_valid_utf8(column)
    )
