"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, byte n-grams and lexicon class. Learned transition weights model
dependencies between adjacent words, and forward-backward computes per-word language probabilities. Training needs
only document-level labels: code-switched sequences are synthesized from runs of words from different documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.arrays import (
    expand_ranges,
    list_array,
    lengths_to_offsets,
    get_segment_ids_at,
    get_segment_ids,
    split_words,
    struct_array,
)
from fieldbook.llm.crf import forward_backward
from fieldbook.llm.frames import (
    bounded_sample,
    draw,
    map_texts,
    unique_column_name,
    with_struct_fields,
)
from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"

# Training sample limits: number of documents and characters per excerpt.
SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 2000

# A document is rejected if its dominant language accounts for less than this fraction of its words.
MIN_SCORE = 0.4

# Together with the sample limits, these bound the size of the model sent to the tasks.
MAX_LANGUAGES = 256
_FEATURE_BITS = 16

_NGRAM_BYTES = 3
_AFFIX_BYTES = 4
_LEXICON_MIN_COUNT = 3
_LEXICON_PURITY = 0.9

_RUN_WORDS = 32
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 384
_MIN_STEPS = 40
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Divided by the number of languages to get the inference batch size in bytes.
_SLICE_BYTES = 1 << 24

_SPAN_SCHEMA = "struct<lang: string, first_word: bigint, n_words: bigint>"
_PREDICTION_SCHEMA = f"lang_pred string, score double, lang_spans array<{_SPAN_SCHEMA}>"


@dataclass
class LanguageModel:
    """CRF model. ``lexicon_classes`` encodes each lexicon word's dominant language and whether others share the word."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_classes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and their hashed feature ids (columns of ``weights``) for each feature type."""
        for feature_type, (word_ids, values) in enumerate(
            self._raw_features(vocabulary)
        ):
            hashes = (
                values.astype(np.uint64) | np.uint64(feature_type << 32)
            ) * _HASH_MULTIPLIER
            yield word_ids, (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    def _raw_features(
        self, vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lexicon_idx = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        yield np.arange(len(vocabulary)), np.append(self.lexicon_classes + 1, 0)[
            lexicon_idx
        ]
        offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
        word_ids = get_segment_ids(offsets)
        buffer = pc.binary_join(list_array([0, len(vocabulary)], vocabulary), "")[
            0
        ].as_buffer()
        data = ngrams = np.frombuffer(buffer, np.uint8).astype(np.uint32)
        for length in range(1, _AFFIX_BYTES + 1):
            if length <= _NGRAM_BYTES:
                valid_starts = np.flatnonzero(
                    word_ids[: len(ngrams)] == word_ids[length - 1 :]
                )
                yield word_ids[valid_starts], ngrams[valid_starts]
            eligible_ids = np.flatnonzero(np.diff(offsets) >= length)
            yield eligible_ids, ngrams[offsets[eligible_ids]]
            yield eligible_ids, ngrams[offsets[eligible_ids + 1] - length]
            ngrams = ngrams[:-1] << 8 | data[length:]

    def infer(
        self, vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :func:`forward_backward` on sequences of ``word_ids``, which index into ``vocabulary``."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        for feature_word_ids, feature_ids in self.features(vocabulary):
            for language, weights in enumerate(self.weights):
                scores[language] += np.bincount(
                    feature_word_ids, weights[feature_ids], len(vocabulary)
                )
        return forward_backward(
            np.ascontiguousarray(scores.T), word_ids, offsets, self.transitions
        )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a lowercase, letters-only vocabulary, the texts' word ids, and per-text word offsets."""
    words = split_words(texts, _SEPARATORS)
    vocabulary, word_ids = words.encoded()
    vocabulary = pc.utf8_lower(
        pc.replace_substring_regex(vocabulary.cast(pa.string()), r"\PL+", "")
    )
    nonempty_idx = np.flatnonzero(
        (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    )
    return (
        vocabulary,
        word_ids[nonempty_idx],
        np.searchsorted(nonempty_idx, words.first_words),
    )


def _build_lexicon(
    word_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent word ids and their classes. Rare words are excluded so that training also sees unknown words."""
    pairs, counts = np.unique(
        word_ids.astype(np.int64) * MAX_LANGUAGES + labels, return_counts=True
    )
    order = np.argsort(-counts, kind="stable")
    pair_word_ids, pair_labels = np.divmod(pairs[order], MAX_LANGUAGES)
    unique_ids, dominant_idx = np.unique(pair_word_ids, return_index=True)
    totals = np.bincount(word_ids)[unique_ids]
    classes = 2 * pair_labels[dominant_idx] + (
        counts[order][dominant_idx] < _LEXICON_PURITY * totals
    )
    return (
        unique_ids[totals >= _LEXICON_MIN_COUNT],
        classes[totals >= _LEXICON_MIN_COUNT],
    )


def _sample_code_switched_sequences(
    doc_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a batch of synthetic code-switched sequences and return their word positions and sequence offsets."""
    starts = rng.integers(doc_offsets[-1], size=_RUNS_PER_STEP)
    ends = starts + rng.integers(1, _RUN_WORDS, size=_RUNS_PER_STEP, endpoint=True)
    ends = np.minimum(ends, doc_offsets[get_segment_ids_at(doc_offsets, starts) + 1])
    return (
        expand_ranges(starts, ends),
        lengths_to_offsets(ends - starts)[::_RUNS_PER_SEQUENCE],
    )


def _compute_gradients(
    model: LanguageModel,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of the conditional log-likelihood as observed minus expected counts."""
    unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
    vocabulary = vocabulary.take(unique_ids)
    marginals, expected_transitions = model.infer(vocabulary, word_ids, offsets)
    residuals = [
        np.bincount(word_ids, (labels == label) - probs)
        for label, probs in enumerate(marginals.T)
    ]
    weight_grad = np.zeros_like(model.weights)
    feature_word_ids, feature_ids = map(
        np.concatenate, zip(*model.features(vocabulary))
    )
    for label, residual in enumerate(residuals):
        weight_grad[label] = np.bincount(
            feature_ids, residual[feature_word_ids], 1 << _FEATURE_BITS
        )
    transition_grad = -expected_transitions
    next_positions = np.delete(np.arange(len(word_ids)), offsets[:-1])
    np.add.at(transition_grad, (labels[next_positions - 1], labels[next_positions]), 1)
    return weight_grad, transition_grad


def _fit(texts: pa.Array, doc_languages: list[str]) -> LanguageModel:
    """Maximize the conditional likelihood with AdaGrad for about one epoch, with a minimum of ``_MIN_STEPS`` steps."""
    languages = sorted(set(doc_languages))
    vocabulary, word_ids, doc_offsets = _tokenize_words(texts)
    labels = np.array([languages.index(lang) for lang in doc_languages], np.int64)[
        get_segment_ids(doc_offsets)
    ]
    lexicon_ids, classes = _build_lexicon(word_ids, labels)
    parameters = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32), np.zeros(
        (len(languages),) * 2
    )
    model = LanguageModel(languages, vocabulary.take(lexicon_ids), classes, *parameters)
    accumulators = [np.ones_like(param) for param in parameters]
    rng = np.random.default_rng(0)
    n_steps = (
        max(_MIN_STEPS, math.ceil(2 * len(word_ids) / (_RUNS_PER_STEP * _RUN_WORDS)))
        if len(word_ids)
        else 0
    )
    for _ in range(n_steps):
        batch_idx, offsets = _sample_code_switched_sequences(doc_offsets, rng)
        gradients = _compute_gradients(
            model, vocabulary, word_ids[batch_idx], labels[batch_idx], offsets
        )
        learning_rates = _LEARNING_RATE, _TRANSITION_LEARNING_RATE
        for param, gradient, accumulator, learning_rate in zip(
            parameters, gradients, accumulators, learning_rates
        ):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return model


def fit_language_model(
    documents: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Train a language identification model on ``text`` and ``lang``, skipping rows where either is null.

    The training sample has at most ``sample_documents`` rows, roughly balanced across languages. Each row contributes
    an excerpt of up to ``sample_chars`` characters at a pseudorandom offset. Sampling is independent of partitioning.
    With no labelled rows, the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = documents.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", F.col("lang").cast("string")
    )
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    rank_scale = F.lit(0)
    for language, count in counts.items():
        rank_scale = F.when(F.col("lang") == language, count * len(counts)).otherwise(
            rank_scale
        )
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - sample_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    excerpt = F.make_valid_utf8(F.col("text").substr(start, F.lit(sample_chars)))
    ranked_df = labelled_df.select(
        excerpt.alias("excerpt"),
        "lang",
        (draw("text", "lang") * rank_scale).alias("place"),
    )
    sample = bounded_sample(ranked_df, F.col("place"), sample_documents)
    return _fit(sample["excerpt"], sample["lang"].to_pylist())


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    vocabulary, word_ids, doc_offsets = _tokenize_words(texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    marginals = (
        model.infer(vocabulary, word_ids, doc_offsets)[0]
        if model.languages
        else np.zeros((len(word_ids), 1))
    )
    n_words = np.diff(doc_offsets)
    doc_idx = get_segment_ids(doc_offsets)
    scores = np.array(
        [np.bincount(doc_idx, probs, len(texts)) for probs in marginals.T]
    ) / np.maximum(n_words, 1)
    labels = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(
        np.diff(doc_idx * len(label_names) + labels, prepend=-1)
    )
    spans = struct_array(
        lang=label_names.take(labels[span_starts]),
        first_word=span_starts - doc_offsets[doc_idx[span_starts]],
        n_words=np.diff(span_starts, append=len(word_ids)),
    )
    return struct_array(
        lang_pred=label_names.take(
            np.where(n_words > 0, scores.argmax(axis=0), len(model.languages))
        ),
        score=scores.max(axis=0).round(6),
        lang_spans=list_array(np.searchsorted(span_starts, doc_offsets), spans),
    )


def _prediction_column(model: LanguageModel) -> Column:
    slice_bytes = _SLICE_BYTES // max(len(model.languages), 4)
    return map_texts(
        F.make_valid_utf8("text"),
        partial(_predict, model),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``. No other column is used, so duplicate rows get identical results.

    Adds ``lang_pred`` (the language with the highest expected word count, ties broken by name), ``score`` (its
    expected fraction of the words) and ``lang_spans`` (runs of words with the same most probable language). Text that
    is null or has no letters gets ``und``, a score of 0 and no spans. A model with no languages predicts ``und`` with
    a score of 0 for every text. Empty input returns no rows.
    """
    return with_struct_fields(documents, _prediction_column(model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text has letters and scores at least ``min_score``, filling null ``lang`` with the prediction.

    If the model has no languages, every row whose text has letters is kept.
    """
    prediction_col = unique_column_name(documents, "prediction")
    prediction = F.col(prediction_col)
    valid_df = documents.withColumn(prediction_col, _prediction_column(model)).where(
        F.size(prediction["lang_spans"]) > 0
    )
    if model.languages:
        valid_df = valid_df.where(prediction["score"] >= min_score)
        valid_df = valid_df.withColumn(
            "lang", F.coalesce("lang", prediction["lang_pred"])
        )
    return valid_df.drop(prediction_col)
