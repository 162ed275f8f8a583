import hashlib
import itertools
import json
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldbook.llm import bpe
from fieldbook.llm.arrays import lengths_to_offsets
from fieldbook.llm.merges import SHORT_WORD_LENGTH, MergeRules
from fieldbook.llm.queries import document_tokens
from fieldbook.llm.vocabularies import read_tokenizer_file
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_and_check_conflicting_columns,
    numbered,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENS = [
    "".join(letters)
    for size in range(1, 5)
    for letters in itertools.product("ab", repeat=size)
]


def load_reference_tokenizer(name):
    return Tokenizer.from_buffer(read_tokenizer_file(name))


def reference_bpe_merge(word, rules):
    tokens = list(word)
    while candidates := [
        (rules.index(pair), pos)
        for pos, pair in enumerate(itertools.pairwise(tokens))
        if pair in rules
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=20)
        | st.text("ab", min_size=SHORT_WORD_LENGTH - 1),
        max_size=6,
    ),
    st.lists(st.tuples(*[st.sampled_from(TOKENS[:6])] * 2), unique=True),
)
def test_short_and_long_words_merge_by_rank(words, rules):
    merges = MergeRules(
        [tuple(map(TOKENS.index, (left, right, left + right))) for left, right in rules]
    )
    input_ids = np.array([TOKENS.index(letter) for letter in "".join(words)], np.int64)
    merged_ids, offsets = merges.apply(
        input_ids, lengths_to_offsets([len(word) for word in words])
    )
    actual = [
        [TOKENS[token_id] for token_id in merged_ids[start:end]]
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [reference_bpe_merge(word, rules) for word in words]


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_table, plans):
    tokenizer = load_reference_tokenizer(bpe.WORD_TOKENIZER)
    expected = []
    for doc_id, text in sample_table("documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(document_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [bpe.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    texts = [
        "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>",
        "it's I'LL  we've\n\n x\xa0  y ",
        "a" * 100_001,
    ]
    texts += [
        generate_text(0, 3000).replace(" ", ""),
        "".join(map(chr, range(0x3100))),
        "a".join(map(chr, range(0x3100))),
    ]
    rows = numbered(texts) + make_edge_case_rows()
    tokenizer = load_reference_tokenizer(name)
    encoded_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    ).withColumn("ids", bpe.encode("text", name))
    actual = collect_and_check_conflicting_columns(
        encoded_df.withColumn("decoded", bpe.decode("ids", name))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        assert row.decoded == (row.text or "") or name == bpe.WORD_TOKENIZER


@pytest.mark.parametrize("name", [bpe.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_split_only_at_word_boundaries(spark, name):
    latin1_chars = list(map(chr, range(256)))
    fragments = [
        *" \t\n\x85\xa0\u2003\u2028\u3000\u0301\0'sIéß²1.",
        "'LL",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    texts = [
        " ".join(f"{first}{second}a" for second in latin1_chars)
        for first in latin1_chars
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=seed % 12))
        for seed in range(2000)
    ]
    encoded_df = spark.createDataFrame(numbered(texts), DOCUMENTS_SCHEMA).select(
        "text", bpe.encode("text", name)
    )
    tokenizer = load_reference_tokenizer(name)
    assert dict(encoded_df.collect()) == {
        text: tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    }


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [([0, None, 10**6, -1, 1],), (None,), ([],)], "ids array<bigint>"
    )
    assert [row[0] for row in ids_df.select(bpe.decode("ids")).collect()] == [
        '! "',
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = json.loads(read_tokenizer_file(bpe.WORD_TOKENIZER))
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode("text", str(tmp_path / "other.json"))
