import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldbook.llm.suffix_arrays import (
    SuffixArraySearch,
    build_bounded_lcp_array,
    burrows_wheeler,
    build_suffix_array,
)

shards = st.lists(st.lists(st.integers(0, 2), max_size=70), min_size=1, max_size=4).map(
    lambda texts: [
        symbol for sentinel, text in enumerate(texts, 3) for symbol in [*text, sentinel]
    ]
)


@settings(deadline=None)
@given(shards, st.sampled_from([1, 2**58]))
def test_suffixes_are_sorted(symbols, scale):
    assert build_suffix_array(np.array(symbols) * scale).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None, max_examples=300)
@given(shards, st.integers(1, 20))
def test_lcp_array_is_exact_up_to_limit(symbols, limit):
    suffix_array = build_suffix_array(np.array(symbols))
    expected = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    lcp_array = build_bounded_lcp_array(
        burrows_wheeler(np.array(symbols), suffix_array), limit
    )
    assert lcp_array.tolist() == [0, *(min(length, limit) for length in expected)]


@settings(deadline=None, max_examples=300)
@given(shards, st.lists(st.integers(-1, 2), max_size=30), st.integers(1, 40))
def test_search_finds_all_occurrences_of_longest_match(symbols, query, limit):
    search = SuffixArraySearch(np.array(symbols), np.array(query, int))
    matches = search.longest(np.arange(len(query)), np.full(len(query), limit))
    for start, (length, low, high) in enumerate(zip(*matches)):
        match_lengths = [
            len(os.path.commonprefix([query[start:][:limit], symbols[i:]]))
            for i in range(len(symbols))
        ]
        assert length == max(match_lengths)
        assert sorted(search.order[low:high]) == [
            i for i, match_length in enumerate(match_lengths) if match_length == length
        ]
