"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.ragged import (
    build_byte_table,
    iter_chunks,
    split_words,
    hash_windows,
)
from tests.llm.corpora import ascii_lower, words_of


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaaAb\x00é𝔈 \n\x0b\xa0", max_size=40), max_size=8)
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = split_words(
        pa.array(texts, pa.string()), build_byte_table(fold_case=True)
    )
    expected = [words_of(ascii_lower(text)) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), min_size=12, max_size=200), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(words, length):
    hashes = hash_windows(
        split_words(pa.array([" ".join(words)]), build_byte_table()).hashes(), length
    )
    windows = [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]
    hashes = hashes[: len(windows)].tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_chunking_preserves_row_boundaries_and_order():
    batch = pa.record_batch(
        {"n": np.arange(5), "text": ["a" * 900, None, "b" * 5000, "", "c"]}
    )
    assert [chunk["n"].to_pylist() for chunk in iter_chunks([batch], 1000)] == [
        [0],
        [1, 2],
        [3, 4],
    ]
