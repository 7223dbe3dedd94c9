"""Tests for token counts, using the `tokenizers` library as the reference."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import queries, token_counts
from martwright.llm.token_counts import BpeModel, TokenCounter, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 ́Σİß'.1aa",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
).map("".join)


def tokenizer_file(name="word_bpe_49k"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json")


@cache
def load_counter_and_tokenizer(name="word_bpe_49k"):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_counts(texts):
    return sorted(
        (
            doc_id,
            len(text.encode()),
            len(load_counter_and_tokenizer()[1].encode(text, add_special_tokens=False)),
        )
        for doc_id, raw_text in texts.items()
        for text in [raw_text or ""]
    )


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
@settings(deadline=None, max_examples=300)
@given(text=TEXTS)
def test_counts_match_reference_tokenizer_for_arbitrary_text(name, text):
    counter, tokenizer = load_counter_and_tokenizer(name)
    units = counter.units(pa.array([text])).flatten().to_pylist()
    assert counter.count(units).sum() == len(
        tokenizer.encode(text, add_special_tokens=False)
    )


def test_bpe_merges_overlapping_pairs_left_to_right():
    vocabulary = {token: n for n, token in enumerate(["a", "b", "aa", "ab"])}
    model = BpeModel({"type": "BPE", "vocab": vocabulary, "merges": ["a a", "a b"]})
    assert model.count(["aaab", "aab", "aaaaa", "b", "?", "a?b"]).tolist() == [
        2,
        2,
        3,
        1,
        0,
        1,
    ]
    with pytest.raises(ValueError, match="BPE"):
        BpeModel({"type": "BPE", "dropout": 0.1})


def test_handles_edge_cases_and_empty_input_with_small_chunks(
    odd_docs, no_docs, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNK_BYTES", 600)
    monkeypatch.setattr(token_counts, "_REMEMBERED_BYTES", 1000)
    assert collect_rows(
        count_tokens(odd_docs, tokenizer_file())
    ) == reference_token_counts(EDGE_CASE_TEXTS)
    assert count_tokens(no_docs, tokenizer_file()).collect() == []


def test_job_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = [(*row, row[2] > 2048) for row in reference_token_counts(sample_texts)]
    assert collect_rows(queries.token_counts(spark, sample_dir)) == expected
