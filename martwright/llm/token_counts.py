"""Count byte-pair encoding (BPE) tokens with vectorized merges over arrays of pre-tokens.

Text is split with the normalizer and pre-tokenizer from the tokenizer file. Each task concatenates
a chunk's distinct pre-tokens into one array. In each iteration, every pre-token merges its
lowest-ranked pair, and those with no merges left are dropped. Token strings are never built.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from martwright.llm.corpus import WHITE_SPACE, select_texts
from martwright.llm.ragged import (
    lengths_to_offsets,
    iter_chunks,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_by_size,
)

_CHUNK_BYTES = 4 << 20
_BYTES_PER_BATCH = 200_000
_REMEMBERED_BYTES = 12 << 20
_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens), matching the `tokenizers` library for a BPE .json file.

    No special tokens or padding are added, and a special token in the text counts as one token. A
    null or empty text has no tokens.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    maximum text, other columns are ignored, and empty input returns no rows.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    count_fn = partial(_count_batches, counter=counter)
    return select_texts(docs).mapInArrow(
        count_fn, "doc_id long, n_bytes long, n_tokens long"
    )


class BpeModel:
    """The alphabet and ranked merges of a BPE model."""

    def __init__(self, model: dict) -> None:
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"expected a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        alphabet = {token[0] for token in vocab if token[1:] in ("", suffix)}
        # (mid-word id, end-of-word id) by code point. The last row covers out-of-range code points.
        self._letters = np.full((ord(max(alphabet)) + 2, 2), -1)
        for char in alphabet:
            self._letters[ord(char)] = vocab.get(char, -1), vocab.get(char + suffix, -1)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols left in each non-empty pre-token after all merges."""
        symbols, pre_token_ids = self._spell(pre_tokens)
        counts = np.bincount(pre_token_ids, minlength=len(pre_tokens))
        ranks = self._ranks(symbols, pre_token_ids, np.arange(len(symbols)))
        while len(symbols):
            offsets = run_offsets(pre_token_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            positions = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaa", so merge every other one, starting from the left.
            run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
            positions = positions[concat_ranges(0, run_lengths) % 2 == 0]

            np.subtract.at(counts, pre_token_ids[positions], 1)
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            active[positions + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            pre_token_ids = pre_token_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, pre_token_ids, stale)
        return counts

    def _spell(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol id and pre-token index of each in-vocabulary character."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        is_last = np.zeros(len(code_points), np.int8)
        is_last[np.cumsum(lengths) - 1] = 1
        symbols = self._letters[
            np.minimum(code_points, len(self._letters) - 1), is_last
        ]
        return symbols[symbols >= 0], segment_ids(lengths)[symbols >= 0]

    def _ranks(
        self, symbols: np.ndarray, pre_token_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[positions] << 32 | symbols[next_pos])
        can_merge = (
            (ranks >= 0)
            & (next_pos > positions)
            & (pre_token_ids[next_pos] == pre_token_ids[positions])
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)


class TokenCounter:
    """Pre-tokenizes texts and counts their tokens according to a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges = BpeModel(config["model"])
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        added_tokens = config["added_tokens"]
        unsupported = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
            self._normalizer
        )
        if not self._cutter or any(
            token[option] for token in added_tokens for option in unsupported
        ):
            raise ValueError(
                "expected a pre-tokenizer, and added tokens that match literally"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._drops_space = not set("".join(special_tokens)) & set(WHITE_SPACE) and all(
            self._pre_tokens(f"a{space}b")
            == self._pre_tokens("a") + self._pre_tokens("b")
            for space in WHITE_SPACE
        )

    def units(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into independently countable units.

        Units are words if the tokenizer discards whitespace, and whole texts otherwise.
        """
        if self._drops_space:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    def count(self, units: list[str]) -> np.ndarray:
        """Return the number of tokens in each unit."""
        pre_tokens, offsets, special_counts = [], [0], []
        for unit in units:
            parts = self._special.split(unit)
            for part in parts:
                pre_tokens += self._pre_tokens(part)
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        counts = self._merges.count(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(counts)[offsets]) + special_counts

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self._cutter.pre_tokenize_str(text)]


def _count_batches(
    batches: Iterable[pa.RecordBatch], counter: TokenCounter
) -> Iterator[pa.RecordBatch]:
    """Count tokens per document, reusing unit counts from a size-bounded cache across chunks."""
    cached_units = pa.array([], pa.large_string())
    counts = np.zeros(0, np.int64)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        texts = chunk["text"].fill_null("").cast(pa.large_string())
        units = counter.units(texts)
        encoded = pa.concat_arrays([cached_units, units.flatten()]).dictionary_encode()
        new_units = encoded.dictionary[len(cached_units) :]
        slices = slice_by_size(pc.binary_length(new_units).to_numpy(), _BYTES_PER_BATCH)
        counts = np.concatenate(
            [counts, *(counter.count(new_units[s].to_pylist()) for s in slices)]
        )
        cumulative_counts = lengths_to_offsets(
            counts[encoded.indices[len(cached_units) :].to_numpy()]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(texts),
                "n_tokens": np.diff(cumulative_counts[units.offsets.to_numpy()]),
            }
        )
        cached_units = encoded.dictionary
        if cached_units.nbytes > _REMEMBERED_BYTES:
            cached_units = cached_units[:0]
            counts = counts[:0]
