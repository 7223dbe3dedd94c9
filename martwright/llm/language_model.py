"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are words with A-Z lowercased, identified by a 64-bit key, plus one end token per document.
The network's symbols are the most frequent words, the end token, and groups of all other words
hashed by their first two bytes. Within a group, word probabilities are add-one smoothed corpus
counts with one extra pseudo-count for unseen words, so the model is a proper distribution over the
whole vocabulary.

Training uses local gradient descent with parameter averaging. The training documents are
hash-partitioned into a few phases. In each phase, every task updates the current weights on its own
documents and Spark averages the results, so every training token is used. Only the weights and a
bounded number of counts are collected to the driver; all other counts are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, pmod, when, xxhash64

from martwright.llm.corpus import materialize, select_texts
from martwright.llm.gru import Network, Trainer, log_likelihoods
from martwright.llm.ragged import (
    build_byte_table,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    mix64,
    split_words,
)
from martwright.operators.joins import lookup_join, disable_broadcast

_NUM_TOKEN_GROUPS = 128
_END_TOKEN = 0
_COUNTS_IN_TASKS = 100_000
_TOKENS_PER_BATCH = 3_000_000
_TOKENS_PER_ROW = 32


class Vocabulary(NamedTuple):
    """The most frequent training tokens, plus aggregate statistics for the rest."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    group_symbols: np.ndarray
    masses: np.ndarray
    """Sum of the add-one smoothed token counts for each symbol."""
    tokens: int
    distinct: int

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in `self.keys`."""
        indices = pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()
        in_vocab = indices >= 0
        symbols = np.where(
            in_vocab,
            self.symbols[indices],
            self.group_symbols[keys & _NUM_TOKEN_GROUPS - 1],
        )
        return symbols, self.counts[indices] * in_vocab


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the (key, count) table of all its training tokens."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Network
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        words: int = 1024,
        width: int = 16,
        classes: int = 32,
        phases: int = 3,
    ) -> LanguageModel:
        """Train on `docs` for one epoch. The `words` most frequent words get dedicated symbols."""
        if words > _COUNTS_IN_TASKS:
            raise ValueError(
                f"at most {_COUNTS_IN_TASKS} words can have symbols of their own"
            )
        texts = select_texts(docs)
        partial_counts = texts.mapInArrow(_count_tokens, "key long, count long")
        counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        vocabulary = _build_vocabulary(counts, words)
        network = Network(vocabulary.masses, vocabulary.symbols[0], width, classes)
        weights = network.initial()
        for phase in range(phases):
            phase_texts = texts.where(pmod(xxhash64("doc_id"), lit(phases)) == phase)
            train_fn = partial(
                _train_partition,
                vocabulary=vocabulary,
                network=network,
                weights=weights,
            )
            local_weights = phase_texts.mapInArrow(
                train_fn, "place int, weight float, tokens long"
            )
            weighted_mean = F.sum(col("weight").cast("double") * col("tokens")) / F.sum(
                "tokens"
            )
            averaged = (
                local_weights.groupBy("place")
                .agg(weighted_mean.alias("weight"))
                .toArrow()
            )
            weights = weights.copy()
            weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
        return cls(counts, vocabulary, network, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) rows.

        `score` is the log10 probability of the whole text under this model, and `base_score` is the
        same under an add-one unigram model. `n_known` counts the tokens seen in training, and is 0
        if the model was fitted on an empty corpus. A text without words has only its end token.

        Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
        maximum text, other columns are ignored, and empty input produces empty output.
        """
        vocabulary = self.vocabulary
        score_fn = partial(
            _score_partition,
            vocabulary=vocabulary,
            network=self.network,
            weights=self.weights,
        )
        schema = "doc_id long, n_tokens long, listed double, context double, rare array<long>"
        scored = materialize(select_texts(docs).mapInArrow(score_fn, schema))
        rare_tokens = disable_broadcast(
            scored.select("doc_id", explode("rare").alias("key"))
        )
        # Cast to decimal so that the sum does not depend on row order.
        log_count = F.log10(col("count") + 1).cast("decimal(18, 14)")
        rare_stats = (
            lookup_join(
                rare_tokens,
                self.counts.select("key", log_count.alias("logs")),
                "key",
                "inner",
            )
            .groupBy("doc_id")
            .agg(
                count("*").alias("known"),
                F.sum("logs").cast("double").alias("unlisted"),
            )
        )
        log_count_sum = col("listed") + col("unlisted")
        n_tokens = col("n_tokens")
        score = log_count_sum + col("context")
        log_normalizer = log10(vocabulary.tokens + vocabulary.distinct + 1)
        return (
            scored.withColumn("rare", F.size("rare"))
            .join(rare_stats, "doc_id", "left")
            .fillna(0, ["known", "unlisted"])
            .select(
                "doc_id",
                "n_tokens",
                (n_tokens - col("rare") + col("known")).alias("n_known"),
                lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (log_count_sum - n_tokens * log_normalizer).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / n_tokens).alias("perplexity"),
            )
        )


def _build_vocabulary(counts: DataFrame, words: int) -> Vocabulary:
    """Collect the end token, then the most frequent words, and number symbols by descending mass."""
    is_end = col("key") == _END_TOKEN
    top_words = (
        counts.where(~is_end)
        .orderBy(desc("count"), "key")
        .limit(_COUNTS_IN_TASKS)
        .toArrow()
    )
    group = when(is_end, _NUM_TOKEN_GROUPS).otherwise(
        pmod("key", lit(_NUM_TOKEN_GROUPS))
    )
    n_tokens, n_distinct = np.zeros((2, _NUM_TOKEN_GROUPS + 1), np.int64)
    for group_id, *totals in (
        counts.groupBy(group).agg(F.sum("count"), count("*")).collect()
    ):
        n_tokens[group_id], n_distinct[group_id] = totals

    keys = np.append(_END_TOKEN, top_words["key"].to_numpy())
    key_counts = np.append(n_tokens[_NUM_TOKEN_GROUPS], top_words["count"].to_numpy())
    word_masses = key_counts[: words + 1] + 1
    group_masses = (n_tokens + n_distinct + 1)[:_NUM_TOKEN_GROUPS]
    np.subtract.at(
        group_masses, keys[1 : len(word_masses)] % _NUM_TOKEN_GROUPS, word_masses[1:]
    )
    masses = np.concatenate([word_masses, group_masses])
    order = np.argsort(-masses, kind="stable")
    word_symbols, group_symbols = np.split(
        np.argsort(order).astype(np.int32), [len(word_masses)]
    )
    symbols = np.concatenate(
        [word_symbols, group_symbols[keys[len(word_masses) :] % _NUM_TOKEN_GROUPS]]
    )
    return Vocabulary(
        keys,
        key_counts,
        symbols,
        group_symbols,
        masses[order],
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys, with the group id in the low bits, and each text's start offset."""
    words = split_words(texts, build_byte_table(fold_case=True))
    keys = words.hashes() * _NUM_TOKEN_GROUPS + (
        mix64(words.prefixes(2)) & _NUM_TOKEN_GROUPS - 1
    )
    starts = words.bounds[:-1] + np.arange(len(texts))
    return np.insert(keys.view(np.int64), words.bounds[1:], _END_TOKEN), starts


def _coalesce_batches(
    sized_batches: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[pa.Table]:
    """Combine (size, batch) pairs into tables of bounded total size."""
    buffer, buffered_size = [], 0
    for size, batch in sized_batches:
        buffer.append(batch)
        buffered_size += size
        if buffered_size >= _TOKENS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_arrays = (_tokenize(chunk["text"])[0] for chunk in iter_chunks(batches))
    for table in _coalesce_batches(
        (len(keys), pa.record_batch({"key": keys})) for keys in key_arrays
    ):
        yield pa.record_batch(
            pc.value_counts(table["key"]).flatten(), names=["key", "count"]
        )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Encode each document as its symbols, rare token keys, and summed log10 counts and masses."""
    log_masses = np.log10(vocabulary.masses)
    for chunk in iter_chunks(batches):
        keys, starts = _tokenize(chunk["text"])
        symbols, counts = vocabulary.encode(keys)
        is_rare = counts == 0
        columns = {
            "doc_id": chunk["doc_id"].to_numpy().copy(),
            "symbols": to_list_array(np.append(starts, len(keys)), symbols),
            "rare": to_list_array(
                lengths_to_offsets(np.add.reduceat(is_rare, starts, dtype=int)),
                keys[is_rare],
            ),
            "listed": np.add.reduceat(np.log10(counts + 1), starts),
            "masses": np.add.reduceat(log_masses[symbols], starts),
        }
        yield len(keys) + _TOKENS_PER_ROW * len(chunk), pa.record_batch(columns)


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    network: Network,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    trainer, n_tokens = Trainer(network, weights), 0
    encoded = (
        vocabulary.encode(_tokenize(chunk["text"])[0])[0]
        for chunk in iter_chunks(batches)
    )
    for table in _coalesce_batches(
        (len(symbols), pa.record_batch({"symbol": symbols})) for symbols in encoded
    ):
        trainer.learn(table["symbol"].to_numpy())
        n_tokens += len(table)
    if n_tokens:
        indices = np.arange(len(weights), dtype=np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "weight": trainer.vector,
                "tokens": np.full(len(indices), n_tokens),
            }
        )


def _score_partition(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    network: Network,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute partial document scores. `context` excludes the per-token log10(count + 1) terms."""
    for table in _coalesce_batches(_encode_batches(batches, vocabulary)):
        documents = [symbols.values.to_numpy() for symbols in table["symbols"]]
        symbol_log_probs = log_likelihoods(network, weights, documents) / log(10)
        yield from pa.table(
            {
                "doc_id": table["doc_id"],
                "n_tokens": [len(symbols) for symbols in documents],
                "listed": table["listed"],
                "context": symbol_log_probs - table["masses"].to_numpy(),
                "rare": table["rare"],
            }
        ).to_batches()
