"""Tests for repeated span detection and removal against a brute-force reference."""

import random
from collections import Counter

import pytest

from martwright.llm import queries
from martwright.llm.blocks import BlockShuffler
from martwright.llm.substrings import remove_repeated_spans, find_repeated_spans
from martwright.operators.frames import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    words_of,
)
from tests.support import (
    assert_same_result,
    make_df,
    count_shuffled_rows,
    collect_rows,
    measure_shuffles,
)


def word_ngrams(text, length):
    words = words_of(text)
    return [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]


def assert_removal_matches_reference(result_df, texts, length):
    actual, seen = collect_by_id(result_df), set()
    assert actual.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = words_of(text), set()
        for start, ngram in enumerate(word_ngrams(text, length)):
            if ngram in seen:
                removed_positions.update(range(start, start + length))
            seen.add(ngram)
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert {n for span in row.spans for n in range(*span)} == removed_positions


def test_preserves_first_occurrence_and_surrounding_whitespace(spark):
    passage = random_text(20, 1)
    texts = [
        f"a {passage}",
        f" b\n\n{passage} c\td",
        passage.rpartition(" ")[0],
        passage.upper(),
    ]
    actual = collect_by_id(remove_repeated_spans(make_documents(spark, texts)))
    assert [actual[n].text for n in range(4)] == [texts[0], " b\n\nc\td", *texts[2:]]


@pytest.mark.parametrize(
    ("length", "first_length", "fan_out"), [(9, 2, 4096), (7, 7, 3)]
)
def test_removal_matches_reference_with_small_vocabulary(
    spark, monkeypatch, length, first_length, fan_out
):
    monkeypatch.setattr("martwright.llm.blocks._FAN_OUT", fan_out)
    rng = random.Random(length)
    texts = {n: random_text(rng.randrange(90), n, vocabulary=3) for n in range(-20, 40)}
    result_df = remove_repeated_spans(
        make_documents(spark, texts), length, first_length
    )
    assert_removal_matches_reference(result_df, texts, length)


def test_doubles_ngram_length_until_no_repeats_remain(spark):
    shared_words = random_text(40, 1).split()
    texts = [
        " ".join(shared_words),
        f"a {' '.join(shared_words)} b",
        " ".join(shared_words[3:12]),
        random_text(50, 2),
    ]
    expected = set()
    for length in (8, 16, 32, 64):
        counts = Counter(ngram for text in texts for ngram in word_ngrams(text, length))
        for doc_id, text in enumerate(texts):
            starts = (
                n
                for n, ngram in enumerate(word_ngrams(text, length))
                if counts[ngram] > 1
            )
            expected |= {(doc_id, length, start) for start in starts}
    actual = find_repeated_spans(
        make_documents(spark, texts), length=8, first_length=4
    ).collect()
    assert expected == {
        (doc_id, length, start)
        for doc_id, length, spans in actual
        for span in spans
        for start in range(span.start, span.end - length + 1)
    }


def test_retried_task_emits_same_blocks_regardless_of_row_order(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    blocks_by_attempt = []
    original_deliver = BlockShuffler.deliver

    def spy_deliver(shuffler, blocks_df):
        blocks_by_attempt[-1].append(collect_rows(blocks_df))
        return original_deliver(shuffler, blocks_df)

    monkeypatch.setattr(BlockShuffler, "deliver", spy_deliver)
    for order in ([0, 1, 2, 3], [0, 2, 1, 3]):
        blocks_by_attempt.append([])
        docs = make_df(
            spark,
            "doc_id long, text string",
            [(n, random_text(9, n % 2)) for n in order],
        )
        remove_repeated_spans(docs.coalesce(1), length=5)
    first_attempt, second_attempt = (
        outbound_blocks for outbound_blocks, _ in blocks_by_attempt
    )
    assert first_attempt == second_attempt


def test_texts_without_repeats_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = {n: random_text(30, n % 18) for n in range(20)}
    result_df = remove_repeated_spans(stage(make_documents(spark, texts)))
    assert count_shuffled_rows(measure_shuffles(result_df), "text") == 2
    assert_removal_matches_reference(result_df, texts, 20)


def test_document_bitmap_collisions_do_not_affect_spans(spark, monkeypatch):
    monkeypatch.setattr("martwright.llm.substrings._DOCUMENT_BITS", 3)
    texts = {n: random_text(30, n % 11) for n in range(-6, 6)}
    assert_removal_matches_reference(
        remove_repeated_spans(make_documents(spark, texts)), texts, 20
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    result_df = remove_repeated_spans(odd_docs)
    assert_removal_matches_reference(result_df, EDGE_CASE_TEXTS, 20)
    assert collect_by_id(result_df)[-1].text is None
    assert_removal_matches_reference(
        remove_repeated_spans(make_documents(spark, ["a b"])), {0: "a b"}, 20
    )
    assert remove_repeated_spans(no_docs).collect() == []


def test_job_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(queries.REPEATED_PASSAGES_SQL)
    assert_same_result(queries.repeated_passages(spark, sample_dir), expected)
