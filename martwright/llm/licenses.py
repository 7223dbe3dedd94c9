"""Detect license notices using a positional index of their rarest words.

A single pass reduces each file to its license vocabulary words and their positions. These words are
weighted by their inverse document frequency (IDF) in the corpus. A file's highest-IDF words generate
candidates, each a notice and a start position. The notice's postings are then intersected with the
file by relative position, and its key phrases must match exactly. Enough words generate candidates
that every match must contain at least one of them, so there are no false negatives.

The implementation uses only DataFrame functions. Broadcast size is bounded by the notices.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.llm.corpus import (
    ascii_lower,
    matches,
    record,
    materialize,
    text_or_empty,
    select_texts,
)
from martwright.llm.notices import MENTIONS, NOTICES, Notice
from martwright.operators.frames import create_literal_df
from martwright.operators.joins import disable_broadcast

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_EPSILON = 1e-9


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan. Word positions are zero-based."""

    files: DataFrame
    """(doc_id, n_words) for every document."""
    mentions: DataFrame
    """(doc_id, label, start) for every occurrence of a license name."""
    notices: DataFrame
    """(doc_id, label, start, score) for the best match of each label; ties go to the earliest."""

    def summary(self) -> DataFrame:
        """Return (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) rows.

        The base columns describe the mentions. `labels` also includes the notice labels, and `score`
        is the best notice score, or 0. Labels are deduplicated, sorted and comma-separated.
        """
        mention_stats = self.mentions.groupBy("doc_id").agg(
            count("*").alias("n_base"),
            F.min("start").cast("long").alias("first_word"),
            F.max("start").cast("long").alias("last_word"),
            _label_list().alias("base_labels"),
        )
        all_matches = self.notices.unionByName(self.mentions, allowMissingColumns=True)
        label_stats = all_matches.groupBy("doc_id").agg(
            _label_list().alias("labels"), F.max("score").alias("score")
        )
        joined = self.files.join(mention_stats, "doc_id", "left").join(
            label_stats, "doc_id", "left"
        )
        return joined.fillna(
            {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
        )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    mentions: Sequence[Notice] = MENTIONS,
    min_score: float = 0.7,
    slack: int = 2,
) -> LicenseScan:
    """Scan texts for licenses, ignoring ASCII case, punctuation and whitespace.

    A notice's score is the fraction of its IDF weight found within `slack` words of the expected
    position. A mention also counts as a notice, with a score of 1. A null or empty text has no words
    and no labels.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    maximum text, other columns are ignored, and empty input produces empty output.
    """
    spark, notices = docs.sparkSession, [*mentions, *notices]
    vocabulary = sorted({word for notice in notices for word in _tokenize(notice.text)})
    files = materialize(_find_vocabulary_words(select_texts(docs), vocabulary))
    postings = materialize(
        _add_idf_weights(_build_postings(spark, notices), files, min_score)
    )
    rare_postings = postings.where("is_rare")
    rare_words = [
        row["term"] for row in rare_postings.select("term").distinct().collect()
    ]
    candidate_files = files.where(
        exists("found", lambda entry: entry["term"].isin(rare_words))
    )
    words = materialize(candidate_files.select("doc_id", inline("found")))
    phrases = materialize(_find_phrase_positions(words, notices))

    start = (col("at") - col("offset")).alias("start")
    candidates = (
        words.join(broadcast(rare_postings), "term")
        .select("doc_id", "notice", start)
        .distinct()
    )
    scored = _score_candidates(candidates, postings, words.unionByName(phrases), slack)
    verified = scored.where(col("is_intact") & (col("score") >= min_score - _EPSILON))
    best_start = min_by("start", struct(-col("score"), "start")).alias("start")
    mention_labels = [(_phrase_term(notice.text), notice.label) for notice in mentions]
    mention_labels = create_literal_df(
        spark, mention_labels, "term string, label string"
    )
    return LicenseScan(
        files.select("doc_id", "n_words"),
        phrases.join(broadcast(mention_labels), "term").selectExpr(
            "doc_id", "label", "at AS start"
        ),
        verified.groupBy("doc_id", "label").agg(
            best_start, F.max("score").alias("score")
        ),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _phrase_term(phrase: str) -> str:
    """Format a phrase as an index term. Quotes distinguish a one-word phrase from the word itself."""
    return f"'{' '.join(_tokenize(phrase))}'"


def _label_list() -> Column:
    return array_join(sort_array(collect_set("label")), ",")


def _find_vocabulary_words(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return (doc_id, n_words, found), where `found` lists vocabulary words and their positions."""

    def to_entry(word: Column, position: Column) -> Column:
        return when(word.isin(vocabulary), record(term=word, at=position))

    def summarize_words(words: Column) -> Column:
        entries = array_compact(transform(words, to_entry))
        return record(n_words=size(words).cast("long"), found=entries)

    words = matches(ascii_lower(text_or_empty()), _WORD_PATTERN)
    return texts.select("doc_id", inline(transform(array(words), summarize_words)))


def _build_postings(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Build postings of each notice's words and key phrases with their offsets."""
    rows = []
    for notice_id, notice in enumerate(notices):
        words, notice_fields = _tokenize(notice.text), (
            notice_id,
            notice.label,
            len(set(notice.key_phrases)),
        )
        rows += [
            (*notice_fields, word, offset, False) for offset, word in enumerate(words)
        ]
        for phrase in set(notice.key_phrases):
            tokens = _tokenize(phrase)
            offsets = [
                i
                for i in range(len(words))
                if tokens and words[i:][: len(tokens)] == tokens
            ]
            if not offsets:
                raise ValueError(
                    f"the {notice.label} notice lacks its key phrase {phrase!r}"
                )
            rows.append((*notice_fields, _phrase_term(phrase), offsets[0], True))
    schema = (
        "notice int, label string, keys int, term string, offset int, is_key boolean"
    )
    return create_literal_df(spark, rows, schema)


def _add_idf_weights(
    postings: DataFrame, files: DataFrame, min_score: float
) -> DataFrame:
    """Add each word's `share` of its notice's IDF weight and flag words that generate candidates."""
    terms = files.select(explode(array_distinct("found.term")).alias("term"))
    doc_freq = coalesce("count", lit(0))
    idf = when(col("is_key"), 0.0).otherwise(
        log1p((files.count() + 1) / (doc_freq + 1))
    )
    notice_window = Window.partitionBy("notice")
    rarest_first = notice_window.orderBy(desc("share"), "offset", "term")
    preceding_share = F.sum("share").over(rarest_first) - col("share")
    return (
        postings.join(terms.groupBy("term").count(), "term", "left")
        .withColumn("share", idf / F.sum(idf).over(notice_window))
        .withColumn(
            "is_rare",
            ~col("is_key") & (preceding_share <= 1 - min_score + 2 * _EPSILON),
        )
        .drop("count")
    )


def _find_phrase_positions(words: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """Return (doc_id, term, at) for every exact occurrence of a key phrase."""
    phrases = {
        _phrase_term(phrase): _tokenize(phrase)
        for n in notices
        for phrase in n.key_phrases
    }
    rows = [
        (word, phrase, offset, len(tokens))
        for phrase, tokens in phrases.items()
        for offset, word in enumerate(tokens)
    ]
    schema = "term string, phrase string, offset int, length int"
    return (
        words.join(
            broadcast(create_literal_df(words.sparkSession, rows, schema)), "term"
        )
        .groupBy("doc_id", "phrase", "length", (col("at") - col("offset")).alias("at"))
        .count()
        .where("count = length")
        .select("doc_id", col("phrase").alias("term"), "at")
    )


def _score_candidates(
    candidates: DataFrame, postings: DataFrame, terms: DataFrame, slack: int
) -> DataFrame:
    """Score each candidate (doc_id, notice, start) and check that all its key phrases match."""
    expected_pos = col("start") + col("offset")
    expected = candidates.join(broadcast(postings), "notice")
    expected = expected.withColumn(
        "at", explode(sequence(expected_pos - slack, expected_pos + slack))
    )
    return (
        disable_broadcast(expected)
        .join(terms, ["doc_id", "term", "at"], "left_semi")
        .drop("at")
        .distinct()
        .groupBy("doc_id", "notice", "label", "keys", "start")
        .agg(
            least(F.round(F.sum("share"), 12), lit(1.0)).alias("score"),
            (count_if("is_key") == col("keys")).alias("is_intact"),
        )
        .withColumn("start", greatest("start", lit(0)))
    )
