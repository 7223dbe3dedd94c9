"""Quality filters with cutoffs calibrated to bound the false rejection rate.

All rules share a fixed grid of strictness levels. The grid is not fitted to the data, so every
labelled document can be used as holdout data. For each stratum and level, an exact binomial test
checks whether the fraction of good documents rejected exceeds the allowed risk. Levels are tested
in a fixed sequence from lenient to strict, with a Bonferroni correction across strata. Any level
that passes can then be selected; see Angelopoulos et al., "Learn then Test", 2021.

Implemented entirely with built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    octet_length,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    WORD_PATTERN,
    matches,
    record,
    materialize,
    text_or_empty,
    select_texts,
    bind_once,
)
from martwright.operators.joins import lookup_join

NUM_LEVELS = 24
_NGRAM_SIZE = 3
_LOW_32_BITS_MASK = (1 << 32) - 1


class QualityRule(NamedTuple):
    """Rejects a document if a SQL expression over its quality metrics exceeds a cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a zero-based level, interpolated on a log scale."""
        return self.lenient * F.pow(
            self.strict / self.lenient, level / (NUM_LEVELS - 1)
        )

    def rejects(self, level: Column) -> Column:
        """Return whether the document fails at `level`; false if the level or signal is null."""
        return coalesce(expr(self.signal) > self.cutoff(level), lit(False))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.1),
    QualityRule("exclamations", "try_divide(n_exclamations, n_words)", 2.0, 0.1),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.25),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 40.0, 12.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.5),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return each document's quality metrics along with `level`, `failed_rules` and `kept`.

    With the given confidence, simultaneously across all strata, the rules reject at most a fraction
    `risk` of the good documents that pass the base rules. See `calibrate_cutoffs` for how labels
    and small strata are handled. If no guarantee is possible for a stratum, `level` is null and
    only the base rules apply.
    """
    metrics_df = materialize(compute_quality_metrics(docs, stratum))
    levels_df = materialize(
        calibrate_cutoffs(metrics_df, labels, risk, confidence, rules)
    )
    join_key = struct("stratum").alias("known_as")
    joined_df = lookup_join(
        metrics_df.select("*", join_key),
        levels_df.select(join_key, "level"),
        "known_as",
    )
    failed = array_compact(
        array(*(when(r.rejects(col("level")), r.name) for r in rules))
    )
    is_kept = (~col("base_failed") & (size(failed) == 0)).alias("kept")
    return joined_df.select(
        *metrics_df.columns, "level", failed.alias("failed_rules"), is_kept
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute per-document counts, along with `stratum` and the `base_failed` flag.

    `n_lines` and `n_dup_lines` only count lines that contain a word. `n_repeat_words` counts the
    words covered by trigrams that occur more than once in the text. The base rules reject documents
    with fewer than 50 words (including null or empty texts) or with more than half of their words
    repeated. Null is treated as its own stratum.

    Texts are never truncated. Rows with a null doc_id are dropped, and duplicate doc_ids are
    deduplicated by keeping the maximum text. Other columns are ignored, and empty input returns
    no rows.
    """
    text = text_or_empty()

    def compute_word_metrics(words: Column) -> Column:
        return record(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_repeat_words=_count_repeated_ngram_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        distinct_count = size(array_distinct(lines))
        return record(n_lines=size(lines), n_dup_lines=size(lines) - distinct_count)

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    exclamation_count = octet_length(text) - octet_length(replace(text, lit("!")))
    metrics_df = select_texts(
        docs, col(stratum).cast("string").alias("stratum")
    ).select(
        "doc_id",
        "stratum",
        inline(transform(array(matches(text, WORD_PATTERN)), compute_word_metrics)),
        inline(transform(array(lines), compute_line_metrics)),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        exclamation_count.alias("n_exclamations"),
    )
    metrics_df = metrics_df.withColumns(
        {name: col(name).cast("long") for name in metrics_df.columns[2:]}
    )
    return metrics_df.withColumn(
        "base_failed", expr("n_words < 50 OR 2 * n_repeat_words > n_words")
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Select a strictness level for each stratum where the risk bound can be guaranteed.

    Returns the columns (stratum, pooled, level, good, lost, p_value, cutoffs).

    `labels` has the columns `doc_id` and `quality` (1 for good, 0 for bad). Null labels are
    ignored, and a document with conflicting labels counts as good. Strata with too few good labels
    to pass any test are `pooled` and share a single guarantee. Among the passing levels, the one
    that maximizes bad rejections minus good rejections is selected; ties go to the median level.
    """
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("is_good")).dropna()
    )
    levels = sequence(lit(0), lit(NUM_LEVELS - 1))
    passed_levels = F.filter(
        levels, lambda level: ~array_max(array(*(r.rejects(level) for r in rules)))
    )
    counts_df = materialize(
        metrics_df.where(~col("base_failed"))
        .join(doc_labels_df, "doc_id")
        .groupBy("stratum", size(passed_levels).alias("fails_from"))
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    alpha = (1 - confidence) / max(counts_df.select("stratum").distinct().count(), 1)
    is_pooled = F.sum("good").over(Window.partitionBy("stratum")) < ceil(
        log(alpha) / log(1 - risk)
    )
    group_key = struct(
        is_pooled.alias("pooled"), when(~is_pooled, col("stratum")).alias("stratum")
    )
    counts_df = counts_df.withColumn("family", group_key)

    is_rejected = (col("fails_from") <= col("level")).cast("int")
    tests_df = (
        counts_df.withColumn("level", explode(levels))
        .groupBy("family", "level")
        .agg(
            F.sum("good").alias("good"),
            F.sum(is_rejected * col("good")).alias("lost"),
            F.sum(is_rejected * (col("bad") - col("good"))).alias("gain"),
        )
        .withColumn("p_value", binomial_cdf(col("lost"), col("good"), risk))
    )
    test_result = struct("level", "good", "lost", "p_value")
    # False rejections never decrease with the level, so all passing levels precede the first failure.
    best_df = (
        tests_df.where(col("p_value") <= alpha)
        .withColumn("most", F.max("gain").over(Window.partitionBy("family")))
        .where("gain = most")
        .groupBy("family")
        .agg(sort_array(collect_list(test_result)).alias("tied"))
        .select(
            "family", expr("tied[cast((size(tied) - 1) / 2 AS int)]").alias("chosen")
        )
    )
    cutoffs = struct(
        *(rule.cutoff(col("chosen.level")).alias(rule.name) for rule in rules)
    )
    strata_df = lookup_join(
        counts_df.select("stratum", "family").distinct(), best_df, "family", "inner"
    )
    return strata_df.select(
        "stratum", "family.pooled", "chosen.*", cutoffs.alias("cutoffs")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= successes) by summing the terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        abs_diff = F.abs(log_pmf - acc["so_far"])
        return record(
            term=log_pmf,
            so_far=greatest(log_pmf, acc["so_far"]) + log1p(exp(-abs_diff)),
        )

    log_pmf_zero = trials * log(1 - probability)
    k_values = F.filter(sequence(lit(0), successes), lambda k: k > 0)
    return exp(
        aggregate(k_values, record(term=log_pmf_zero, so_far=log_pmf_zero), add_term)[
            "so_far"
        ]
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting by hash finds candidates cheaply; sorting those by text rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return record(text=concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(lit(_NGRAM_SIZE), gap)
        )

    start_words = F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0)))
    candidates = _filter_duplicates_by_key(
        transform(start_words, pack_hash_and_start), lambda item: shiftright(item, 32)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda item: item["text"]
    )
    return bind_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(get(sorted_items, i - 1))
            next_key = key(get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_adjacent_duplicates)
