"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents.parquet` and, where needed, `labels.parquet` and `benchmark.parquet`.
Jobs that can be expressed in SQL have an equivalent DuckDB query that tests use as a reference.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    sort_array,
)

from martwright.llm.contamination import flag_contaminated, add_long_line_items
from martwright.llm.corpus import WHITE_SPACE, read_table, text_or_empty
from martwright.llm.curriculum import round_robin_weighter, plan_mix
from martwright.llm.language_model import LanguageModel
from martwright.llm.licenses import scan_licenses
from martwright.llm.lines import remove_boilerplate
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.quality import evaluate_quality
from martwright.llm.substrings import remove_repeated_spans
from martwright.llm.surrogates import replace_personal_data
from martwright.llm.token_counts import count_tokens

# High-weight sources dominate early in training; low-weight sources are upweighted towards the end.
SOURCE_WEIGHTS = round_robin_weighter(
    (5, (1.25, 1, 0.75)), (2, (1, 1, 1)), (1, (0.25, 1, 1.75))
)
CONTEXT_TOKENS = 2048
TRIAL_KEY = "a public key for trial runs only"

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED_SQL = """(
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)"""


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its cleaned text."""
    cleaned_df = remove_boilerplate(read_table(spark, folder, "documents"))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


BOILERPLATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n)
                       FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM {_LOWER_CASED_SQL}),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 4], ' ')
                   FOR n IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 1/7 holdout."""
    docs = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scored_df = LanguageModel.fit(docs.where(~is_held_out)).score(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, calibrated per language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    quality_df = evaluate_quality(docs, labels)
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "level", failed_rules
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source target and how many of its words the curriculum uses."""
    usage_df = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).usage()
    return usage_df.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    tokenizer_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), str(tokenizer_path)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def surrogate_texts(
    spark: SparkSession, folder: str, key: str = TRIAL_KEY
) -> DataFrame:
    """Replace PII in each document with surrogate values. Use a secret `key` for real data."""
    replaced_df = replace_personal_data(read_table(spark, folder, "documents"), key)
    pii_kinds = array_join(sort_array(array_distinct("replacements.kind")), ",")
    return replaced_df.select("doc_id", "text", "n_replaced", pii_kinds.alias("kinds"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items or their long lines, and score the match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, add_long_line_items(benchmark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans and return per-document word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_spans(read_table(spark, folder, "documents"))
    trimmed = btrim(text_or_empty(), lit(WHITE_SPACE))
    normalized = regexp_replace(trimmed, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS n,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) + 1)]) AS run
    FROM split),
judged AS (
    SELECT *, n + 19 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, n) > 1 AS late
    FROM placed),
covered AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY n ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of licence mentions and the notices found in each document."""
    return scan_licenses(read_table(spark, folder, "documents")).summary()
