"""Pseudonymize personal data and secrets with keyed, format-preserving surrogates.

Each entity maps to one surrogate across the corpus, regardless of spelling, and distinct entities
map to distinct surrogates. Each word of a name is a separate entity, so a first or last name used
on its own later still refers to the same person. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from martwright.llm.corpus import matches, record, materialize, select_texts, bind_once
from martwright.llm.entities import (
    classify_mention,
    extract_mention_prefix,
    mention_pattern,
    extract_person_names,
)
from martwright.llm.lookalikes import match_format, normalize_entity, generate_surrogate
from martwright.operators.frames import union_by_name
from martwright.operators.joins import lookup_join, disable_broadcast

_ENTITY_KEY = ["kind", "identity"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize each document and return (doc_id, text, n_replaced, replacements).

    Detects email and IPv4 addresses, phone, card, account and social security numbers, secrets, and
    names with a title or a known given name. `replacements` lists (kind, surrogate) in text order
    and contains no original values. A text without such data is returned unchanged, and a null text
    stays null.

    Keep `key` secret. Query plans contain keys derived from it and must be kept secret too.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    maximum text, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    mentions = materialize(find_mentions(texts))
    surrogates = assign_surrogates(mentions, key)
    formatted_surrogate = match_format(
        col("surrogate"), col("value"), col("kind")
    ).alias("surrogate")
    sorted_edits = sort_array(collect_list(struct("n", "lead", "kind", "surrogate")))
    edits = (
        lookup_join(
            mentions.where("kind IS NOT NULL"), surrogates, _ENTITY_KEY, "inner"
        )
        .withColumn("surrogate", formatted_surrogate)
        .unionByName(
            mentions.where("kind IS NULL").withColumn("surrogate", col("value"))
        )
        .groupBy("doc_id", "has_names")
        .agg(sorted_edits.alias("edits"))
    )

    def append_edit(segment: Column, edit: Column) -> Column:
        return concat_ws("", segment, edit["lead"], edit["surrogate"])

    segments = split("text", mention_pattern(col("has_names")))
    rewritten_text = array_join(zip_with(segments, "edits", append_edit), "")
    replacements = F.filter(
        coalesce("edits", array()), lambda edit: edit["kind"].isNotNull()
    )
    return texts.join(disable_broadcast(edits), "doc_id", "left").select(
        "doc_id",
        when(col("edits").isNull(), col("text"))
        .otherwise(rewritten_text)
        .alias("text"),
        size(replacements).cast("long").alias("n_replaced"),
        transform(replacements, lambda edit: edit.dropFields("n", "lead")).alias(
            "replacements"
        ),
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return (doc_id, has_names, n, kind, lead, value, identity) for each candidate mention.

    `n` is the mention's index within its text. `kind` is null for a capitalized word that matches
    none of the names found in the text.
    """

    def classify_matches(names: Column) -> Column:
        has_names = size(names) > 0
        return transform(
            matches(col("text"), mention_pattern(has_names)),
            lambda match: record(
                has_names=has_names, kind=classify_mention(match, names), match=match
            ),
        )

    mentions = bind_once(extract_person_names(col("text")), classify_matches)
    kind, match = col("kind"), col("match")
    return (
        texts.select("doc_id", posexplode(mentions).alias("n", "found"))
        .select("doc_id", "n", "found.*")
        .withColumn("lead", extract_mention_prefix(match, kind))
        .withColumn("value", substr(match, length("lead") + 1))
        .withColumn("identity", normalize_entity(col("value"), kind))
        .drop("match")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return (kind, identity, surrogate) for each mentioned entity, one-to-one within each kind.

    A candidate is rejected if it is already assigned or occurs in the corpus, where it would refer
    to a real person. When entities collide on a candidate, the smallest identity gets it and the
    others retry. Known given names are an exception and may be swapped with one another.
    """
    if not key:
        raise ValueError("surrogates need a key")
    entities = materialize(
        mentions.where("kind IS NOT NULL").select(_ENTITY_KEY).distinct()
    )
    real_values = entities.where("kind != 'given_name'").withColumnRenamed(
        "identity", "surrogate"
    )
    surrogate_columns = ["kind", "surrogate"]
    pending = entities
    assigned = []
    for attempt in count():
        candidate = generate_surrogate(col("identity"), col("kind"), key, attempt)
        accepted = (
            pending.withColumn("surrogate", candidate)
            .groupBy(surrogate_columns)
            .agg(F.min("identity").alias("identity"))
            .join(
                union_by_name([real_values, *assigned]).select(surrogate_columns),
                surrogate_columns,
                "left_anti",
            )
        )
        assigned.append(materialize(accepted))
        pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_by_name(assigned)
