"""Reversible removal of boilerplate lines shared by many documents.

The index stores an exact reference count for every line, plus sharded cuckoo filters of the lines
frequent enough to be boilerplate. Both are updated on insert and delete, so a line is restored once
too few documents contain it. If the document that retains a line is deleted, the document with the
next largest doc_id retains it instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    materialize,
    compute_shard_count,
    text_or_empty,
    select_texts,
    bind_once,
)
from martwright.llm.cuckoo import CuckooFilter
from martwright.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    disable_broadcast,
)

_LINES_PER_SHARD = 500_000
_FILTER_SCHEMA = "shard long, filter binary"
_TABLES = ("holders", "counts", "filters")


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index.

    Lines are split on line feeds, trimmed, ASCII-lowercased and compared by 128 bits of their
    SHA-256. A line is boilerplate if it has at least `min_length` code points and occurs in at least
    `min_documents` documents. Only the document with the largest doc_id (`keeper`) retains it.
    """

    holders: DataFrame
    """Distinct (key, doc_id) postings, even if a document repeats a line."""
    counts: DataFrame
    """(key, documents, keeper)."""
    filters: DataFrame
    """(shard, filter) over the boilerplate keys."""
    shards: int
    min_length: int
    min_documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_length: int = 40,
        min_documents: int = 5,
        shards: int = 0,
    ) -> LineIndex:
        """Index documents. Set `shards` if the index will grow far beyond its initial size."""
        lines = _explode_and_hash_lines(select_texts(docs), min_length)
        return cls._of_lines(lines, min_length, min_documents, shards)

    @classmethod
    def _of_lines(
        cls, lines: DataFrame, min_length: int, min_documents: int, shards: int = 0
    ) -> LineIndex:
        spark = lines.sparkSession
        postings = _build_postings(lines)
        counts = materialize(_count_references(postings))
        shards = shards or compute_shard_count(spark, counts.count(), _LINES_PER_SHARD)
        empty_filters = spark.range(0).select(
            col("id").alias("shard"), lit(b"").alias("filter")
        )
        initial_index = cls(
            postings, counts.limit(0), empty_filters, shards, min_length, min_documents
        )
        return initial_index._updated(postings, counts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by `save`."""
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _TABLES}
        return cls(**tables, **spark.read.parquet(f"{path}/settings").first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (
            lit(v).alias(name) for name, v in vars(self).items() if name not in _TABLES
        )
        self.holders.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Upsert documents. Already indexed documents are replaced, so replays are idempotent."""
        texts = select_texts(docs)
        return self._exchange(
            texts, _build_postings(_explode_and_hash_lines(texts, self.min_length))
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove the documents with these `doc_id`s. Unknown and null ids are ignored."""
        return self._exchange(doc_ids, self.holders.limit(0))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove the indexed boilerplate lines and return (doc_id, text, n_lines, n_dropped).

        A null or empty text counts as one empty line.

        Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
        maximum text, other columns are ignored, and empty input produces empty output.
        """
        texts = select_texts(docs)
        return self._cleaned(
            texts, materialize(_explode_and_hash_lines(texts, self.min_length))
        )

    def _cleaned(self, texts: DataFrame, lines: DataFrame) -> DataFrame:
        candidates = self._by_shard(
            lines.select("key").distinct(), _probe_filter, "key binary"
        )
        confirmed = self._boilerplate(self.counts).join(candidates, "key", "left_semi")
        dropped = (
            lookup_join(lines, confirmed, "key", "inner")
            .where(col("doc_id") != col("keeper"))
            .groupBy("doc_id")
            .agg(collect_list("line").alias("dropped"))
        )
        cleaned_text = bind_once(
            _split_lines(), lambda doc_lines: _drop_lines(doc_lines, col("dropped"))
        )
        return texts.join(disable_broadcast(dropped), "doc_id", "left").select(
            "doc_id",
            when(col("dropped").isNull(), col("text"))
            .otherwise(cleaned_text)
            .alias("text"),
            size(_split_lines()).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )

    def _exchange(self, removed_ids: DataFrame, new_postings: DataFrame) -> LineIndex:
        """Replace the postings of `removed_ids` with `new_postings` and recount the affected lines.

        Only the deltas are materialized. They overlay the base tables until the next `save`.
        """
        removed_ids = materialize(removed_ids.select("doc_id").distinct())
        postings = anti_join(self.holders, removed_ids, "doc_id").unionByName(
            new_postings
        )
        affected = semi_join(self.holders, removed_ids, "doc_id").unionByName(
            new_postings
        )
        affected = materialize(affected.select("key").distinct())
        new_counts = materialize(
            _count_references(semi_join(postings, affected, "key"))
        )
        counts = anti_join(self.counts, affected, "key").unionByName(new_counts)
        return self._updated(postings, counts)

    def _updated(self, postings: DataFrame, counts: DataFrame) -> LineIndex:
        before = self._boilerplate(self.counts).select("key", lit(True).alias("before"))
        after = self._boilerplate(counts).select("key", lit(True).alias("after"))
        keys = before.join(after, "key", "full").fillna(False)
        filters = materialize(self._by_shard(keys, _update_filter, _FILTER_SCHEMA))
        return replace(self, holders=postings, counts=counts, filters=filters)

    def _boilerplate(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("documents") >= self.min_documents)

    def _by_shard(self, keys: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup distinct keys with their shard's filter and apply `func` to each shard."""
        hashed = keys.withColumn("hash", xxhash64("key"))
        sharded = hashed.withColumn("shard", pmod("hash", lit(self.shards))).groupBy(
            "shard"
        )
        return sharded.cogroup(self.filters.groupBy("shard")).applyInArrow(func, schema)


def remove_boilerplate(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Index the documents and `clean` them against that index, hashing each line only once."""
    texts = select_texts(docs)
    lines = materialize(_explode_and_hash_lines(texts, min_length))
    return LineIndex._of_lines(lines, min_length, min_documents)._cleaned(texts, lines)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _drop_lines(lines: Column, dropped_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    return array_join(transform(kept_indices, lambda i: lines[i]), "\n")


def _explode_and_hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    content = btrim("content", lit(WHITE_SPACE))
    key = unhex(substring(sha2(ascii_lower(content), 256), 1, 32))
    return (
        texts.select("doc_id", posexplode(_split_lines()).alias("line", "content"))
        .where(length(content) >= min_length)
        .select("doc_id", "line", key.alias("key"))
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    return materialize(lines.select("key", "doc_id").distinct())


def _count_references(postings: DataFrame) -> DataFrame:
    doc_count = count("*").alias("documents")
    max_doc_id = F.max("doc_id").alias("keeper")
    return postings.groupBy("key").agg(doc_count, max_doc_id)


def _load_filter(stored: pa.Table) -> CuckooFilter | None:
    return CuckooFilter(stored["filter"][0].as_py()) if len(stored) else None


def _update_filter(
    shard: tuple[pa.Scalar], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    hashes, before, after = (
        keys[name].to_numpy() for name in ("hash", "before", "after")
    )
    if cuckoo_filter := _load_filter(stored):
        cuckoo_filter.remove(hashes[before & ~after])
    if not (cuckoo_filter and cuckoo_filter.insert(hashes[after & ~before])):
        cuckoo_filter = CuckooFilter.holding(hashes[after])
    return pa.table({"shard": [shard[0].as_py()], "filter": [cuckoo_filter.to_bytes()]})


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo_filter = _load_filter(stored)
    probe_keys = keys.select(["key"])
    return (
        probe_keys.filter(cuckoo_filter.may_hold(keys["hash"].to_numpy()))
        if cuckoo_filter
        else probe_keys[:0]
    )
