"""Mix data sources to target weights and order documents by each source's curriculum schedule.

A schedule gives a source's sampling rate over the course of training. Its integral, scaled to the
source's target, is the cumulative word demand. Each source's documents are shuffled into a fixed
order that repeats every epoch, and a document is scheduled at the training progress where demand
reaches its midpoint. Sorting by progress gives the training order. All running totals are
range-partitioned, so neither a large source nor a long list of sources has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from martwright.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    materialize,
    text_or_empty,
    select_texts,
    total,
    bind_once,
)
from martwright.operators.joins import lookup_join
from martwright.operators.sequences import (
    with_running_columns,
    reverse_running_total,
    row_position,
    running_total,
)

SourceWeighter = Callable[[DataFrame], DataFrame]
"""A function that adds `weight` and `schedule` columns to a (source, source_size) DataFrame.

A schedule is an array of two or more relative sampling rates, evenly spaced from the start to the
end of training and linearly interpolated. Rates must be non-negative and not all zero.
"""


@dataclass(frozen=True)
class MixPlan:
    """The data mixture and document order for a training run."""

    quotas: DataFrame
    """(doc_id, source, size, source_size, target) for every document."""
    draws: DataFrame
    """(doc_id, epoch, size, progress, position) for each time a document is sampled.

    `progress` is the training progress from 0 to 1, and `position` is the number of preceding words.
    """

    def usage(self) -> DataFrame:
        """Return the quotas with `taken` (words sampled, including repeats) and `first_position`."""
        sampled_words = F.sum("size").alias("taken")
        first_position = F.min("position").alias("first_position")
        usage_df = self.draws.groupBy("doc_id").agg(sampled_words, first_position)
        return self.quotas.join(usage_df, "doc_id", "left").fillna(0, ["taken"])

    def ordered(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per draw, sorted by position. Draw columns replace same-named ones."""
        draw_columns = ["epoch", "progress", "position"]
        sampled_df = (
            deduplicate_by_doc_id(docs)
            .drop(*draw_columns)
            .join(self.draws.select("doc_id", *draw_columns), "doc_id")
        )
        return sampled_df.orderBy("position")


def round_robin_weighter(*tiers: tuple[float, Sequence[float]]) -> SourceWeighter:
    """Return a weighter that assigns tiers round-robin to sources in code point order, nulls last."""
    for weight, rates in tiers:
        if weight < 0 or len(rates) < 2 or min(rates) < 0 or not any(rates):
            raise ValueError(f"not a weight and a schedule: {weight}, {rates}")

    def assign_weights(sources: DataFrame) -> DataFrame:
        sortable = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_running_columns(
            sortable, [], ["unnamed", "source"], rank=row_position()
        )
        tier_index = ((col("rank") - 1) % len(tiers)).cast("int")
        weights = lit([float(weight) for weight, _ in tiers])
        schedules = lit([[float(rate) for rate in rates] for _, rates in tiers])
        return ranked.withColumns(
            {"weight": weights[tier_index], "schedule": schedules[tier_index]}
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighter: SourceWeighter,
    volume: float = 1.0,
    epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate `volume` times the corpus word count across the values of `source`, by weight.

    Each document is sampled at most `epochs` times, and any resulting shortfall is redistributed to
    the other sources by weight. Each source ends within half a document of its target. Null is
    treated as its own source, and sources without a positive weight get no allocation. Documents
    without words are never sampled. Ties in progress are broken by doc_id for determinism.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    greatest text, other columns are ignored, and empty input returns no rows.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    source = col("source").cast("string").alias("source")
    doc_sizes = materialize(
        select_texts(docs, source).select("doc_id", "source", word_count)
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(
        weighter(sources), volume * total(sources, "source_size"), epochs
    )
    source_targets = materialize(
        _join_on_source(sources, targets).fillna(0, ["target"])
    )

    shuffled = doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed)))
    cumulative_sizes = with_running_columns(
        shuffled, ["source"], ["lot", "doc_id"], so_far=running_total(col("size"))
    )
    midpoint = col("epoch") * col("source_size") + col("so_far") - col("size") / 2
    scheduled = (
        _join_on_source(cumulative_sizes, source_targets)
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .where((col("size") > 0) & (midpoint <= col("target")))
        .withColumn(
            "progress", invert_schedule(midpoint / col("target"), col("schedule"))
        )
        .select("doc_id", "epoch", "size", "progress")
    )
    sort_keys = ["progress", "doc_id", "epoch"]
    draws = with_running_columns(
        materialize(scheduled), [], sort_keys, position=running_total(col("size"))
    )
    quotas = _join_on_source(doc_sizes, source_targets).select(
        *doc_sizes.columns, "source_size", "target"
    )
    return MixPlan(quotas, draws.withColumn("position", col("position") - col("size")))


def invert_schedule(fraction: Column, schedule: Column) -> Column:
    """Return the earliest progress (0 to 1) at which cumulative demand reaches `fraction` of its total."""
    num_segments = size(schedule) - 1

    def accumulate_area(acc: Column, segment: Column) -> Column:
        return concat(
            acc, array(acc[segment] + (schedule[segment] + schedule[segment + 1]) / 2)
        )

    def invert(cumulative_demand: Column) -> Column:
        target_demand = fraction * cumulative_demand[num_segments]

        def solve_in_segment(segment: Column) -> Column:
            rate = schedule[segment]
            remaining = target_demand - cumulative_demand[segment]
            discriminant = rate * rate + 2 * (schedule[segment + 1] - rate) * remaining
            offset = try_divide(
                2 * remaining, rate + sqrt(greatest(discriminant, lit(0.0)))
            )
            return (segment + coalesce(offset, lit(0.0))) / num_segments

        num_below_target = size(
            F.filter(cumulative_demand, lambda demand: demand < target_demand)
        )
        return bind_once(greatest(num_below_target - 1, lit(0)), solve_in_segment)

    return bind_once(
        aggregate(sequence(lit(0), num_segments - 1), lit([0.0]), accumulate_area),
        invert,
    )


def _compute_source_targets(
    weighted_sources: DataFrame, words: float, epochs: int
) -> DataFrame:
    """Return (source, target, schedule) by water-filling to a common level of words per unit weight.

    Sources are exhausted in order of capacity per unit weight. Assuming that only the first k are
    exhausted gives a lower bound on the level that is exact for the correct k, so take the maximum.
    """
    capacity = col("source_size") * epochs
    weight = col("weight")
    active_sources = materialize(
        weighted_sources.where(weight > 0).withColumn("dry_at", capacity / weight)
    )
    running_totals = {
        "spent": running_total(capacity),
        "weight_left": reverse_running_total(weight),
    }
    level = (words - col("spent") + capacity) / col("weight_left")
    level = (
        with_running_columns(active_sources, [], ["dry_at", "source"], **running_totals)
        .select(F.max(level))
        .first()[0]
    )
    target = least(capacity.cast("double"), weight * (level or 0.0))
    return active_sources.select("source", target.alias("target"), "schedule")


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` on `source` using a null-safe join key."""
    join_key = struct("source")
    lookup_df = lookup_df.withColumn("boxed", join_key).drop("source")
    return lookup_join(df.withColumn("boxed", join_key), lookup_df, "boxed").drop(
        "boxed"
    )
