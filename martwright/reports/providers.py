"""Provider reports: visit attribution and patient handoffs between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    nullif,
    some,
    struct,
    when,
)

from martwright.functions.rules import holds, all_not_null
from martwright.operators.frames import stage
from martwright.operators.graphs import page_rank
from martwright.operators.joins import lookup_join
from martwright.operators.sequences import with_running_columns, lag_struct
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace


def find_responsible_providers(visits: DataFrame, charges: DataFrame) -> DataFrame:
    """Find the provider with the most charges per visit and flag whether they were scheduled."""
    charge_count = col("count")
    total_charges = F.sum("count")
    top_provider = min_by("chg_provider_id", struct(-charge_count, "chg_provider_id"))
    top_providers = (
        charges.where(all_not_null("chg_provider_id"))
        .groupBy("sch_set_id", "chg_provider_id")
        .agg(count_distinct("chg_id").alias("count"))
        .groupBy("sch_set_id")
        .agg(
            total_charges.alias("charges"),
            top_provider.alias("responsible_provider_id"),
            (F.max(charge_count) / total_charges).alias("provider_share"),
        )
    )
    responsible_id = col("responsible_provider_id")
    was_scheduled = when(
        responsible_id.isNotNull(), holds(col("provider_id") == responsible_id)
    )
    return (
        lookup_join(visits, top_providers, "sch_set_id")
        .groupBy(top_providers.columns)
        .agg(some(was_scheduled).alias("was_scheduled"))
        .fillna(0, ["charges"])
    )


def rank_by_handoffs(visits: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each provider's handoff counts and PageRank score in the handoff graph."""
    encounter_cols = ["pat_id1", "appt_dttm", "provider_id"]
    encounters = (
        visits.where(all_not_null(*encounter_cols)).select(encounter_cols).distinct()
    )
    # Non-handoff encounters get a null source, so providers without handoffs stay in the graph.
    edges = stage(
        with_running_columns(
            encounters,
            ["pat_id1"],
            ["appt_dttm", "provider_id"],
            earlier=lag_struct("provider_id"),
        )
        .groupBy(
            nullif("earlier.provider_id", "provider_id").alias("source"),
            col("provider_id").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    providers = (
        edges.selectExpr(
            """stack(2, target, if(source IS NULL, 0L, weight), 0L, source, 0L, weight)
            AS (node, incoming, outgoing)"""
        )
        .where(all_not_null("node"))
        .groupBy("node")
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )
    scores = page_rank(providers, edges.where(all_not_null("source")), iterations)
    ranked = providers.join(scores, "node")
    return ranked.toDF("provider_id", "handoffs_in", "handoffs_out", "score")


def responsible_providers(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Derive each visit's physician from its charges; the schedule often shows only a template."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_responsible_providers(workspace.visits, workspace.charges)


def provider_handoff_rank(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rank providers by their centrality in the patient handoff graph."""
    return rank_by_handoffs(Workspace.open(spark, source_dir, options).visits)
