"""Graph algorithms built from iterative joins and aggregations, never collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, some, when

from martwright.operators.frames import union_by_name, stage
from martwright.operators.joins import lookup_join

_CHECKPOINT_INTERVAL = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes in the two-column edge list `links`.

    A component's id is its smallest node, which is itself omitted from the result. Uses the
    alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014): the edge count never grows, and the number of iterations is
    logarithmic in the length of a chain.
    """
    high = greatest(*links.columns)
    low = least(*links.columns)
    edges = stage(
        links.where(high > low).select(high.alias("high"), low.alias("low")).distinct()
    )
    while True:
        updated_edges = _small_star(_large_star(edges))
        edges = stage(
            updated_edges.groupBy("high", "low").agg(some("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    is_not_min = col("low") != col("lowest")
    return lookup_join(edges, _min_neighbours(edges), "high", "inner").select(
        when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_not_min).alias("moved"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (source, target, hops) for each pair of distinct nodes joined by a directed path.

    Each iteration extends only the longest paths found so far, by joining them to all known paths.
    This doubles the maximum path length, so a chain of a thousand edges takes ten iterations.
    Self-loops and duplicate (source, target) edges are ignored.
    """
    is_not_loop = col("source") != col("target")
    paths = stage(
        edges.where(is_not_loop).selectExpr("source", "target", "1 AS hops").distinct()
    )
    max_hops = 1
    while not (frontier := paths.where(col("hops") == max_hops)).isEmpty():
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended = (
            frontier.selectExpr("source", "target AS via")
            .join(suffixes, "via")
            .where(is_not_loop)
        )
        grouped = union_by_name([paths, extended]).groupBy("source", "target")
        paths = stage(grouped.agg(F.min("hops").alias("hops")))
        max_hops = 2 * max_hops
    return paths


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, score), starting from uniform scores.

    `nodes` has one row per `node`, with `outgoing`, the total weight of its outgoing edges. `edges`
    has source, target and weight. A dangling node's score is distributed evenly across all nodes.
    """
    nodes = stage(nodes)
    is_dangling = col("outgoing") == 0
    node_count, has_dangling_nodes = nodes.select(count("*"), some(is_dangling)).first()
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    transitions = stage(_transition_weights(nodes, edges))

    for iteration in range(1, iterations + 1):
        dangling_mass = 0.0
        if has_dangling_nodes:
            dangling_scores = scores.join(nodes.where(is_dangling), "node", "left_semi")
            dangling_mass = dangling_scores.select(F.sum("score")).first()[0]
        incoming_score = (
            F.sum(col("score") * col("share")) + dangling_mass * uniform_score
        )
        scores = (
            lookup_join(transitions, scores.toDF("source", "score"), "source", "inner")
            .groupBy("node")
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if has_dangling_nodes or iteration % _CHECKPOINT_INTERVAL == 0:
            scores = stage(scores)
    return scores


def _transition_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the fraction of each source's score that goes to each target node.

    Every node also gets a zero-weight self-loop, so nodes without incoming edges are not dropped.
    """
    weighted = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), "source", "inner"
    )
    return union_by_name(
        [
            weighted.selectExpr(
                "source", "target AS node", "weight / outgoing AS share"
            ),
            nodes.selectExpr("node AS source", "node", "0D AS share"),
        ]
    )
