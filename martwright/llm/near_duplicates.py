"""Cluster near-duplicate documents using LSH banding of SetSketch registers and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match on a band of registers share a bucket.
3. Each is compared with a few hubs: the best connected member across all its buckets, and that of
   each oversized bucket. This alone merges most near duplicates into one cluster, at linear cost.
4. Bucket members from different clusters are compared in tiles of bounded size. In oversized
   buckets, pairs with too many cluster-exclusive shingles to reach the threshold are pruned first,
   with no loss of recall.

Each comparison first computes a likelihood-based similarity estimate from the registers, then
verifies it on the full shingle sets. Bucket sizes are not capped. A pair exactly at the threshold
shares no band with a probability of about 5e-6 for a threshold of 0.75, and about 5e-8 for 0.8.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from martwright.llm import shingles
from martwright.llm.corpus import (
    record,
    materialize,
    compute_shard_count,
    select_texts,
    total,
)
from martwright.llm.setsketch import REGISTER_DTYPE, NUM_REGISTERS
from martwright.operators.graphs import connected_components
from martwright.operators.joins import lookup_join, disable_broadcast

_TILE_SIDE = 256
_SHINGLES_PER_CELL = 250_000
_SHINGLES_PER_ROW = 250
_MAX_FALSE_NEGATIVE_RATE = 1e-5


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    Two documents are linked if the Jaccard similarity of their word shingle sets, with A-Z
    lowercased, is at least `threshold`. `component_id` is the smallest doc_id in the connected
    component, and that document is the one kept. A text with fewer than `shingle_words` words forms
    a single shingle. A text without words is never linked.

    Texts are never truncated. Rows with a null doc_id are dropped, duplicate doc_ids keep the
    maximum text, other columns are ignored, and empty input produces empty output.
    """
    rule = shingles.SimilarityRule(
        Fraction(str(threshold)), _choose_band_width(threshold)
    )
    texts = select_texts(docs)
    sketch_fn = partial(shingles.sketch_texts, words=shingle_words)
    sketches = materialize(texts.mapInArrow(sketch_fn, shingles.SKETCH_SCHEMA))
    representatives = materialize(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    distinct_sketches = sketches.join(representatives, "doc_id", "left_semi")
    members = _find_shared_buckets(distinct_sketches, rule.band_width)
    nodes = _assign_cells(_select_hubs(members).join(sketches.drop("digest"), "doc_id"))
    shingle_fn = partial(shingles.shingle_texts, words=shingle_words)
    candidate_texts = texts.join(disable_broadcast(nodes), "doc_id", "left_semi")
    sets = materialize(
        candidate_texts.mapInArrow(shingle_fn, shingles.SHINGLE_SET_SCHEMA)
    )

    hub_clusters = connected_components(
        _links(_build_hub_tiles(nodes), sets, rule)
    ).toDF("doc_id", "tied_to")
    clustered = nodes.join(hub_clusters, "doc_id", "left").withColumn(
        "tied_to", coalesce("tied_to", "doc_id")
    )
    clustered = materialize(
        clustered.join(
            _count_exclusive_shingles(members, clustered, sets), "doc_id", "left"
        )
    )
    bucket_edges = _links(_build_bucket_tiles(members, clustered, rule), sets, rule)
    components = connected_components(hub_clusters.union(bucket_edges)).toDF(
        "original", "component"
    )
    digest_components = representatives.toDF("digest", "original").join(
        components, "original", "left"
    )
    component = coalesce("component", "original", "doc_id")
    return lookup_join(sketches, digest_components, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _choose_band_width(threshold: float) -> int:
    """Return the widest band, in registers, with an acceptable false negative rate at `threshold`."""
    for width in (16, 8, 4, 2, 1):
        if (
            0 < threshold <= 1
            and (1 - threshold**width) ** (NUM_REGISTERS // width)
            <= _MAX_FALSE_NEGATIVE_RATE
        ):
            return width
    raise ValueError(
        f"{NUM_REGISTERS} registers cannot serve a threshold of {threshold}"
    )


def _find_shared_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return (bucket, band, doc_id, population) for buckets with more than one member."""
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(NUM_REGISTERS // band_width - 1)))
    band_registers = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = sketches.withColumn("band", band).select(
        xxhash64("band", band_registers).alias("bucket"), "band", "doc_id"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(count("*").alias("population"))
        .where("population > 1")
    )
    return materialize(
        lookup_join(disable_broadcast(banded), shared_buckets, "bucket", "inner")
    )


def _is_oversized_bucket() -> Column:
    return col("population") > _TILE_SIDE


def _select_hubs(members: DataFrame) -> DataFrame:
    """Return (doc_id, hub, crowd_hubs). A hub is the document with the largest total bucket size.

    `hub` is chosen from a document and all documents that share a bucket with it. It may belong to a
    larger cluster that is similar but not linked, so `crowd_hubs` adds the hub of each oversized
    bucket: at most one per band.
    """
    connectivity = members.groupBy("doc_id").agg(F.sum("population").alias("reach"))
    best_member = F.max(struct("reach", "doc_id")).alias("best")
    bucket_hubs = (
        members.join(connectivity, "doc_id").groupBy("bucket").agg(best_member)
    )
    hubs_by_doc = lookup_join(members, bucket_hubs, "bucket", "inner").groupBy("doc_id")
    oversized_hubs = collect_set(
        when(_is_oversized_bucket(), col("best.doc_id"))
    ).alias("crowd_hubs")
    return hubs_by_doc.agg(F.max("best")["doc_id"].alias("hub"), oversized_hubs)


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Partition documents into cells of bounded size, co-locating those of one hub where they fit.

    Verification shuffles a shingle set once per cell it is compared with, rather than once per pair.
    """
    nodes = materialize(nodes)
    row_cost = col("size") + _SHINGLES_PER_ROW
    n_cells = compute_shard_count(
        nodes.sparkSession, total(nodes, row_cost), _SHINGLES_PER_CELL
    )
    hub_splits = nodes.groupBy("hub").agg(
        ceil(F.sum(row_cost) / _SHINGLES_PER_CELL).alias("parts")
    )
    cell = pmod(xxhash64("hub", _hash_partition(col("parts"))), lit(n_cells))
    return materialize(
        lookup_join(nodes, hub_splits, "hub", "inner")
        .withColumn("cell", cell)
        .drop("parts")
    )


def _hash_partition(n_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _node_struct(cluster_id: Column, n_exclusive: Column) -> Column:
    cluster_fields = cluster_id.alias("tied_to"), n_exclusive.alias("own")
    return struct("doc_id", "cell", "size", "registers", *cluster_fields)


def _build_hub_tiles(nodes: DataFrame) -> DataFrame:
    """Build a single-pair tile for each document and each of its hubs."""
    singleton = array(_node_struct(col("doc_id"), lit(shingles.NOT_COUNTED)))
    hub_ids = array_except(array_append("crowd_hubs", col("hub")), array("doc_id"))
    doc_hubs = nodes.select(explode(hub_ids).alias("hub"), singleton.alias("left"))
    hubs = nodes.select(col("doc_id").alias("hub"), singleton.alias("right"))
    # Every hub is a node. A left join is used so that the exploded side is never broadcast.
    pairs = lookup_join(doc_hubs, hubs, "hub")
    return pairs.select(lit(shingles.ANY_BAND).alias("band"), "left", "right")


def _count_exclusive_shingles(
    members: DataFrame, clustered: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return (doc_id, own): the number of cluster-exclusive shingles per oversized bucket member.

    Only members of oversized buckets are considered, so the count is not valid for a pair that
    involves any other document.
    """
    oversized_docs = clustered.join(
        members.where(_is_oversized_bucket()), "doc_id", "left_semi"
    )
    oversized_docs = materialize(oversized_docs.select("doc_id", "tied_to", "size"))
    doc_shingles = sets.join(disable_broadcast(oversized_docs), "doc_id")
    doc_shingles = doc_shingles.select(
        "doc_id", "tied_to", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("tied_to") < F.max("tied_to")).alias("is_common")
    )
    common_shingles = materialize(shingle_flags.where("is_common").select("shingle"))
    common_counts = (
        doc_shingles.join(common_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    n_exclusive = (col("size") - coalesce("count", lit(0))).alias("own")
    return oversized_docs.join(common_counts, "doc_id", "left").select(
        "doc_id", n_exclusive
    )


def _build_bucket_tiles(
    members: DataFrame, clustered: DataFrame, rule: shingles.SimilarityRule
) -> DataFrame:
    """Build tiles that compare the members outside a bucket's largest group with the whole bucket.

    Pairs within a group (the `circle` column) need no comparison. A group is either one cluster or,
    with a null id, all prunable documents: those with too many cluster-exclusive shingles to be the
    smaller side of a link to another cluster, such as pages from one template or copies of different
    editions.
    """
    is_prunable = ~rule.is_met(col("size") - col("own"), col("size") + col("own"))
    group_ids = when(is_prunable, array("tied_to", lit(None))).otherwise(
        array("tied_to")
    )
    node = _node_struct(col("tied_to"), coalesce("own", lit(shingles.NOT_COUNTED)))
    doc_groups = clustered.select(
        "doc_id", group_ids.alias("circles"), node.alias("node")
    )
    unresolved_buckets = (
        members.join(doc_groups, "doc_id")
        .select("bucket", "population", explode("circles").alias("circle"))
        .groupBy("bucket", "population", "circle")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "circle"))["circle"].alias("largest"),
            ceil((F.max("population") - F.max("count")) / _TILE_SIDE).alias("rows"),
            ceil(F.max("population") / _TILE_SIDE).alias("columns"),
        )
        .where("rows > 0")
    )

    def assign_tile(row: Column, column: Column, is_left: bool) -> Column:
        return record(row=row, column=column, is_left=lit(is_left))

    n_rows = col("rows")
    n_columns = col("columns")
    right = transform(
        sequence(lit(0), n_rows - 1),
        lambda r: assign_tile(r, _hash_partition(n_columns), False),
    )
    left = transform(
        sequence(lit(0), n_columns - 1),
        lambda c: assign_tile(_hash_partition(n_rows), c, True),
    )
    in_largest_group = exists(
        "circles", lambda group_id: group_id.eqNullSafe(col("largest"))
    )
    tile_assignments = when(in_largest_group, right).otherwise(concat(left, right))
    return (
        lookup_join(members, unresolved_buckets, "bucket", "inner")
        .join(doc_groups, "doc_id")
        .select("bucket", "band", "node", inline(tile_assignments))
        .groupBy("bucket", "band", "row", "column")
        .agg(
            collect_list(when(col("is_left"), col("node"))).alias("left"),
            collect_list(when(~col("is_left"), col("node"))).alias("right"),
        )
        .select("band", "left", "right")
    )


def _links(
    tiles: DataFrame, sets: DataFrame, rule: shingles.SimilarityRule
) -> DataFrame:
    """Return verified (left, right) edges with the same connectivity as the tiles' similar pairs."""
    estimated = tiles.mapInArrow(
        partial(shingles.generate_candidates, rule=rule), shingles.CANDIDATE_SCHEMA
    )
    candidates = materialize(estimated)
    # The same documents recur in every band, so deduplicate the id arrays before exploding them.
    ids = array_distinct(flatten(collect_list(array_union("left", "right"))))
    required_ids = candidates.groupBy(col("cells").alias("shipped_to")).agg(
        ids.alias("ids")
    )
    required_sets = required_ids.select(
        "shipped_to", explode("ids").alias("doc_id")
    ).join(sets, "doc_id")
    cogrouped = candidates.groupBy("cells").cogroup(required_sets.groupBy("shipped_to"))
    return materialize(
        cogrouped.applyInArrow(
            lambda c, s: shingles.verify_candidates(c, s, rule), "left long, right long"
        )
    )
