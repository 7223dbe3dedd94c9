"""Cluster patients by care utilization, for service planning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log1p,
    some,
)

from martwright.functions.times import to_calendar_date
from martwright.marts.visits import is_radiation, filter_keyed_visits
from martwright.operators.frames import stage
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import Site
from martwright.storage.tables import Table

USAGE_FEATURES = ("visit_days", "radiation_days", "drug_days", "span_days")
# `centre` is the segment's centroid: the mean of log(1 + value) for each of USAGE_FEATURES.
SEGMENT_CENTRES = Table(
    "segment_centres", "segment int, patients bigint, centre array<double>"
)


def care_usage(visits: DataFrame, doses: DataFrame, site: Site) -> DataFrame:
    """Compute USAGE_FEATURES for every patient with at least one visit."""
    visit_stats = (
        filter_keyed_visits(visits)
        .groupBy("pat_id1", "appt_date")
        .agg(some(is_radiation(site.facilities)).alias("irradiated"))
        .groupBy("pat_id1")
        .agg(
            count("*").alias("visit_days"),
            count_if("irradiated").alias("radiation_days"),
            datediff(F.max("appt_date"), F.min("appt_date")).alias("span_days"),
        )
    )
    dose_stats = doses.groupBy("pat_id1").agg(
        count_distinct(to_calendar_date("adm_start_dttm")).alias("drug_days")
    )
    return (
        visit_stats.join(dose_stats, "pat_id1", "left")
        .select("pat_id1", *USAGE_FEATURES)
        .fillna(0)
    )


def assign_segments(
    usage: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column using k-means on log-scaled features, so heavy users don't dominate.

    Patients with identical features are collapsed into one weighted point for fitting.
    """
    usage = stage(usage)
    if usage.isEmpty():
        return usage.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*(log1p(name) for name in USAGE_FEATURES)))
    weighted_points = (
        usage.groupBy(*USAGE_FEATURES).count().withColumn("features", feature_vector)
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        maxIter=100,
        tol=0.005,
    ).fit(weighted_points)
    return model.transform(usage.withColumn("features", feature_vector)).drop(
        "features"
    )


def compute_segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's patient count and centroid."""
    centroid = array(*(avg(log1p(name)) for name in USAGE_FEATURES))
    return segmented.groupBy("segment").agg(
        count("*").alias("patients"), centroid.alias("centre")
    )


def patient_segments(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster patients into five segments by care utilization and publish the centroids."""
    workspace = Workspace.open(spark, source_dir, options)
    segmented = assign_segments(
        care_usage(workspace.visits, workspace.doses, workspace.site)
    )
    workspace.store.publish(SEGMENT_CENTRES, compute_segment_centres(segmented))
    return segmented
