"""Patient data quality checks: test-record rule hits and duplicate patient detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    rtrim,
    size,
    some,
    trim,
    when,
)

from martwright.functions.rules import all_not_null
from martwright.marts.patients import (
    build_test_record_conditions,
    filter_valid_patients,
)
from martwright.operators.frames import fill_missing_counts
from martwright.operators.graphs import connected_components
from martwright.operators.joins import flag_matching, semi_join, lookup_join
from martwright.operators.spelling import find_fuzzy_matches
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.settings import PatientRules
from martwright.storage.tables import Table

PERSONS = Table(
    "patient_identity_clusters", "pat_id1 bigint, person_id bigint, records bigint"
)


def count_rule_hits(
    patients: DataFrame, vw_schedule: DataFrame, charge: DataFrame, rules: PatientRules
) -> DataFrame:
    """Count the matching rows, patients, appointments and charges for each test-record rule.

    `sole_rows` counts the rows that match no other rule.
    """
    conditions = build_test_record_conditions(rules)
    matched_rules = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    flagged = patients.select("pat_id1", matched_rules.alias("met")).where(
        size("met") > 0
    )
    hits = (
        flagged.withColumn("rule_name", explode("met"))
        .groupBy("rule_name", "pat_id1")
        .agg(
            count("*").alias("mart_rows"), count_if(size("met") == 1).alias("sole_rows")
        )
    )
    appointment_counts = vw_schedule.groupBy("pat_id1").agg(
        count_distinct("sch_id").alias("appointments")
    )
    charge_counts = charge.groupBy("pat_id1").agg(
        count_distinct("chg_id").alias("charges")
    )
    measures = ["mart_rows", "sole_rows", "patients", "appointments", "charges"]
    totals = (
        hits.join(appointment_counts, "pat_id1", "left")
        .join(charge_counts, "pat_id1", "left")
        .withColumn("patients", lit(1))
        .groupBy("rule_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return fill_missing_counts(totals, ["rule_name"], [(name,) for name in conditions])


def get_patient_mrns(patients: DataFrame) -> DataFrame:
    """Return the distinct (pat_id1, mrn) pairs of valid patients, with trailing spaces trimmed."""
    with_mrn = filter_valid_patients(patients).where(all_not_null("mrn"))
    return with_mrn.select("pat_id1", rtrim("mrn").alias("mrn")).distinct()


def find_similar_names(patient: DataFrame, patients: DataFrame) -> DataFrame:
    """Find pairs of valid patients with equal first names and last names within edit distance 1."""
    first_name, last_name = (lower(trim(name)) for name in ("first_name", "last_name"))
    names = patient.select(
        "pat_id1", first_name.alias("first"), last_name.alias("last")
    ).distinct()
    non_blank_names = names.where((col("first") != "") & (col("last") != ""))
    valid_names = semi_join(non_blank_names, filter_valid_patients(patients), "pat_id1")
    pairs = find_fuzzy_matches(valid_names, "pat_id1", "first", "last").toDF(
        "pat_id_a", "pat_id_b", "edits"
    )
    return _flag_shared_mrns(pairs, get_patient_mrns(patients))


def _flag_shared_mrns(pairs: DataFrame, mrns: DataFrame) -> DataFrame:
    """Add a `shares_mrn` flag to each pair.

    The MRNs of the patient with fewer of them are looked up among those of the other patient.
    """
    mrn_counts = mrns.groupBy("pat_id1").count()
    pairs_with_counts = pairs
    for side in "ab":
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            mrn_counts.toDF(f"pat_id_{side}", f"count_{side}"),
            f"pat_id_{side}",
        )
    oriented_pairs = pairs_with_counts.selectExpr(
        *pairs.columns,
        "if(count_a <= count_b, pat_id_a, if(count_a > count_b, pat_id_b, NULL)) AS giver",
        "if(count_a <= count_b, pat_id_b, pat_id_a) AS taker",
    )
    candidate_mrns = oriented_pairs.join(mrns.toDF("giver", "mrn"), "giver", "left")
    return (
        flag_matching(
            candidate_mrns, mrns.toDF("taker", "mrn"), ["taker", "mrn"], "shared"
        )
        .groupBy(pairs.columns)
        .agg(some("shared").alias("shares_mrn"))
    )


def cluster_records(patients: DataFrame) -> DataFrame:
    """Assign each valid record a `person_id`: the lowest id connected to it through shared MRNs.

    Each record is linked only to the lowest patient id with the same MRN, so the edge count for
    a widely shared MRN grows linearly rather than quadratically.
    """
    mrns = get_patient_mrns(patients)
    min_id_per_mrn = mrns.groupBy("mrn").agg(F.min("pat_id1").alias("lowest"))
    edges = lookup_join(mrns, min_id_per_mrn, "mrn", "inner").select(
        "pat_id1", "lowest"
    )
    components = connected_components(edges).toDF("pat_id1", "person_id")
    records = (
        lookup_join(
            filter_valid_patients(patients).select("pat_id1").distinct(),
            components,
            "pat_id1",
        )
        .withColumn("person_id", coalesce("person_id", "pat_id1"))
        .transform(lookup_join, components.groupBy("person_id").count(), "person_id")
    )
    cluster_size = coalesce("count", lit(0)) + 1
    return records.select("pat_id1", "person_id", cluster_size.alias("records"))


def patient_rule_hits(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report how many records match each test-patient rule, with their appointments and charges."""
    workspace = Workspace.open(spark, source_dir, options)
    return count_rule_hits(
        workspace.patients,
        workspace.sources.vw_schedule,
        workspace.sources.charge,
        workspace.site.patients,
    )


def duplicate_patient_candidates(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List pairs of patient records with fuzzy-matching names as merge candidates."""
    workspace = Workspace.open(spark, source_dir, options)
    return find_similar_names(workspace.sources.patient, workspace.patients)


def patient_identity_clusters(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish clusters of patient records that are transitively linked by shared MRNs."""
    workspace = Workspace.open(spark, source_dir, options)
    return workspace.store.publish(PERSONS, cluster_records(workspace.patients))
