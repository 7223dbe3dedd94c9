"""The patient mart: flags each record as a real patient or a test record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    explode_outer,
    lit,
    substring,
    trim,
    when,
)

from martwright.functions.rules import any_of
from martwright.functions.text import is_blank, is_one_of, like_any
from martwright.settings import PatientRules
from martwright.storage.tables import Table

PATIENTS = Table(
    "patients",
    "pat_id1 bigint, mrn string, pat_name string, is_valid string, run_date timestamp_ntz",
)


def format_patient_name() -> Column:
    """Format the name as 'Last, First M.', treating null parts as empty strings."""
    last, first, middle = (
        coalesce(trim(part), lit(""))
        for part in ("last_name", "first_name", "middle_name")
    )
    initial = when(middle != "", concat(lit(" "), substring(middle, 1, 1), lit(".")))
    return concat_ws("", last, lit(", "), first, initial)


def build_patient_roster(patient: DataFrame) -> DataFrame:
    """Return one row per patient, name and medical record number (MRN). A null ID becomes 0."""
    return patient.select(
        coalesce("pat_id1", lit(0)).alias("pat_id1"),
        explode_outer("mrns").alias("mrn"),
        format_patient_name().alias("pat_name"),
    ).distinct()


def build_test_record_conditions(rules: PatientRules) -> dict[str, Column]:
    """Return the named conditions that identify a roster row as a test record.

    A blank MRN indicates a test record, but a null one does not.
    """
    return {
        "id": col("pat_id1").isin(*rules.ids),
        "name": is_one_of("pat_name", rules.names),
        "pattern": like_any("pat_name", rules.name_patterns),
        "mrn_list": is_one_of("mrn", rules.mrns),
        "mrn_letter": col("mrn").rlike("[A-Za-z]"),
        "mrn_blank": is_blank("mrn"),
    }


def flag_valid_patients(patient: DataFrame, rules: PatientRules) -> DataFrame:
    """Build the roster with an `is_valid` flag. Test records are kept and flagged 'N'."""
    is_test_record = any_of(build_test_record_conditions(rules).values())
    return build_patient_roster(patient).withColumn(
        "is_valid", when(is_test_record, "N").otherwise("Y")
    )


def filter_valid_patients(patients: DataFrame) -> DataFrame:
    """Return the valid mart rows. A patient with at least one valid row counts as valid."""
    return patients.where(col("is_valid") == "Y")


def get_patient_test_flags(patients: DataFrame) -> DataFrame:
    """Return one row per patient, with `known_test` true if none of their rows is valid."""
    return patients.groupBy("pat_id1").agg(
        every(col("is_valid") != "Y").alias("known_test")
    )
