"""Jobs that refresh one mart after its upstream dependencies and return the stored table.

On an empty store, this performs the initial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.charges import CHARGES
from martwright.marts.codes import CODES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.drugs import DRUGS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS
from martwright.plans.refresh import refresh
from martwright.plans.workspace import DEFAULT_OPTIONS, Options, Workspace
from martwright.storage.tables import Table


def _load(work: Workspace, mart: Table, *extra_marts: Table) -> DataFrame:
    refresh(work, mart, *extra_marts)
    return work.store.read(mart)


def patients_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rebuild the patient mart: each patient and medical record number, flagged as real or test."""
    return _load(Workspace.open(spark, source_dir, options), PATIENTS)


def codes_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Rebuild the code mart: each code with five usage flags and its warehouse attributes."""
    return _load(Workspace.open(spark, source_dir, options), CODES)


def visits_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the visit mart and its delta: completed appointments of non-test patients."""
    return _load(Workspace.open(spark, source_dir, options), VISITS)


def charges_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the charge mart and its delta, after the upstream patient, code and visit marts."""
    return _load(Workspace.open(spark, source_dir, options), CHARGES, PATIENTS, CODES)


def diagnoses_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the charge mart, then the diagnosis mart and its delta from the stored charges."""
    return _load(Workspace.open(spark, source_dir, options), DIAGNOSES)


def drugs_mart(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the drug mart: administered doses with their standard codes, order and same-day visit."""
    return _load(Workspace.open(spark, source_dir, options), DRUGS)
