"""The diagnosis mart: the distinct diagnoses coded for each patient and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
    when,
)

from martwright.functions.rules import all_not_null
from martwright.marts.charges import DIAGNOSIS_SLOTS
from martwright.operators.frames import stage
from martwright.storage.tables import Table

DIAGNOSES = Table(
    "diagnoses",
    """pat_id1 bigint, appt_date date, visit_key string, tpg_id bigint, diag_code string,
    diag_desc string, run_date timestamp_ntz""",
    partition="year(appt_date)",
    few_partitions=True,
)

# The key a refresh uses to detect already loaded diagnoses. It deliberately excludes visit_key.
DIAGNOSIS_FACT_KEY = ("pat_id1", "appt_date", "tpg_id")
_TEXT_COLUMNS = ("diag_code", "diag_desc")


def explode_diagnosis_slots(charges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null diagnosis slot: pat_id1, appt_date, `extra_columns`, tpg_id."""
    tpg_id = explode(array(*DIAGNOSIS_SLOTS)).alias("tpg_id")
    return charges.select("pat_id1", "appt_date", *extra_columns, tpg_id).where(
        all_not_null("tpg_id")
    )


def extract_coded_diagnoses(charges: DataFrame) -> DataFrame:
    """Return the distinct diagnosis IDs in charge mart rows per patient, date and visit key.

    A visit's diagnoses are shuffled as a single row. They are also adjacent in the output, which
    reduces storage size.
    """
    group_keys = ["pat_id1", "appt_date", "visit_key"]
    exploded = explode_diagnosis_slots(charges, "visit_key")
    grouped = exploded.groupBy(group_keys).agg(collect_set("tpg_id").alias("tpg_ids"))
    return grouped.select(*group_keys, explode("tpg_ids").alias("tpg_id"))


def enrich_diagnoses(diagnoses: DataFrame, diagnosis_lookup: DataFrame) -> DataFrame:
    """Add each diagnosis's code and description. Unknown IDs are dropped."""
    return diagnoses.join(diagnosis_lookup, "tpg_id")


def build_daily_diagnoses(charges: DataFrame, diagnosis_lookup: DataFrame) -> DataFrame:
    """Return the coded diagnoses with their code and description. Unknown IDs are dropped."""
    return enrich_diagnoses(extract_coded_diagnoses(charges), diagnosis_lookup)


class DiagnosisTextLookup:
    """A default code and description per diagnosis, used to keep text columns out of shuffles."""

    def __init__(self, diagnoses: DataFrame) -> None:
        text_variants = diagnoses.select("tpg_id", *_TEXT_COLUMNS).distinct()
        default_text = F.max(struct(*_TEXT_COLUMNS)).alias("_usual")
        self._usual = stage(text_variants.groupBy("tpg_id").agg(default_text))

    def left_out(self, df: DataFrame) -> DataFrame:
        """Replace the text columns with `other_texts`, null where they match the defaults."""
        row_text = struct(*_TEXT_COLUMNS)
        text_override = when(~row_text.eqNullSafe(col("_usual")), row_text)
        with_defaults = df.join(self._usual, "tpg_id", "left")
        return with_defaults.withColumn("other_texts", text_override).drop(
            "_usual", *_TEXT_COLUMNS
        )

    def restored(self, df: DataFrame) -> DataFrame:
        """Restore the text columns removed by `left_out`."""
        text_columns = {
            name: coalesce("other_texts", "_usual")[name] for name in _TEXT_COLUMNS
        }
        with_defaults = df.join(self._usual, "tpg_id", "left")
        return with_defaults.withColumns(text_columns).drop("other_texts", "_usual")
