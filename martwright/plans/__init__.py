"""Jobs that load and refresh the six marts."""

from martwright.plans.loads import (
    charges_mart,
    codes_mart,
    diagnoses_mart,
    drugs_mart,
    patients_mart,
    visits_mart,
)
from martwright.plans.replays import (
    charges_refresh,
    diagnoses_refresh,
    drugs_refresh,
    drugs_refresh_by_key,
    mart_sql_views,
    refresh_all_marts,
    visits_refresh,
)
from martwright.plans.steps import (
    administrative_codes,
    appointment_facilities,
    best_vocabulary_codes,
    billing_codes,
    charge_visit_links,
    code_warehouse_matches,
    described_administrations,
    eligible_charges,
    eligible_visit_sets,
    hcpcs_codes,
    non_administrative_codes,
    ordering_codes,
    patient_roster,
    scheduling_codes,
    unpivot_diagnoses,
)

__all__ = [
    "administrative_codes",
    "appointment_facilities",
    "best_vocabulary_codes",
    "billing_codes",
    "charge_visit_links",
    "charges_mart",
    "charges_refresh",
    "code_warehouse_matches",
    "codes_mart",
    "described_administrations",
    "diagnoses_mart",
    "diagnoses_refresh",
    "drugs_mart",
    "drugs_refresh",
    "drugs_refresh_by_key",
    "eligible_charges",
    "eligible_visit_sets",
    "hcpcs_codes",
    "mart_sql_views",
    "non_administrative_codes",
    "ordering_codes",
    "patient_roster",
    "patients_mart",
    "refresh_all_marts",
    "scheduling_codes",
    "unpivot_diagnoses",
    "visits_mart",
    "visits_refresh",
]
