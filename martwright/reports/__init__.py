"""Operational and clinical reports."""

from martwright.reports.attendance import (
    active_patient_census,
    follow_up_retention,
    visit_volume_rollup,
)
from martwright.reports.billing import (
    approx_patient_counts,
    charge_capture_lag,
    coding_audit_sample,
    drug_waste,
)
from martwright.reports.diagnoses import diagnosis_pairs, top_diagnoses
from martwright.reports.providers import provider_handoff_rank, responsible_providers
from martwright.reports.radiation import chemoradiation_cohort, radiation_courses
from martwright.reports.scheduling import (
    appointment_outcomes,
    location_peak_load,
    order_wait_times,
)
from martwright.reports.treatment import (
    cumulative_doses,
    frequent_drug_combinations,
    time_to_treatment,
)

__all__ = [
    "active_patient_census",
    "appointment_outcomes",
    "approx_patient_counts",
    "charge_capture_lag",
    "chemoradiation_cohort",
    "coding_audit_sample",
    "cumulative_doses",
    "diagnosis_pairs",
    "drug_waste",
    "follow_up_retention",
    "frequent_drug_combinations",
    "location_peak_load",
    "order_wait_times",
    "provider_handoff_rank",
    "radiation_courses",
    "responsible_providers",
    "time_to_treatment",
    "top_diagnoses",
    "visit_volume_rollup",
]
