"""Data quality checks on the sources and marts, each producing a worklist for clinic staff."""

from martwright.quality.charges import (
    charge_exclusion_funnel,
    charge_link_repair,
    duplicate_charges,
    unbilled_visits,
)
from martwright.quality.codes import code_usage
from martwright.quality.drugs import (
    approx_charting_lag,
    dose_outliers,
    drugs_without_visit,
    high_water_mark_losses,
    unmapped_drugs,
)
from martwright.quality.grain import mart_grain_audit
from martwright.quality.patients import (
    duplicate_patient_candidates,
    patient_identity_clusters,
    patient_rule_hits,
)
from martwright.quality.schedule import (
    appointment_status_usage,
    reused_appointment_slips,
)
from martwright.quality.sources import source_column_profile, source_reference_check

__all__ = [
    "appointment_status_usage",
    "approx_charting_lag",
    "charge_exclusion_funnel",
    "charge_link_repair",
    "code_usage",
    "dose_outliers",
    "drugs_without_visit",
    "duplicate_charges",
    "duplicate_patient_candidates",
    "high_water_mark_losses",
    "mart_grain_audit",
    "patient_identity_clusters",
    "patient_rule_hits",
    "reused_appointment_slips",
    "source_column_profile",
    "source_reference_check",
    "unbilled_visits",
    "unmapped_drugs",
]
