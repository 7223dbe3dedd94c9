"""Tables for observational research: feeds, eras, cohorts, a common data model and its release."""

from martwright.research.cohorts import patient_summary, similar_patients
from martwright.research.orders import diagnosis_gap_fill, observation_orders_mart
from martwright.research.therapy import lines_of_therapy

__all__ = [
    "diagnosis_gap_fill",
    "lines_of_therapy",
    "observation_orders_mart",
    "patient_summary",
    "similar_patients",
]
