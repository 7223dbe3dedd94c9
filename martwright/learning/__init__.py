"""Machine learning models trained on the clinic's historical data."""

from martwright.learning.forecast import visit_volume_forecast
from martwright.learning.no_shows import no_show_risk
from martwright.learning.segments import patient_segments
from martwright.learning.suggestions import diagnosis_suggestions
from martwright.learning.suspects import suspected_test_patients

__all__ = [
    "diagnosis_suggestions",
    "no_show_risk",
    "patient_segments",
    "suspected_test_patients",
    "visit_volume_forecast",
]
