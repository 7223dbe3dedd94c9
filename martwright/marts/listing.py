"""Registry of the six marts, their delta tables and their dependencies."""

from martwright.marts.charges import CHARGES
from martwright.marts.codes import CODES
from martwright.marts.diagnoses import DIAGNOSES
from martwright.marts.drugs import DRUGS
from martwright.marts.patients import PATIENTS
from martwright.marts.visits import VISITS

# In topological order: every mart is listed after its dependencies.
MART_DEPENDENCIES = {
    PATIENTS: (),
    CODES: (),
    VISITS: (PATIENTS, CODES),
    CHARGES: (PATIENTS, CODES, VISITS),
    DIAGNOSES: (CHARGES,),
    DRUGS: (VISITS,),
}

MARTS = tuple(MART_DEPENDENCIES)
FULL_REFRESH_MARTS = (PATIENTS, CODES)
INCREMENTAL_MARTS = (VISITS, CHARGES, DIAGNOSES, DRUGS)
MARTS_WITH_DELTAS = (VISITS, CHARGES, DIAGNOSES)
DELTAS = tuple(mart.delta for mart in MARTS_WITH_DELTAS)
