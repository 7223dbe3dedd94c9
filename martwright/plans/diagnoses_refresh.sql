-- Each patient-day diagnosis under the visit keys that it had in the run that first saw it.
WITH staged_charges AS MATERIALIZED $charges_refresh
SELECT * FROM $diagnoses_of_staged_charges
QUALIFY run_date = min(run_date) OVER (PARTITION BY pat_id1, appt_date, tpg_id)
