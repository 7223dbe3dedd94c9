-- Finalized billable charges with their visit, code, facility and diagnoses.
WITH staged_visits AS MATERIALIZED $visits_mart
SELECT * FROM $charges_of_staged_visits
