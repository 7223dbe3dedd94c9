-- The distinct diagnoses coded for each patient, day and visit key.
WITH staged_charges AS MATERIALIZED $charges_mart
SELECT * FROM $diagnoses_of_staged_charges
