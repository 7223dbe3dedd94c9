-- Doses given, with standard codes, current order and same-day visit.
WITH staged_visits AS MATERIALIZED $visits_mart
SELECT * FROM $drugs_of_staged_visits
