-- Finalized charges linked to a freshly loaded visit mart.
WITH staged_visits AS MATERIALIZED $visits_mart
SELECT * FROM $links_to_staged_visits
