-- Runs of a patient's days with one diagnosis, at most 30 days apart.
WITH marked AS (
    SELECT *, appt_date - lag(appt_date) OVER (PARTITION BY pat_id1, tpg_id ORDER BY appt_date)
               AS gap
    FROM (SELECT DISTINCT pat_id1, tpg_id, appt_date FROM $diagnoses_mart)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
               OVER (PARTITION BY pat_id1, tpg_id ORDER BY appt_date)::INT AS era_number
    FROM marked
)
SELECT pat_id1, tpg_id, era_number, min(appt_date) AS era_start, max(appt_date) AS era_end,
       count(*) AS diagnosis_days
FROM numbered
GROUP BY pat_id1, tpg_id, era_number
