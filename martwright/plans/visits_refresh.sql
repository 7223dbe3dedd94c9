-- The visit mart after a load at the cut-off and a refresh on everything.
WITH first_visits AS MATERIALIZED $visits_at_cutoff
SELECT * FROM first_visits
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-01-02' AS run_date)
FROM $visits_mart
WHERE sch_set_id NOT IN (SELECT sch_set_id FROM first_visits)
