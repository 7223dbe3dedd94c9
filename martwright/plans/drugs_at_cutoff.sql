-- The drug mart as loaded from the chartings and revisions entered before 2021.
WITH charted AS (SELECT * FROM pharm_adm WHERE create_dttm < TIMESTAMP '2021-01-01'),
staged_visits AS MATERIALIZED $visits_at_cutoff
SELECT * FROM (WITH pharm_adm AS (SELECT * FROM charted) SELECT * FROM $drugs_of_staged_visits)
