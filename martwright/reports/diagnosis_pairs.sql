-- Pairs of diagnoses that at least three patients both have.
WITH held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tpg_id) AS patients
    FROM (SELECT DISTINCT pat_id1, tpg_id FROM $diagnoses_mart)
)
SELECT a.tpg_id AS tpg_id_a, b.tpg_id AS tpg_id_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT pat_id1) FROM held) / (a.patients * b.patients) AS lift
FROM held a JOIN held b ON a.pat_id1 = b.pat_id1 AND a.tpg_id < b.tpg_id
GROUP BY a.tpg_id, b.tpg_id, a.patients, b.patients
HAVING count(*) >= 3
