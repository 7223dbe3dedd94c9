-- One summary row per real patient.
WITH seen AS MATERIALIZED $visits_mart, diagnosed AS MATERIALIZED $diagnoses_mart
SELECT pat_id1,
       (SELECT min(appt_date) FROM seen WHERE pat_id1 = p.pat_id1) AS first_visit,
       (SELECT max(appt_date) FROM seen WHERE pat_id1 = p.pat_id1) AS last_visit,
       (SELECT count(DISTINCT appt_date) FROM seen WHERE pat_id1 = p.pat_id1) AS visit_days,
       (SELECT count(DISTINCT chg_id) FROM $charges_mart WHERE pat_id1 = p.pat_id1) AS charges,
       (SELECT count(DISTINCT tpg_id) FROM diagnosed WHERE pat_id1 = p.pat_id1) AS diagnoses,
       (SELECT count(DISTINCT rxa_set_id) FROM $drugs_mart WHERE pat_id1 = p.pat_id1)
           AS administrations,
       (SELECT tpg_id FROM diagnosed WHERE pat_id1 = p.pat_id1
        GROUP BY tpg_id ORDER BY count(DISTINCT appt_date) DESC, tpg_id LIMIT 1) AS main_tpg_id
FROM $real_patients p
