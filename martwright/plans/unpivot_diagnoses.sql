-- The filled diagnosis slots of staged charges.
SELECT DISTINCT pat_id1, appt_date, visit_key, tpg_id
FROM $charges_mart UNPIVOT (tpg_id FOR slot IN (tpg_id1, tpg_id2, tpg_id3, tpg_id4))
