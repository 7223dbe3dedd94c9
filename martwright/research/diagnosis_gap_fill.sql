-- Visit days without a diagnosis, with that of the latest order of the last 30 days.
WITH gaps AS (
    SELECT visit_key, pat_id1, appt_date
    FROM $visits_mart ANTI JOIN $diagnoses_mart USING (pat_id1, appt_date)
    WHERE visit_key IS NOT NULL
), candidates AS (
    SELECT * FROM clinical_orders JOIN code_book ON kind = 'topog' AND entry_id = tpg_id
    WHERE version = 0
)
SELECT DISTINCT ON (visit_key) visit_key, g.pat_id1, appt_date, orc_set_id, tpg_id, diag_code,
       (appt_date - edit_dttm::DATE)::INT AS order_age_days
FROM gaps g
LEFT JOIN candidates c
  ON c.pat_id1 = g.pat_id1 AND edit_dttm::DATE BETWEEN appt_date - 30 AND appt_date
ORDER BY edit_dttm DESC, orc_set_id DESC
