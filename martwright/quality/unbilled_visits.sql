-- Staged visits without a staged charge.
WITH unbilled AS (
    SELECT sch_set_id, max(appt_date) AS last_appt_date
    FROM $visits_mart
    WHERE sch_set_id NOT IN (SELECT sch_set_id FROM $charges_mart)
    GROUP BY sch_set_id
)
SELECT sch_set_id, last_appt_date, (DATE '2024-01-01' - last_appt_date)::INT AS age_days,
       count(DISTINCT chg_id) AS source_charges,
       count(DISTINCT chg_id)
           FILTER (is_void = 0 AND (reviewed = 1 AND 1 IN (prof_esi, tech_esi)) IS NOT TRUE)
           AS pending_charges,
       CASE WHEN source_charges = 0 THEN 'no_charge' WHEN pending_charges > 0 THEN 'pending'
            ELSE 'nothing_billable' END AS reason
FROM unbilled JOIN schedule_rev USING (sch_set_id) LEFT JOIN charge USING (sch_id)
GROUP BY sch_set_id, last_appt_date
