-- Finalized charges linked to the rows of `staged_visits`, which the enclosing statement defines.
SELECT DISTINCT c.chg_id, c.pat_id1, c.proc_dttm::DATE AS appt_date,
       coalesce(v.visit_key,
                concat(strftime(c.create_dttm, '%Y%m%d'), '-', c.chg_id, '-', c.pat_id1))
           AS visit_key,
       coalesce(r.sch_set_id, 0) AS sch_set_id, v.appt_dttm, v.activity, v.sch_loc,
       v.provider_id AS sch_provider_id
FROM $eligible_charges c
LEFT JOIN schedule_rev r ON r.sch_id = c.sch_id
LEFT JOIN staged_visits v ON v.sch_set_id = r.sch_set_id
