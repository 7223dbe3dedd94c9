-- Clinical codes that were booked, or that belong to a scheduling category.
SELECT c.prs_id, coalesce(c.hsp_code, ' ') AS sch_activity,
       count(DISTINCT v.sch_id) AS appointments,
       coalesce(lower(rtrim(c.cpt_code, ' ')) IN ('clinicvisit', 'consult', 'infusion'), false)
           AS by_category
FROM cpt c
LEFT JOIN vw_schedule v ON lower(rtrim(v.activity, ' ')) = lower(rtrim(c.hsp_code, ' '))
WHERE c.prs_id NOT IN (SELECT prs_id FROM $administrative_codes)
GROUP BY c.prs_id, c.hsp_code, c.cpt_code
HAVING appointments > 0 OR by_category
