-- Charges with a faulty appointment id, and the nearest captured appointment.
WITH judged AS (
    SELECT c.chg_id, c.pat_id1, c.proc_dttm,
           CASE WHEN c.sch_id IS NULL OR c.sch_id = 0 THEN 'missing'
                WHEN r.sch_set_id IS NULL THEN 'dangling'
                WHEN NOT EXISTS (SELECT 1 FROM schedule_rev s JOIN vw_schedule v USING (sch_id)
                                 WHERE s.sch_set_id = r.sch_set_id AND v.pat_id1 = c.pat_id1
                                   AND v.app_dttm::DATE = c.proc_dttm::DATE) THEN 'mismatch'
           END AS fault
    FROM charge c LEFT JOIN schedule_rev r ON r.sch_id = c.sch_id
    WHERE c.pat_id1 IS NOT NULL AND c.proc_dttm IS NOT NULL
)
SELECT DISTINCT ON (chg_id) chg_id, fault, sch_id AS suggested_sch_id, app_dttm AS suggested_dttm
FROM judged j
LEFT JOIN (SELECT * FROM vw_schedule WHERE upper(rtrim(status, ' ')) IN ('F', 'O')) v
  ON v.pat_id1 = j.pat_id1
 AND v.app_dttm BETWEEN j.proc_dttm - INTERVAL 24 HOUR AND j.proc_dttm + INTERVAL 24 HOUR
WHERE fault IS NOT NULL
ORDER BY abs(epoch_us(app_dttm) - epoch_us(proc_dttm)), app_dttm, sch_id
