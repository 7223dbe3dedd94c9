-- Captured appointments with no charge entered from a day before to a week after.
SELECT DISTINCT v.sch_id, r.sch_set_id, v.pat_id1, v.app_dttm
FROM vw_schedule v JOIN schedule_rev r ON r.sch_id = v.sch_id
WHERE upper(rtrim(v.status, ' ')) IN ('F', 'O') AND v.pat_id1 IS NOT NULL
  AND v.app_dttm IS NOT NULL AND r.sch_set_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM charge c JOIN schedule_rev s ON s.sch_id = c.sch_id
      WHERE s.sch_set_id = r.sch_set_id AND c.pat_id1 = v.pat_id1 AND c.is_void = 0
        AND c.create_dttm BETWEEN v.app_dttm - INTERVAL 24 HOUR AND v.app_dttm + INTERVAL 7 DAY)
