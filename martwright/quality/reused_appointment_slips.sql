-- Slips with several statuses or several appointment days.
SELECT sch_set_id, count(DISTINCT sch_id) AS revisions,
       list_sort(list_distinct(flatten(list(
           [nullif(upper(trim(piece, ' ')), '')
            FOR piece IN string_split(coalesce(status_hist, ''), ',')])))) AS statuses,
       count(DISTINCT app_dttm::DATE) AS appointment_days,
       min(app_dttm::DATE) AS first_date, max(app_dttm::DATE) AS last_date
FROM schedule_rev LEFT JOIN vw_schedule USING (sch_id)
WHERE sch_set_id IS NOT NULL
GROUP BY sch_set_id
HAVING len(statuses) > 1 OR appointment_days > 1
