-- Each status in use and the outcome that it stands for.
SELECT letter AS status,
       CASE WHEN letter IN ('F', 'O') THEN 'captured' WHEN letter = 'N' THEN 'no_shows'
            WHEN letter = 'X' THEN 'cancelled' WHEN letter IS NULL THEN 'unstatused'
            ELSE 'other_status' END AS outcome,
       count(DISTINCT sch_id) AS appointments,
       min(app_dttm)::DATE AS first_date, max(app_dttm)::DATE AS last_date
FROM (SELECT *, nullif(upper(rtrim(status, ' ')), '') AS letter FROM vw_schedule)
GROUP BY letter
