-- The daily peak per location, by counting what is running at each start.
WITH booked AS MATERIALIZED (
    SELECT DISTINCT sch_id, location_id, app_dttm::DATE AS appt_date, app_dttm, duration_time
    FROM vw_schedule
    WHERE upper(rtrim(status, ' ')) IN ('F', 'O') AND location_id IS NOT NULL
      AND app_dttm IS NOT NULL AND duration_time BETWEEN 1 AND 1440
), loads AS (
    SELECT a.*, count(*) AS running
    FROM booked a
    JOIN booked b ON b.location_id = a.location_id AND b.appt_date = a.appt_date
     AND b.app_dttm <= a.app_dttm AND a.app_dttm < b.app_dttm + to_minutes(b.duration_time)
    GROUP BY ALL
)
SELECT location_id, appt_date, count(*) AS appointments,
       sum(duration_time)::BIGINT AS booked_minutes, max(running) AS peak_load,
       first(app_dttm ORDER BY running DESC, app_dttm) AS peak_dttm
FROM loads
GROUP BY location_id, appt_date
