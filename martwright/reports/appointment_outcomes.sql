-- Appointment outcomes per department and month, with no-show rates.
WITH monthly AS (
    SELECT upper(rtrim(dept, ' ')) AS dept, date_trunc('month', app_dttm)::DATE AS month_start,
           count(*) FILTER (letter IN ('F', 'O')) AS captured,
           count(*) FILTER (letter = 'N') AS no_shows,
           count(*) FILTER (letter = 'X') AS cancelled,
           count(*) FILTER (letter = '') AS unstatused,
           count(*) FILTER (letter NOT IN ('F', 'O', 'N', 'X', '')) AS other_status
    FROM (SELECT DISTINCT *, coalesce(upper(rtrim(status, ' ')), '') AS letter FROM vw_schedule)
    WHERE app_dttm >= TIMESTAMP '2010-01-01' AND pat_id1 IN $real_patients
    GROUP BY 1, 2
)
SELECT *, no_shows / nullif(captured + no_shows, 0) AS no_show_rate,
       sum(no_shows) OVER last_year / nullif(sum(captured + no_shows) OVER last_year, 0)
           AS trailing_rate
FROM monthly
WINDOW last_year AS (PARTITION BY dept ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
