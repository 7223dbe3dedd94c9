-- Runs of a patient's given doses, at most 120 minutes apart.
WITH marked AS (
    SELECT *, adm_dttm > lag(adm_dttm) OVER (PARTITION BY pat_id1 ORDER BY adm_dttm)
                         + INTERVAL 120 MINUTE AS opens
    FROM pharm_adm
    WHERE pat_id1 IS NOT NULL AND adm_dttm IS NOT NULL AND status_enum NOT IN (1, 4, 7)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pat_id1 ORDER BY adm_dttm) AS session
    FROM marked
)
SELECT pat_id1, min(adm_dttm) AS session_start, max(adm_dttm) AS session_end,
       count(DISTINCT rxa_set_id) AS administrations, count(DISTINCT nullif(adm_code, 0)) AS drugs
FROM numbered
GROUP BY pat_id1, session
