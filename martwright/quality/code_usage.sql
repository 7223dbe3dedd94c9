-- Uses of every code.
WITH uses AS (
    SELECT prs_id, 'booked' AS kind, sch_id AS record, app_dttm AS used_at
    FROM cpt JOIN vw_schedule ON lower(rtrim(activity, ' ')) = lower(rtrim(hsp_code, ' '))
    UNION ALL SELECT prs_id, 'charged', chg_id, proc_dttm FROM charge
    UNION ALL SELECT prs_id, 'ordered', orc_set_id, obs_dttm FROM obs_req
    UNION ALL SELECT prs_id, 'given', rxa_set_id, adm_dttm FROM pharm_adm
)
SELECT c.prs_id, count(DISTINCT record) FILTER (kind = 'booked') AS appointments,
       count(DISTINCT record) FILTER (kind = 'charged') AS charges,
       count(DISTINCT record) FILTER (kind = 'ordered') AS order_sets,
       count(DISTINCT record) FILTER (kind = 'given') AS administrations,
       max(used_at)::DATE AS last_used,
       (SELECT count(*) FROM cpt o
        WHERE o.prs_id <> c.prs_id AND rtrim(o.hsp_code, ' ') <> ''
          AND lower(rtrim(o.hsp_code, ' ')) = lower(rtrim(c.hsp_code, ' ')))
           AS codes_sharing_activity
FROM cpt c LEFT JOIN uses u ON u.prs_id = c.prs_id
GROUP BY c.prs_id, c.hsp_code
