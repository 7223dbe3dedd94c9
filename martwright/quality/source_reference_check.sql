-- Null, zero, matched and orphan rows on every link that the marts follow.
WITH links(table_name, column_name, target) AS (
    VALUES ('schedule_rev', 'pat_id1', 'patient'), ('charge', 'pat_id1', 'patient'),
           ('pharm_adm', 'pat_id1', 'patient'), ('vw_schedule', 'sch_id', 'schedule_rev'),
           ('charge', 'sch_id', 'schedule_rev'), ('charge', 'prs_id', 'cpt'),
           ('obs_req', 'prs_id', 'cpt'), ('obs_req', 'orc_set_id', 'clinical_orders'),
           ('pharm_adm', 'orc_set_id', 'clinical_orders'), ('pharm_adm', 'adm_code', 'drug'),
           ('pharm_adm', 'adm_units', 'obs_def'), ('charge', 'rend_fac_id', 'facility'),
           ('charge', 'tpg_id1', 'topog'), ('charge', 'tpg_id2', 'topog'),
           ('charge', 'tpg_id3', 'topog'), ('charge', 'tpg_id4', 'topog')
), cells AS (
    SELECT 'schedule_rev' AS table_name, 'pat_id1' AS column_name, pat_id1 AS id FROM schedule_rev
    UNION ALL SELECT 'vw_schedule', 'sch_id', sch_id FROM vw_schedule
    UNION ALL SELECT 'obs_req', name, id
    FROM obs_req UNPIVOT INCLUDE NULLS (id FOR name IN (prs_id, orc_set_id))
    UNION ALL SELECT 'pharm_adm', name, id
    FROM pharm_adm UNPIVOT INCLUDE NULLS (id FOR name IN (pat_id1, orc_set_id, adm_code, adm_units))
    UNION ALL SELECT 'charge', name, id
    FROM charge UNPIVOT INCLUDE NULLS (
        id FOR name IN (pat_id1, sch_id, prs_id, rend_fac_id, tpg_id1, tpg_id2, tpg_id3, tpg_id4))
), targets AS (
    SELECT 'patient' AS target, pat_id1 AS id FROM patient
    UNION SELECT 'schedule_rev', sch_id FROM schedule_rev
    UNION SELECT 'cpt', prs_id FROM cpt
    UNION SELECT 'clinical_orders', orc_set_id FROM clinical_orders
    UNION SELECT 'drug', drg_id FROM drug
    UNION SELECT kind, entry_id FROM code_book
)
SELECT l.table_name, l.column_name, count(c.table_name) AS total_rows,
       count(c.table_name) FILTER (c.id IS NULL) AS null_rows,
       count(*) FILTER (c.id = 0) AS zero_rows,
       count(*) FILTER (c.id <> 0 AND t.id IS NOT NULL) AS matched_rows,
       count(*) FILTER (c.id <> 0 AND t.id IS NULL) AS orphan_rows
FROM links l
LEFT JOIN cells c ON c.table_name = l.table_name AND c.column_name = l.column_name
LEFT JOIN targets t ON t.target = l.target AND t.id = c.id
GROUP BY l.table_name, l.column_name
