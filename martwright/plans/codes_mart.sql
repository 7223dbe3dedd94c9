-- Every code with its usage flags, once per warehouse procedure that it matches.
WITH matches AS MATERIALIZED $code_warehouse_matches
SELECT c.prs_id, c.cpt_code, c.hsp_code, coalesce(c.drg_id, 0) AS drg_id,
       c.description AS cpt_desc,
       if(a.prs_id IS NOT NULL, 'Y', 'N') AS is_administrative,
       if(c.prs_id IN (SELECT prs_id FROM matches WHERE route = 'billing'), 'Y', 'N') AS is_billing,
       if(c.prs_id IN (SELECT prs_id FROM matches WHERE route = 'drug')
          OR (a.prs_id IS NULL AND c.hsp_code ILIKE '%jw'), 'Y', 'N') AS is_drug,
       if(s.prs_id IS NOT NULL, 'Y', 'N') AS is_scheduling,
       if(c.prs_id IN (SELECT prs_id FROM $ordering_codes), 'Y', 'N') AS is_ordering,
       coalesce(p.proc_cd, ' ') AS proc_cd, coalesce(p.proc_name, ' ') AS proc_name,
       coalesce(p.proc_cat, ' ') AS proc_cat, coalesce(p.proc_group_cat, ' ') AS proc_group_cat,
       coalesce(m.proc_key, 0) AS proc_key, coalesce(s.sch_activity, ' ') AS sch_activity,
       TIMESTAMP '2024-01-01' AS run_date
FROM cpt c
LEFT JOIN $administrative_codes a ON a.prs_id = c.prs_id
LEFT JOIN $scheduling_codes s ON s.prs_id = c.prs_id
LEFT JOIN (SELECT DISTINCT prs_id, proc_key FROM matches) m ON m.prs_id = c.prs_id
LEFT JOIN proc_dim p ON p.proc_key = m.proc_key AND rtrim(p.proc_cd, ' ') <> '?'
