-- Desk-work, deleted and invalid codes, with the first rule that holds.
SELECT prs_id, cpt_code, hsp_code,
       CASE WHEN site_code IN ('breakroom', 'huddle', 'downtime') THEN 'activity'
            WHEN prs_id IN (10891, 13797) THEN 'id'
            WHEN code = '' AND site_code LIKE 'x%' THEN 'deleted'
            WHEN code = 'x' OR code LIKE 'x99%' THEN 'invalid'
            WHEN code IN ('admin', 'fc', 'medrecords') THEN 'category' END AS reason
FROM (SELECT *, lower(rtrim(cpt_code, ' ')) AS code, lower(rtrim(hsp_code, ' ')) AS site_code
      FROM cpt)
WHERE reason IS NOT NULL
