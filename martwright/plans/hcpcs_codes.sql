-- Clinical codes with the drugs and supplies that their hsp_code names, and all waste codes.
SELECT prs_id, cpt_code, hsp_code, description AS cpt_desc, p.*
FROM cpt
LEFT JOIN (FROM proc_dim WHERE regexp_matches(lower(proc_cd), '^[acgjpqs]')) p
       ON lower(rtrim(left(hsp_code, 5), ' ')) = lower(rtrim(proc_cd, ' '))
WHERE (proc_key IS NOT NULL OR hsp_code ILIKE '%jw')
  AND prs_id NOT IN (SELECT prs_id FROM $administrative_codes)
