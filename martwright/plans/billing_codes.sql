-- Clinical codes with the numbered procedures that their cpt_code names.
SELECT prs_id, cpt_code, hsp_code, description AS cpt_desc, p.*
FROM cpt JOIN proc_dim p ON lower(rtrim(left(cpt_code, 5), ' ')) = lower(rtrim(proc_cd, ' '))
WHERE regexp_matches(proc_cd, '^[0-9]') AND prs_id NOT IN (SELECT prs_id FROM $administrative_codes)
