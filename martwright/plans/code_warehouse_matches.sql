-- Pairs of a clinic code and a warehouse procedure, by route.
WITH stems AS (
    SELECT prs_id,
           lower(rtrim(left(cpt_code, 5), ' ')) AS code_stem,
           lower(rtrim(left(hsp_code, 5), ' ')) AS site_stem,
           prs_id NOT IN (SELECT prs_id FROM $administrative_codes) AS clinical
    FROM cpt
), procedures AS (
    SELECT proc_key, proc_cd, lower(rtrim(proc_cd, ' ')) AS code FROM proc_dim
)
SELECT prs_id, proc_key, 'billing' AS route, proc_cd
FROM stems JOIN procedures ON code_stem = code
WHERE clinical AND regexp_matches(code, '^[0-9]')
UNION ALL
SELECT prs_id, proc_key, 'drug', proc_cd
FROM stems JOIN procedures ON site_stem = code
WHERE clinical AND regexp_matches(code, '^[acgjpqs]')
UNION ALL
SELECT prs_id, proc_key, 'ordering', proc_cd
FROM stems JOIN procedures ON code_stem = code
WHERE code <> '' AND prs_id IN (SELECT prs_id FROM $ordering_codes)
