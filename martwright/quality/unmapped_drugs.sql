-- Administered drugs without a standard code, most used first.
WITH used AS (
    SELECT adm_code, drg_id, med_id, count(DISTINCT rxa_set_id) AS administrations,
           count(DISTINCT pat_id1) AS patients,
           administrations / sum(administrations) OVER () AS share
    FROM $described_administrations
    GROUP BY adm_code, drg_id, med_id
)
SELECT adm_code,
       CASE WHEN adm_code = 0 THEN 'no_drug' WHEN drg_id IS NULL THEN 'unknown_drug'
            WHEN med_id IS NULL THEN 'no_med_id' ELSE 'no_mapping' END AS reason,
       administrations, patients, share,
       row_number() OVER (ORDER BY administrations DESC, adm_code)::INT AS priority
FROM used LEFT JOIN $best_vocabulary_codes USING (med_id)
WHERE rxnorm_code_value IS NULL AND cvx_code_value IS NULL
