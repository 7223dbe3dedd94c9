-- The winning RxNorm and CVX candidate of each drug.
WITH winners AS (
    SELECT DISTINCT ON (med_id, code_set) med_id, code_set, code_value, code_type
    FROM drug_code_mapping
    WHERE med_id IS NOT NULL AND code_set IN (1, 2)
    ORDER BY best_match DESC NULLS LAST, code_value DESC NULLS LAST, code_type DESC NULLS LAST
)
SELECT med_id,
       max(code_value) FILTER (code_set = 1) AS rxnorm_code_value,
       max(code_type) FILTER (code_set = 1) AS rxnorm_code_type,
       max(code_value) FILTER (code_set = 2) AS cvx_code_value,
       max(code_type) FILTER (code_set = 2) AS cvx_code_type
FROM winners
GROUP BY med_id
