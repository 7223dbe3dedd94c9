-- Runs of a patient's doses of one ingredient, at most 30 days apart.
WITH spans AS (
    SELECT pat_id1, rxa_set_id, lower(trim(drug_generic_name, ' ')) AS ingredient,
           adm_start_dttm::DATE AS first_day,
           greatest(adm_start_dttm, adm_end_dttm)::DATE AS last_day
    FROM $described_administrations
    WHERE pat_id1 IS NOT NULL AND ingredient <> ''
), openings AS (
    SELECT DISTINCT pat_id1, ingredient, first_day AS era_start
    FROM spans s
    WHERE NOT EXISTS (SELECT 1 FROM spans e
                      WHERE e.pat_id1 = s.pat_id1 AND e.ingredient = s.ingredient
                        AND e.first_day < s.first_day AND s.first_day - e.last_day <= 30)
)
SELECT s.pat_id1, s.ingredient, era_start, max(last_day) AS era_end,
       count(DISTINCT rxa_set_id) AS administrations, count(DISTINCT first_day) AS dosing_days
FROM spans s
ASOF JOIN openings o
  ON s.pat_id1 = o.pat_id1 AND s.ingredient = o.ingredient AND first_day >= era_start
GROUP BY s.pat_id1, s.ingredient, era_start
