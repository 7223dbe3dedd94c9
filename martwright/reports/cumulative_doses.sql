-- Daily and running amounts of each anticancer ingredient per patient and unit.
WITH counted AS (
    SELECT DISTINCT ON (pat_id1, ingredient, adm_units, rxa_set_id)
           pat_id1, lower(trim(drug_generic_name, ' ')) AS ingredient, adm_units,
           adm_start_dttm::DATE AS adm_date, adm_amount
    FROM $described_administrations
    WHERE lower(rtrim(drug_type, ' ')) = 'anticancer' AND adm_amount > 0
      AND pat_id1 IS NOT NULL AND adm_units IS NOT NULL AND ingredient <> ''
    ORDER BY adm_start_dttm DESC, adm_amount DESC
)
SELECT pat_id1, ingredient, adm_units, adm_date, sum(adm_amount)::DECIMAL(28, 4) AS day_amount,
       sum(day_amount) OVER so_far::DECIMAL(28, 4) AS cumulative_amount,
       row_number() OVER so_far::INT AS dosing_day
FROM counted
GROUP BY pat_id1, ingredient, adm_units, adm_date
WINDOW so_far AS (PARTITION BY pat_id1, ingredient, adm_units ORDER BY adm_date)
