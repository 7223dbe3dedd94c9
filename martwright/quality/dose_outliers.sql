-- Doses more than five times above or below the median of their drug and unit.
WITH doses AS (
    SELECT DISTINCT rxa_set_id, adm_code, adm_units, adm_amount
    FROM pharm_adm
    WHERE status_enum NOT IN (1, 4, 7) AND adm_code <> 0
      AND adm_units IS NOT NULL AND adm_amount IS NOT NULL
), usual AS (
    SELECT adm_code, adm_units, median(adm_amount::DECIMAL(28, 6)) AS middle,
           count(*) AS group_doses
    FROM doses
    GROUP BY adm_code, adm_units
    HAVING group_doses >= 20 AND middle > 0
)
SELECT rxa_set_id, adm_code, adm_units, adm_amount, middle::DOUBLE AS median_amount, group_doses,
       if(adm_amount > middle, 'high', 'low') AS direction
FROM doses JOIN usual USING (adm_code, adm_units)
WHERE adm_amount > middle * 5 OR adm_amount::DECIMAL(28, 6) * 5 < middle
