-- The provider on most of each visit's charges.
WITH leaders AS (
    SELECT DISTINCT ON (sch_set_id) sch_set_id, chg_provider_id, count(DISTINCT chg_id) AS own,
           sum(own) OVER (PARTITION BY sch_set_id)::BIGINT AS total
    FROM $charges_mart
    WHERE chg_provider_id IS NOT NULL
    GROUP BY sch_set_id, chg_provider_id
    ORDER BY own DESC, chg_provider_id
)
SELECT sch_set_id, coalesce(total, 0) AS charges, chg_provider_id AS responsible_provider_id,
       own / total AS provider_share,
       if(total > 0, count(*) FILTER (provider_id = chg_provider_id) > 0, NULL) AS was_scheduled
FROM $visits_mart LEFT JOIN leaders USING (sch_set_id)
GROUP BY sch_set_id, total, own, chg_provider_id
