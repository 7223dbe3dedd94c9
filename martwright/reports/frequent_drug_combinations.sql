-- Frequent sets of ingredients, grown one ingredient at a time.
WITH RECURSIVE held AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY pat_id1, adm_start_dttm::DATE) AS basket,
           lower(trim(drug_generic_name, ' ')) AS ingredient
    FROM $described_administrations
    WHERE pat_id1 IS NOT NULL AND ingredient <> ''
), frequent(basket, ingredients, total) AS (
    SELECT basket, [ingredient], max(basket) OVER () FROM held
    UNION ALL
    SELECT basket, list_append(ingredients, ingredient), total
    FROM frequent JOIN held USING (basket)
    WHERE ingredient > ingredients[-1]
    QUALIFY count(*) OVER (PARTITION BY ingredients, ingredient) * 200 >= greatest(total, 600)
)
SELECT ingredients, len(ingredients)::INT AS set_size, count(*) AS baskets,
       count(*) / total AS support
FROM frequent
WHERE len(ingredients) > 1
GROUP BY ingredients, total
