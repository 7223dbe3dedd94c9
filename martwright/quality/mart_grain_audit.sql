-- Keys with several mart rows, and the columns in which those rows differ.
WITH records AS (
    SELECT 'patients' AS mart, pat_id1 AS key_value, to_json(m) AS record FROM $patients_mart m
    UNION ALL SELECT 'codes', prs_id, to_json(m) FROM $codes_mart m
    UNION ALL SELECT 'visits', sch_set_id, to_json(m) FROM $visits_mart m
    UNION ALL SELECT 'charges', chg_id, to_json(m) FROM $charges_mart m
    UNION ALL SELECT 'drugs', rxa_set_id, to_json(m) FROM $drugs_mart m
), cells AS (
    SELECT *, unnest(json_keys(record)) AS name
    FROM (SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY mart, key_value) > 1)
), differing AS (
    SELECT mart, key_value, name, count(*) AS row_count
    FROM cells
    GROUP BY mart, key_value, name
    HAVING count(DISTINCT [record ->> name]) > 1
)
SELECT mart, key_value, row_count, list(name ORDER BY name) AS differing_columns
FROM differing
GROUP BY mart, key_value, row_count
