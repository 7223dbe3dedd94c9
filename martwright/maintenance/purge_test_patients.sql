-- What the four fact marts lose once names that start with 'training,' count as test records.
WITH unwanted AS (
    SELECT pat_id1 FROM $patients_mart
    GROUP BY pat_id1
    HAVING bool_and(is_valid = 'N' OR pat_name ILIKE 'training,%')
), facts AS (
    SELECT 'visits' AS mart, pat_id1 FROM $visits_mart
    UNION ALL SELECT 'charges', pat_id1 FROM $charges_mart
    UNION ALL SELECT 'diagnoses', pat_id1 FROM $diagnoses_mart
    UNION ALL SELECT 'drugs', pat_id1 FROM $drugs_mart
)
SELECT m.mart, count(f.mart) AS rows_before, count(u.pat_id1) AS rows_removed,
       rows_before - rows_removed AS rows_after, count(DISTINCT u.pat_id1) AS patients_removed
FROM unnest(['visits', 'charges', 'diagnoses', 'drugs']) AS m(mart)
LEFT JOIN facts f ON f.mart = m.mart
LEFT JOIN unwanted u ON u.pat_id1 = f.pat_id1
GROUP BY m.mart
