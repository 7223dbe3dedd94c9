-- What the nine views show after a load at the cut-off and after a refresh on everything.
WITH patients AS MATERIALIZED $patients_mart,
grown AS MATERIALIZED (
    SELECT 'visits' AS mart, pat_id1, run_date FROM $visits_refresh
    UNION ALL SELECT 'charges', pat_id1, run_date FROM $charges_refresh
    UNION ALL SELECT 'diagnoses', pat_id1, run_date FROM $diagnoses_refresh
    UNION ALL SELECT 'drugs', pat_id1, run_date FROM $drugs_refresh
), runs(run_number, run_time) AS (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-01-02')),
shown AS (
    SELECT run_number, mart AS table_name, pat_id1, run_date FROM grown, runs
    WHERE run_date <= run_time
    UNION ALL SELECT run_number, mart || '_delta', pat_id1, run_date FROM grown, runs
    WHERE run_date = run_time
    UNION ALL SELECT run_number, 'patients', pat_id1, run_time FROM patients, runs
    UNION ALL SELECT run_number, 'codes', NULL, run_time FROM $codes_mart, runs
), layouts AS (
    SELECT ['patients'] AS names, list(column_name) AS column_names FROM (DESCRIBE $patients_mart)
    UNION ALL SELECT ['codes'], list(column_name) FROM (DESCRIBE $codes_mart)
    UNION ALL SELECT ['visits', 'visits_delta'], list(column_name) FROM (DESCRIBE $visits_mart)
    UNION ALL SELECT ['charges', 'charges_delta'], list(column_name) FROM (DESCRIBE $charges_mart)
    UNION ALL SELECT ['diagnoses', 'diagnoses_delta'], list(column_name)
              FROM (DESCRIBE $diagnoses_mart)
    UNION ALL SELECT ['drugs'], list(column_name) FROM (DESCRIBE $drugs_mart)
)
SELECT run_number, table_name, column_names, count(run_date) AS row_count,
       if(table_name = 'codes', NULL, count(*) FILTER (pat_id1 IN $real_patients))
           AS real_patient_rows,
       max(run_date) AS latest_run_date
FROM (SELECT run_number, unnest(names) AS table_name, column_names FROM layouts, runs)
LEFT JOIN shown USING (run_number, table_name)
GROUP BY run_number, table_name, column_names
