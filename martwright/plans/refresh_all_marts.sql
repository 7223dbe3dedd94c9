-- The size of the nine tables after each of three refreshes.
WITH stored AS MATERIALIZED $rows_after_two_refreshes,
slots AS (
    SELECT run_number, TIMESTAMP '2023-12-31' + to_days(run_number) AS run_time,
           unnest(['patients', 'codes', 'visits', 'charges', 'diagnoses', 'drugs',
                   'visits_delta', 'charges_delta', 'diagnoses_delta']) AS table_name
    FROM unnest([1, 2, 3]) AS runs(run_number)
)
SELECT t.run_number, t.table_name, count(s.run_date) AS row_count,
       max(if(s.table_name IN ('patients', 'codes'), t.run_time, s.run_date)) AS latest_run_date
FROM slots t
LEFT JOIN stored s
  ON s.table_name = replace(t.table_name, '_delta', '')
 AND CASE WHEN t.table_name IN ('patients', 'codes') THEN true
          WHEN t.table_name LIKE '%delta' THEN s.run_date = t.run_time
          ELSE s.run_date <= t.run_time END
GROUP BY t.run_number, t.table_name
