-- One row per row of the nine tables after a load at the cut-off and a refresh on everything.
WITH appended AS MATERIALIZED (
    SELECT 'visits' AS table_name, run_date FROM $visits_refresh
    UNION ALL SELECT 'charges', run_date FROM $charges_refresh
    UNION ALL SELECT 'diagnoses', run_date FROM $diagnoses_refresh
)
SELECT * FROM appended
UNION ALL SELECT table_name || '_delta', run_date FROM appended WHERE run_date = '2024-01-02'
UNION ALL SELECT 'drugs', run_date FROM $drugs_refresh
UNION ALL SELECT 'patients', TIMESTAMP '2024-01-02' FROM $patients_mart
UNION ALL SELECT 'codes', TIMESTAMP '2024-01-02' FROM $codes_mart
