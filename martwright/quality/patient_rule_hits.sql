-- What each test-record rule catches.
WITH flags AS (
    SELECT pat_id1, [by_id, by_name, by_pattern, by_mrn_list, by_mrn_letter, by_mrn_blank] AS met
    FROM $patient_rule_flags
), rules AS (
    SELECT unnest(['id', 'name', 'pattern', 'mrn_list', 'mrn_letter', 'mrn_blank']) AS rule_name,
           unnest(range(1, 7)) AS slot
), hits AS MATERIALIZED (
    SELECT slot, pat_id1, list_sum(met::INT[]) = 1 AS sole FROM flags JOIN rules ON met[slot]
)
SELECT rule_name,
       (SELECT count(*) FROM hits WHERE slot = r.slot) AS mart_rows,
       (SELECT count(*) FROM hits WHERE slot = r.slot AND sole) AS sole_rows,
       (SELECT count(DISTINCT pat_id1) FROM hits WHERE slot = r.slot) AS patients,
       (SELECT count(DISTINCT sch_id) FROM hits JOIN vw_schedule USING (pat_id1)
        WHERE slot = r.slot) AS appointments,
       (SELECT count(DISTINCT chg_id) FROM hits JOIN charge USING (pat_id1)
        WHERE slot = r.slot) AS charges
FROM rules r
