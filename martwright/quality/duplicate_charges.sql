-- Charges for a service that an earlier charge already covers.
WITH services AS (
    SELECT DISTINCT chg_id, pat_id1, prs_id, proc_dttm, days_units, create_dttm,
           list_sort(list_distinct([nullif(upper(trim(m, ' ')), '')
                                    FOR m IN [modifier1, modifier2, modifier3, modifier4]]))
               AS modifiers
    FROM charge
    WHERE is_void = 0 AND pat_id1 IS NOT NULL AND prs_id IS NOT NULL AND proc_dttm IS NOT NULL
)
SELECT chg_id, first_value(chg_id) OVER service AS original_chg_id,
       count(*) OVER service AS service_charges
FROM services
WINDOW service AS (PARTITION BY pat_id1, prs_id, proc_dttm, days_units, modifiers
                   ORDER BY create_dttm NULLS LAST, chg_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY chg_id <> original_chg_id
