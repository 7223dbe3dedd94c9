-- The latest charting of each administration, where it says that the dose was given.
SELECT *
FROM (
    SELECT DISTINCT ON (rxa_set_id)
           rxa_set_id, pat_id1, adm_dttm, adm_code, adm_amount, status_enum, create_dttm
    FROM pharm_adm
    ORDER BY create_dttm DESC NULLS LAST, status_enum DESC NULLS LAST, adm_dttm DESC NULLS LAST,
             adm_amount DESC NULLS LAST, adm_code DESC NULLS LAST, pat_id1 DESC NULLS LAST
)
WHERE adm_dttm IS NOT NULL AND status_enum NOT IN (1, 4, 7)
