-- Charge mart rows, given the `staged_visits` that the enclosing statement defines.
WITH topog AS (SELECT entry_id, diag_code FROM code_book WHERE kind = 'topog')
SELECT DISTINCT l.* EXCLUDE (chg_id), c.pat_id1 AS chg_pat_id, c.chg_id, c.prs_id,
       k.cpt_code, k.cpt_desc, k.proc_name, k.proc_cat,
       c.modifier1, c.modifier2, c.modifier3, c.modifier4, c.days_units,
       c.staff_id AS chg_provider_id, c.rend_fac_id,
       (SELECT entry_text FROM code_book WHERE kind = 'facility' AND entry_id = c.rend_fac_id)
           AS facility_name,
       (SELECT diag_code FROM topog WHERE entry_id = c.tpg_id1) AS diag_code_1,
       (SELECT diag_code FROM topog WHERE entry_id = c.tpg_id2) AS diag_code_2,
       (SELECT diag_code FROM topog WHERE entry_id = c.tpg_id3) AS diag_code_3,
       (SELECT diag_code FROM topog WHERE entry_id = c.tpg_id4) AS diag_code_4,
       c.tpg_id1, c.tpg_id2, c.tpg_id3, c.tpg_id4, c.create_dttm AS chg_create_dttm,
       TIMESTAMP '2024-01-01' AS run_date
FROM $links_to_staged_visits l
JOIN charge c ON c.chg_id = l.chg_id
JOIN $codes_mart k ON k.prs_id = c.prs_id AND k.is_billing = 'Y'
