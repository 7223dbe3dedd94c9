-- Charges linked to a visit of their own patient and day.
SELECT DISTINCT chg_id, pat_id1, visit_key, appt_date AS procedure_date,
       rtrim(left(cpt_code, 5), ' ') AS procedure_code,
       [upper(trim(m, ' ')) FOR m IN [modifier1, modifier2, modifier3, modifier4]
        IF trim(m, ' ') <> ''] AS modifiers,
       days_units AS quantity, chg_provider_id AS provider_id
FROM $charges_mart
WHERE visit_key = strftime(appt_date, '%Y%m%d') || '-' || pat_id1
