-- Used and discarded units per supply code and year.
WITH supplies AS (
    SELECT DISTINCT chg_id, upper(rtrim(left(k.hsp_code, 5), ' ')) AS supply_code,
           year(proc_dttm)::INT AS service_year, days_units,
           list_contains([upper(rtrim(m, ' ')) FOR m IN [modifier1, modifier2, modifier3, modifier4,
                                                         right(rtrim(k.hsp_code, ' '), 2)]], 'JW')
               AS waste
    FROM charge JOIN $codes_mart k USING (prs_id)
    WHERE k.is_drug = 'Y' AND is_void = 0 AND days_units > 0 AND proc_dttm >= TIMESTAMP '2010-01-01'
)
SELECT supply_code, service_year, count(*) AS charges,
       sum(if(waste, 0, days_units))::DECIMAL(28, 4) AS used_units,
       sum(if(waste, days_units, 0))::DECIMAL(28, 4) AS wasted_units,
       wasted_units::DOUBLE / sum(days_units)::DOUBLE AS waste_share
FROM supplies
GROUP BY supply_code, service_year
