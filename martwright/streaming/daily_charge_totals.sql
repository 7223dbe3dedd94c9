-- Standing charges and their units per day and facility.
SELECT proc_dttm::DATE AS service_date, rend_fac_id, count(*) AS charges,
       count(*) FILTER (reviewed = 1 AND 1 IN (prof_esi, tech_esi)) AS finalized_charges,
       sum(coalesce(days_units, 0))::DECIMAL(28, 4) AS units
FROM (SELECT DISTINCT * FROM charge)
WHERE is_void = 0 AND proc_dttm >= TIMESTAMP '2010-01-01'
GROUP BY ALL
