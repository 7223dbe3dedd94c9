-- Days from service to entry per facility and year.
WITH lags AS (
    SELECT DISTINCT chg_id, rend_fac_id, year(proc_dttm)::INT AS service_year,
           (create_dttm::DATE - proc_dttm::DATE)::INT AS days
    FROM charge
    WHERE is_void = 0 AND create_dttm IS NOT NULL AND proc_dttm >= TIMESTAMP '2010-01-01'
)
SELECT rend_fac_id, service_year, count(*) AS charges, avg(days) AS mean_days,
       list(days ORDER BY days)[(charges + 1) // 2] AS median_days,
       list(days ORDER BY days)[(charges * 9 + 9) // 10] AS p90_days,
       avg((days > 30)::INT) AS late_share
FROM lags
GROUP BY rend_fac_id, service_year
