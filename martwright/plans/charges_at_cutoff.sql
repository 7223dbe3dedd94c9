-- The charge mart as loaded from the charges and revisions entered before 2021.
WITH early AS (SELECT * FROM schedule_rev WHERE create_dttm < TIMESTAMP '2021-01-01')
SELECT *
FROM (WITH schedule_rev AS (SELECT * FROM early) SELECT * FROM $charges_mart)
WHERE chg_create_dttm < TIMESTAMP '2021-01-01'
