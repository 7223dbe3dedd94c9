-- Doses charted from 2021 on that do not pass the mark of a load made then.
WITH charted AS (SELECT * FROM pharm_adm WHERE create_dttm < TIMESTAMP '2021-01-01'),
loaded AS MATERIALIZED (
    WITH pharm_adm AS (SELECT * FROM charted)
    SELECT rxa_set_id, adm_start_dttm FROM $described_administrations
), missed AS (
    SELECT rxa_set_id, adm_start_dttm FROM $described_administrations
    EXCEPT SELECT * FROM loaded
)
SELECT *, CASE WHEN adm_start_dttm = mark_dttm THEN 'tie'
               WHEN adm_start_dttm >= TIMESTAMP '2021-01-01' THEN 'future_mark'
               ELSE 'late' END AS reason,
       (mark_dttm::DATE - adm_start_dttm::DATE)::INT AS days_behind
FROM (SELECT *, (SELECT max(adm_start_dttm) FROM loaded) AS mark_dttm FROM missed)
WHERE adm_start_dttm > TIMESTAMP '2010-01-01' AND adm_start_dttm <= mark_dttm
