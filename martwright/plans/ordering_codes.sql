-- Codes on current requests of observation orders.
SELECT prs_id, count(DISTINCT orc_set_id) AS order_sets,
       min(obs_dttm) AS first_dttm, max(obs_dttm) AS last_dttm
FROM obs_req
WHERE version = 0 AND obs_dttm >= TIMESTAMP '2010-01-01'
  AND prs_id IN (SELECT prs_id FROM cpt)
  AND orc_set_id IN (SELECT orc_set_id FROM clinical_orders WHERE order_type = 1)
GROUP BY prs_id
