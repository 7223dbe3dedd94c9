-- The newest revision of every order, and how many it has.
SELECT DISTINCT ON (orc_set_id) *, count(*) OVER (PARTITION BY orc_set_id) AS revisions
FROM (SELECT DISTINCT * FROM clinical_orders)
ORDER BY version = 0 DESC, version DESC
