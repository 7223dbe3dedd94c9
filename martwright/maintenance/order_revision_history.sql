-- Order revisions with validity periods and change markers.
SELECT orc_set_id, version, row_number() OVER history::INT AS revision_number,
       edit_dttm AS valid_from, lead(edit_dttm) OVER history AS valid_to,
       version = 0 AS is_current, order_type, ord_provider,
       revision_number > 1 AND (order_type IS DISTINCT FROM lag(order_type) OVER history
                                OR ord_provider IS DISTINCT FROM lag(ord_provider) OVER history)
           AS changed
FROM (SELECT DISTINCT * FROM clinical_orders)
WINDOW history AS (PARTITION BY orc_set_id ORDER BY version = 0, version)
