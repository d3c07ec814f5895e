SELECT *,
       'SLS' AS source_db, TIMESTAMP '2022-05-01 02:00:00' AS processed_dttm,
       DATE '2022-03-17' AS execution_date
FROM src_order_items
WHERE last_update > TIMESTAMP '2022-03-17' AND last_update < TIMESTAMP '2022-03-20 12:00:00'
