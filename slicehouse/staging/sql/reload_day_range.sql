SELECT * FROM stg_orders WHERE execution_date NOT BETWEEN DATE '2022-02-01' AND DATE '2022-03-31'
UNION ALL
SELECT id AS source_id, customer_id, order_date, ship_date, ship_mode,
       'SLS' AS source_db, TIMESTAMP '2022-05-01 02:00:00' AS processed_dttm,
       CAST(last_update AS DATE) AS execution_date
FROM src_orders
WHERE last_update >= TIMESTAMP '2022-02-01' AND last_update < TIMESTAMP '2022-04-01'
  AND last_update <> date_trunc('day', last_update)
