SELECT * FROM stg_orders
UNION ALL BY NAME
SELECT *, TIMESTAMP '2022-05-01 02:00:00' AS processed_dttm
FROM (
    SELECT id AS source_id, customer_id, order_date, ship_date, ship_mode, 'SLS' AS source_db,
           CAST(last_update AS DATE) AS execution_date
    FROM src_orders
    WHERE execution_date BETWEEN DATE '2022-01-01' AND DATE '2022-04-30'
      AND last_update = CAST(execution_date AS TIMESTAMP)
    EXCEPT
    SELECT * EXCLUDE (processed_dttm) FROM stg_orders
)
