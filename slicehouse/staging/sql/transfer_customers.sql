SELECT * FROM stg_customers WHERE execution_date <> DATE '2022-04-30'
UNION ALL
SELECT id AS source_id, name,
       'SLS' AS source_db, TIMESTAMP '2022-05-01 02:00:00' AS processed_dttm,
       DATE '2022-04-30' AS execution_date
FROM src_customers
WHERE last_update > TIMESTAMP '2022-04-30' AND last_update < TIMESTAMP '2022-05-01'
