SELECT *,
       'SLS' AS source_db, TIMESTAMP '2022-05-01 02:00:00' AS processed_dttm,
       CAST(last_update AS DATE) AS execution_date
FROM src_currencies
WHERE last_update >= TIMESTAMP '2022-01-01' AND last_update < TIMESTAMP '2022-05-01'
