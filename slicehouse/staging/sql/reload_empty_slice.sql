SELECT execution_date, count(*) AS rows_before, count(*) AS rows_after
FROM stg_products
WHERE execution_date <> DATE '2022-04-30'
GROUP BY execution_date
UNION ALL
SELECT DATE '2022-04-30', count(*), 0 FROM stg_products WHERE execution_date = DATE '2022-04-30'
