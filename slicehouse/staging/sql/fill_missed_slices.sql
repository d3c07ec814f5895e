SELECT * FROM stg_customers
UNION ALL
SELECT id, name, 'SLS', TIMESTAMP '2022-05-01 02:00:00', CAST(last_update AS DATE) AS changed_on
FROM src_customers
WHERE changed_on BETWEEN DATE '2022-01-01' AND DATE '2022-04-30'
  AND last_update > CAST(changed_on AS TIMESTAMP)
  AND changed_on NOT IN (SELECT execution_date FROM stg_customers)
