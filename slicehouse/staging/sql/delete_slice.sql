WITH staged AS (
    SELECT 'stg_products' AS table_name, execution_date FROM stg_products
    UNION ALL SELECT 'stg_customers', execution_date FROM stg_customers
    UNION ALL SELECT 'stg_orders', execution_date FROM stg_orders
)
SELECT table_name, execution_date, count(*) AS row_count
FROM staged
WHERE execution_date <> DATE '2022-03-17'
GROUP BY ALL
