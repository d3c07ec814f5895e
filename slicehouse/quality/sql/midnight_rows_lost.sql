WITH changes AS (
    SELECT 'customers' AS feed, last_update FROM src_customers
    UNION ALL SELECT 'orders', last_update FROM src_orders
    UNION ALL SELECT 'order_items', last_update FROM src_order_items
)
SELECT feed, CAST(last_update AS DATE) AS execution_date,
       count(*) FILTER (last_update = date_trunc('day', last_update)) AS lost_rows,
       count(*) AS day_rows
FROM changes
WHERE last_update >= TIMESTAMP '2022-01-01' AND last_update < TIMESTAMP '2022-05-01'
GROUP BY ALL
HAVING lost_rows > 0
