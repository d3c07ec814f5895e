WITH taken AS (
    SELECT 'products' AS feed, last_update FROM src_products
    UNION ALL SELECT 'currencies', last_update FROM src_currencies
    UNION ALL SELECT 'customers', last_update FROM src_customers
    UNION ALL SELECT 'orders', last_update FROM src_orders
    UNION ALL SELECT 'order_items', last_update FROM src_order_items
), counted AS (
    SELECT feed, CAST(last_update AS DATE) AS execution_date, count(*) AS n
    FROM taken
    WHERE feed IN ('products', 'currencies') OR last_update <> date_trunc('day', last_update)
    GROUP BY ALL
), runs AS (
    SELECT CAST(range AS DATE) AS execution_date,
           unnest(['products', 'currencies', 'customers', 'orders', 'order_items']) AS feed
    FROM range(DATE '2022-01-01', DATE '2022-05-01', INTERVAL 1 DAY)
)
SELECT feed, execution_date, coalesce(n, 0) AS row_count,
       CASE WHEN n > 0 THEN 'transferred' ELSE 'no_data' END AS status
FROM runs LEFT JOIN counted USING (feed, execution_date)
