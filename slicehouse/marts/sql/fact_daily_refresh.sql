WITH affected AS (
    SELECT order_date
    FROM src_orders
    WHERE last_update >= TIMESTAMP '2022-04-30'
       OR id IN (SELECT order_id FROM src_order_items WHERE last_update >= TIMESTAMP '2022-04-30')
)
SELECT order_date, currency_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(coalesce(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0)), 0)) AS net
FROM src_order_items JOIN src_orders ON id = order_id
WHERE order_date IN (SELECT order_date FROM affected)
GROUP BY ALL
