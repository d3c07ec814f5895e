WITH sold AS (
    SELECT i.*, CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, sub_category
    FROM src_order_items AS i
    JOIN src_orders AS o ON o.id = order_id
    LEFT JOIN src_products AS p ON p.id = product_id
    WHERE order_date IS NOT NULL
)
SELECT CAST(3 - bit_count(grouping(order_month, category, sub_category)) AS INTEGER) AS depth,
       currency_id, order_month, category, sub_category,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count,
       sum(coalesce(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0)), 0)) AS net
FROM sold
GROUP BY currency_id, ROLLUP (order_month, category, sub_category)
