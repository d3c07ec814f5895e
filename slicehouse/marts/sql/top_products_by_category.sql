WITH sold AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           lower(trim(category, ' ')) AS category, product_id, name,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM src_order_items
    JOIN src_orders AS o ON o.id = order_id
    JOIN src_products AS p ON p.id = product_id
    WHERE quantity > 0 AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category, CAST(row_number() OVER ranking AS INTEGER) AS place, product_id, name,
       units
FROM sold
WINDOW ranking AS (PARTITION BY order_month, category ORDER BY units DESC, product_id)
QUALIFY place <= 10
