SELECT c.id AS customer_id, count(DISTINCT o.id) AS order_count, min(order_date) AS first_order,
       max(order_date) AS last_order,
       CAST(DATE '2022-05-01' - max(order_date) AS INTEGER) AS days_since_last,
       count(order_id) AS line_count, count(DISTINCT product_id) AS product_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM src_customers AS c
LEFT JOIN src_orders AS o ON o.customer_id = c.id
LEFT JOIN src_order_items ON order_id = o.id
GROUP BY c.id
