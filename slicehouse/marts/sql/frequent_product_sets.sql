WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM src_order_items
), needed AS (
    SELECT greatest(10, count(DISTINCT order_id) / 500) AS baskets FROM contents
), held (order_id, product_ids, last_id, set_size) AS (
    SELECT order_id, CAST(product_id AS VARCHAR), product_id, 1
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT baskets FROM needed)
    UNION ALL
    SELECT order_id, product_ids || ',' || product_id, product_id, set_size + 1
    FROM held JOIN contents USING (order_id)
    WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT baskets FROM needed)
)
SELECT product_ids, set_size, count(*) AS basket_count FROM held WHERE set_size > 1 GROUP BY ALL
