SELECT product_id, count(*) AS estimated_lines, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM src_order_items
GROUP BY product_id
QUALIFY estimated_lines * 500 >= total_lines
