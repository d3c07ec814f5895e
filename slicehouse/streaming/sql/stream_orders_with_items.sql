SELECT id AS order_id, customer_id, order_date,
       count(*) FILTER (created >= order_date AND created < order_date + INTERVAL 48 HOUR)
           AS timely_lines,
       count(product_id) - timely_lines AS other_lines, timely_lines = 0 AS flagged
FROM src_orders LEFT JOIN src_order_items ON id = order_id
GROUP BY id, customer_id, order_date
