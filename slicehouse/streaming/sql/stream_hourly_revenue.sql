SELECT date_trunc('hour', i.created) AS hour_start, currency_id, code AS currency_code,
       count(*) AS line_count,
       sum(coalesce(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0)), 0)) AS net
FROM src_order_items AS i LEFT JOIN src_currencies ON id = currency_id
WHERE i.created IS NOT NULL
GROUP BY ALL
