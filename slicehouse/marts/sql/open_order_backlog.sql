WITH days AS (
    SELECT CAST(range AS DATE) AS report_date
    FROM range(DATE '2022-01-01', DATE '2022-05-01', INTERVAL 1 DAY)
), units AS (
    SELECT order_id, sum(quantity) AS units FROM src_order_items GROUP BY order_id
)
SELECT report_date, count(id) AS open_orders, CAST(coalesce(sum(units), 0) AS BIGINT) AS open_units,
       min(order_date) AS oldest_order_date
FROM days
LEFT JOIN src_orders
    ON order_date <= report_date AND coalesce(ship_date, DATE 'infinity') > report_date
LEFT JOIN units ON order_id = id
GROUP BY report_date
