WITH checked AS (
    SELECT p.*,
           CASE WHEN amount > 0 AND pay_date IS NOT NULL THEN nullif(
               min(p.id) OVER (PARTITION BY p.customer_id, order_id, pay_date, amount), p.id
           ) END AS repeats,
           nullif(o.customer_id, p.customer_id) AS ordered_by
    FROM src_payments AS p LEFT JOIN src_orders AS o ON o.id = order_id
)
SELECT * FROM checked WHERE repeats IS NOT NULL OR ordered_by IS NOT NULL
