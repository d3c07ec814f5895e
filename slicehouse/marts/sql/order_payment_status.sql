WITH dues AS (
    SELECT id AS order_id, customer_id, order_date,
           CAST(round(coalesce(
               sum(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0))), 0
           ), 2) AS DECIMAL(38, 2)) AS due
    FROM src_orders LEFT JOIN src_order_items ON id = order_id
    GROUP BY id, customer_id, order_date
), receipts AS (
    SELECT order_id, sum(amount) AS received FROM src_payments GROUP BY order_id
)
SELECT order_id, customer_id, due, coalesce(received, 0) AS paid, due - paid AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN paid <= 0 THEN 'unpaid' ELSE 'partial' END AS status
FROM dues LEFT JOIN receipts USING (order_id)
