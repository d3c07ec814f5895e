WITH dues AS (
    SELECT id AS order_id, customer_id, order_date,
           CAST(round(coalesce(
               sum(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0))), 0
           ), 2) AS DECIMAL(38, 2)) AS due
    FROM src_orders LEFT JOIN src_order_items ON id = order_id
    GROUP BY id, customer_id, order_date
), entries AS (
    SELECT customer_id, order_date AS entry_date, due, 0 AS amount FROM dues
    UNION ALL
    SELECT customer_id, pay_date, 0, coalesce(amount, 0) FROM src_payments
)
SELECT customer_id, entry_date, sum(due) AS charged, sum(amount) AS paid,
       sum(sum(due - amount)) OVER (PARTITION BY customer_id ORDER BY entry_date) AS balance
FROM entries
WHERE entry_date IS NOT NULL
GROUP BY customer_id, entry_date
