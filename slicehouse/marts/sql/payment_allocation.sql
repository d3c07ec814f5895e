WITH dues AS (
    SELECT id AS order_id, customer_id, order_date,
           CAST(round(coalesce(
               sum(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0))), 0
           ), 2) AS DECIMAL(38, 2)) AS due
    FROM src_orders LEFT JOIN src_order_items ON id = order_id
    GROUP BY id, customer_id, order_date
), receipts AS (
    SELECT order_id, sum(amount) AS received FROM src_payments GROUP BY order_id
), debts AS (
    SELECT order_id, customer_id, due - coalesce(received, 0) AS debt,
           sum(debt) OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS owed
    FROM dues LEFT JOIN receipts USING (order_id)
    WHERE debt > 0
), credits AS (
    SELECT id AS payment_id, customer_id, amount,
           sum(amount) OVER (PARTITION BY customer_id ORDER BY pay_date NULLS LAST, id) AS spent
    FROM src_payments
    WHERE order_id IS NULL AND amount > 0
)
SELECT payment_id, order_id, customer_id,
       least(spent, owed) - greatest(spent - amount, owed - debt) AS allocated
FROM credits JOIN debts USING (customer_id)
WHERE allocated > 0
UNION ALL
SELECT payment_id, NULL, customer_id, least(amount, spent - coalesce(owed, 0)) AS rest
FROM credits
LEFT JOIN (SELECT customer_id, max(owed) AS owed FROM debts GROUP BY ALL) USING (customer_id)
WHERE rest > 0
