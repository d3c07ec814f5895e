WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'src_orders', 'customer_id', customer_id FROM src_orders
    WHERE customer_id NOT IN (SELECT id FROM src_customers)
    UNION ALL
    SELECT 'src_order_items', 'order_id', order_id FROM src_order_items
    WHERE order_id NOT IN (SELECT id FROM src_orders)
    UNION ALL
    SELECT 'src_order_items', 'product_id', product_id FROM src_order_items
    WHERE product_id NOT IN (SELECT id FROM src_products)
    UNION ALL
    SELECT 'src_order_items', 'currency_id', currency_id FROM src_order_items
    WHERE currency_id NOT IN (SELECT id FROM src_currencies)
    UNION ALL
    SELECT 'src_payments', 'customer_id', customer_id FROM src_payments
    WHERE customer_id NOT IN (SELECT id FROM src_customers)
    UNION ALL
    SELECT 'src_payments', 'order_id', order_id FROM src_payments
    WHERE order_id NOT IN (SELECT id FROM src_orders)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
