WITH checks (table_name, column_name, rule_name, checked_rows, bad_rows) AS (
    SELECT 'src_customers', 'name', 'required', count(*),
           count(*) FILTER (name IS NULL) FROM src_customers
    UNION ALL
    SELECT 'src_customers', 'name', 'max_50', count(*),
           count(*) FILTER (length(rtrim(name, ' ')) > 50) FROM src_customers
    UNION ALL
    SELECT 'src_products', 'name', 'required', count(*),
           count(*) FILTER (name IS NULL) FROM src_products
    UNION ALL
    SELECT 'src_products', 'name', 'max_50', count(*),
           count(*) FILTER (length(rtrim(name, ' ')) > 50) FROM src_products
    UNION ALL
    SELECT 'src_products', 'name', 'max_255', count(*),
           count(*) FILTER (length(rtrim(name, ' ')) > 255) FROM src_products
    UNION ALL
    SELECT 'src_products', 'category', 'required', count(*),
           count(*) FILTER (category IS NULL) FROM src_products
    UNION ALL
    SELECT 'src_products', 'category', 'max_50', count(*),
           count(*) FILTER (length(rtrim(category, ' ')) > 50) FROM src_products
    UNION ALL
    SELECT 'src_products', 'category', 'max_255', count(*),
           count(*) FILTER (length(rtrim(category, ' ')) > 255) FROM src_products
    UNION ALL
    SELECT 'src_products', 'sub_category', 'required', count(*),
           count(*) FILTER (sub_category IS NULL) FROM src_products
    UNION ALL
    SELECT 'src_products', 'sub_category', 'max_50', count(*),
           count(*) FILTER (length(rtrim(sub_category, ' ')) > 50) FROM src_products
    UNION ALL
    SELECT 'src_products', 'sub_category', 'max_255', count(*),
           count(*) FILTER (length(rtrim(sub_category, ' ')) > 255) FROM src_products
    UNION ALL
    SELECT 'src_orders', 'order_date', 'required', count(*),
           count(*) FILTER (order_date IS NULL) FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'ship_date', 'required', count(*),
           count(*) FILTER (ship_date IS NULL) FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'ship_mode', 'required', count(*),
           count(*) FILTER (ship_mode IS NULL) FROM src_orders
    UNION ALL
    SELECT 'src_order_items', 'quantity', 'required', count(*),
           count(*) FILTER (quantity IS NULL) FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'price', 'required', count(*),
           count(*) FILTER (price IS NULL) FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'currency_id', 'required', count(*),
           count(*) FILTER (currency_id IS NULL) FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'discount', 'required', count(*),
           count(*) FILTER (discount IS NULL) FROM src_order_items
    UNION ALL
    SELECT 'src_payments', 'pay_date', 'required', count(*),
           count(*) FILTER (pay_date IS NULL) FROM src_payments
    UNION ALL
    SELECT 'src_payments', 'amount', 'required', count(*),
           count(*) FILTER (amount IS NULL) FROM src_payments
)
SELECT * FROM checks
