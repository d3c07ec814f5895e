WITH profile (table_name, column_name, row_count, filled, distinct_count, max_length) AS (
    SELECT 'src_customers', 'id', count(*), count(id),
           count(DISTINCT id), NULL FROM src_customers
    UNION ALL
    SELECT 'src_customers', 'name', count(*), count(name),
           count(DISTINCT name), max(length(name)) FROM src_customers
    UNION ALL
    SELECT 'src_customers', 'last_update', count(*), count(last_update),
           count(DISTINCT last_update), NULL FROM src_customers
    UNION ALL
    SELECT 'src_products', 'id', count(*), count(id),
           count(DISTINCT id), NULL FROM src_products
    UNION ALL
    SELECT 'src_products', 'name', count(*), count(name),
           count(DISTINCT name), max(length(name)) FROM src_products
    UNION ALL
    SELECT 'src_products', 'category', count(*), count(category),
           count(DISTINCT category), max(length(category)) FROM src_products
    UNION ALL
    SELECT 'src_products', 'sub_category', count(*), count(sub_category),
           count(DISTINCT sub_category), max(length(sub_category)) FROM src_products
    UNION ALL
    SELECT 'src_products', 'created_dt', count(*), count(created_dt),
           count(DISTINCT created_dt), NULL FROM src_products
    UNION ALL
    SELECT 'src_products', 'last_update', count(*), count(last_update),
           count(DISTINCT last_update), NULL FROM src_products
    UNION ALL
    SELECT 'src_currencies', 'id', count(*), count(id),
           count(DISTINCT id), NULL FROM src_currencies
    UNION ALL
    SELECT 'src_currencies', 'code', count(*), count(code),
           count(DISTINCT code), max(length(code)) FROM src_currencies
    UNION ALL
    SELECT 'src_currencies', 'name', count(*), count(name),
           count(DISTINCT name), max(length(name)) FROM src_currencies
    UNION ALL
    SELECT 'src_currencies', 'created', count(*), count(created),
           count(DISTINCT created), NULL FROM src_currencies
    UNION ALL
    SELECT 'src_currencies', 'last_update', count(*), count(last_update),
           count(DISTINCT last_update), NULL FROM src_currencies
    UNION ALL
    SELECT 'src_orders', 'id', count(*), count(id),
           count(DISTINCT id), NULL FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'customer_id', count(*), count(customer_id),
           count(DISTINCT customer_id), NULL FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'order_date', count(*), count(order_date),
           count(DISTINCT order_date), NULL FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'ship_date', count(*), count(ship_date),
           count(DISTINCT ship_date), NULL FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'ship_mode', count(*), count(ship_mode),
           count(DISTINCT ship_mode), max(length(ship_mode)) FROM src_orders
    UNION ALL
    SELECT 'src_orders', 'last_update', count(*), count(last_update),
           count(DISTINCT last_update), NULL FROM src_orders
    UNION ALL
    SELECT 'src_order_items', 'order_id', count(*), count(order_id),
           count(DISTINCT order_id), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'product_id', count(*), count(product_id),
           count(DISTINCT product_id), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'quantity', count(*), count(quantity),
           count(DISTINCT quantity), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'price', count(*), count(price),
           count(DISTINCT price), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'currency_id', count(*), count(currency_id),
           count(DISTINCT currency_id), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'discount', count(*), count(discount),
           count(DISTINCT discount), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'created', count(*), count(created),
           count(DISTINCT created), NULL FROM src_order_items
    UNION ALL
    SELECT 'src_order_items', 'last_update', count(*), count(last_update),
           count(DISTINCT last_update), NULL FROM src_order_items
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, distinct_count,
       CAST(max_length AS INTEGER) AS max_length
FROM profile
