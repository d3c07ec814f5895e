SELECT *,
       CASE
           WHEN quantity IS NULL OR price IS NULL OR currency_id IS NULL OR discount IS NULL
               THEN 'missing_value'
           WHEN quantity < 1 OR price < 0 OR discount < 0 OR discount > 1 THEN 'out_of_range'
           WHEN order_id NOT IN (SELECT id FROM src_orders)
             OR product_id NOT IN (SELECT id FROM src_products)
             OR currency_id NOT IN (SELECT id FROM src_currencies) THEN 'unknown_reference'
           WHEN row_number() OVER copies > 1 THEN 'repeat'
           ELSE 'accepted'
       END AS status
FROM src_order_items
WINDOW copies AS (
    PARTITION BY order_id, product_id, quantity, price, currency_id, discount, created, last_update
)
