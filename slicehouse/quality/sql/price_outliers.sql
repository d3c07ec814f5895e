SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY product_id, currency_id) AS median_price
FROM src_order_items
WHERE price > 0 AND currency_id IS NOT NULL
QUALIFY price >= 100 * median_price
