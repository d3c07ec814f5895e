WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), lines AS (
    SELECT i.*, customer_id, order_date, row_number() OVER () AS line_no
    FROM src_order_items AS i LEFT JOIN src_orders AS o ON o.id = order_id
)
SELECT order_id, product_id, customer_id, order_date, execution_date AS version_date, category,
       sub_category, code AS currency_code, quantity, price, discount,
       CAST(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0)) AS DECIMAL(38, 4))
           AS net
FROM lines
LEFT JOIN src_currencies AS c ON c.id = currency_id
LEFT JOIN versions AS v ON v.id = product_id AND valid_from <= order_date
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY execution_date DESC) = 1
