WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), newest AS (
    SELECT id, category AS category_now
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY execution_date DESC) = 1
), lines AS (
    SELECT i.*, order_date, row_number() OVER () AS line_no
    FROM src_order_items AS i JOIN src_orders AS o ON o.id = order_id
), sold AS (
    SELECT lines.*, category AS category_then
    FROM lines JOIN versions ON id = product_id AND valid_from <= order_date
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY execution_date DESC) = 1
)
SELECT currency_id, category_then, category_now, count(*) AS line_count,
       sum(coalesce(CAST(quantity AS DECIMAL(20, 0)) * price * (1 - coalesce(discount, 0)), 0)) AS net
FROM sold JOIN newest ON id = product_id
GROUP BY ALL
