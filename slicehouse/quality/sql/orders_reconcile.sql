WITH staged AS (
    SELECT *
    FROM stg_orders
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY execution_date DESC, processed_dttm DESC) = 1
), compared AS (
    SELECT id, source_id, last_update, execution_date,
           concat_ws(',',
               if(o.customer_id IS DISTINCT FROM staged.customer_id, 'customer_id', NULL),
               if(o.order_date IS DISTINCT FROM staged.order_date, 'order_date', NULL),
               if(o.ship_date IS DISTINCT FROM staged.ship_date, 'ship_date', NULL),
               if(o.ship_mode IS DISTINCT FROM staged.ship_mode, 'ship_mode', NULL)
           ) AS unequal
    FROM src_orders AS o FULL JOIN staged ON id = source_id
)
SELECT coalesce(id, source_id) AS order_id,
       CASE WHEN source_id IS NULL THEN 'missing' WHEN id IS NULL THEN 'deleted'
            WHEN unequal <> '' THEN 'stale' ELSE 'match' END AS status,
       if(status = 'stale', unequal, NULL) AS differing, last_update, execution_date AS last_staged
FROM compared
