SELECT source_id, customer_id, order_date, ship_date, ship_mode,
       min(execution_date) OVER (PARTITION BY source_id) AS first_staged,
       execution_date AS last_staged
FROM stg_orders
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY execution_date DESC, processed_dttm DESC) = 1
