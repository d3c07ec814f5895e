SELECT * FROM stg_orders WHERE execution_date >= DATE '2022-04-01'
UNION ALL
SELECT * FROM stg_orders WHERE execution_date < DATE '2022-04-01'
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY execution_date DESC, processed_dttm DESC) = 1
