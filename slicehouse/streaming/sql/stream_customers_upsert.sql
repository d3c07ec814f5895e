SELECT source_id, name, execution_date, processed_dttm,
       min(execution_date) OVER (PARTITION BY source_id) AS first_staged
FROM stg_customers
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY execution_date DESC, processed_dttm DESC) = 1
