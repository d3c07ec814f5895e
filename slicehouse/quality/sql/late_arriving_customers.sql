WITH arrivals AS (
    SELECT customer_id, execution_date
    FROM stg_orders
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY execution_date, processed_dttm DESC) = 1
), customers AS (
    SELECT source_id AS customer_id, min(execution_date) AS arrived FROM stg_customers GROUP BY ALL
)
SELECT customer_id, count(*) AS early_orders, min(execution_date) AS first_order_arrival,
       arrived AS customer_arrival, CAST(arrived - min(execution_date) AS INTEGER) AS wait_days
FROM arrivals LEFT JOIN customers USING (customer_id)
WHERE arrived IS NULL OR execution_date < arrived
GROUP BY customer_id, arrived
