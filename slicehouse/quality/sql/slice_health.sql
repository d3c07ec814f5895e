WITH staged AS (
    SELECT 'stg_products' AS table_name, execution_date, id, processed_dttm FROM stg_products
    UNION ALL SELECT 'stg_customers', execution_date, source_id, processed_dttm FROM stg_customers
    UNION ALL SELECT 'stg_orders', execution_date, source_id, processed_dttm FROM stg_orders
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, execution_date, id) AS copies FROM staged
    UNION ALL BY NAME
    SELECT CAST(range AS DATE) AS execution_date,
           unnest(['stg_products', 'stg_customers', 'stg_orders']) AS table_name
    FROM range(DATE '2022-01-01', DATE '2022-05-01', INTERVAL 1 DAY)
), slices AS (
    SELECT table_name, execution_date, count(id) AS row_count, count(DISTINCT id) AS id_count,
           count(DISTINCT processed_dttm) AS run_count,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_ids
    FROM counted
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing' WHEN repeated_ids > 0 THEN 'repeated' ELSE 'ok' END
           AS status
FROM slices
