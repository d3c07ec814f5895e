WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), days AS (
    SELECT CAST(range AS DATE) AS report_date
    FROM range(DATE '2022-01-01', DATE '2022-05-01', INTERVAL 1 DAY)
), in_force AS (
    SELECT report_date, category
    FROM days JOIN versions ON valid_from <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, id ORDER BY execution_date DESC) = 1
)
SELECT report_date, category, count(*) AS product_count FROM in_force GROUP BY ALL
