WITH versions AS (
    SELECT DISTINCT id, execution_date, min(execution_date) OVER (PARTITION BY id) AS first_staged
    FROM stg_products
), days AS (
    SELECT execution_date, count(*) AS inserted,
           count(*) FILTER (execution_date > first_staged) AS closed,
           count(*) FILTER (execution_date = first_staged) AS new_ids
    FROM versions
    GROUP BY execution_date
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY execution_date) AS BIGINT) AS total_rows,
       CAST(sum(new_ids) OVER (ORDER BY execution_date) AS BIGINT) AS open_rows
FROM days
