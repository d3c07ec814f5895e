WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), dated AS (
    SELECT *, lead(valid_from) OVER later - 1 AS valid_to, lead(execution_date) OVER later AS next_day
    FROM versions
    WINDOW later AS (PARTITION BY id ORDER BY execution_date)
)
SELECT id, execution_date, if(execution_date > '2022-04-20', 'removed', 'reopened') AS action,
       valid_from, valid_to AS old_valid_to
FROM dated
WHERE execution_date > '2022-04-20' OR next_day > '2022-04-20'
