WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), before_merge AS (
    SELECT id, execution_date,
           lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS old_valid_to
    FROM versions
    WHERE execution_date <> DATE '2022-03-17'
)
SELECT id, execution_date, if(execution_date = DATE '2022-03-17', 'inserted', 'adjusted') AS action,
       valid_from, old_valid_to, lead(valid_from) OVER history - 1 AS valid_to
FROM versions LEFT JOIN before_merge USING (id, execution_date)
WINDOW history AS (PARTITION BY id ORDER BY execution_date)
QUALIFY DATE '2022-03-17' IN (execution_date, lead(execution_date) OVER history)
