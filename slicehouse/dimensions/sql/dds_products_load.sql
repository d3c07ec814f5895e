WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    WHERE execution_date <= DATE '2022-04-30'
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), keys AS (
    SELECT id, row_number() OVER (ORDER BY min(execution_date), id) AS sk
    FROM versions
    GROUP BY id
)
SELECT if(execution_date = DATE '2022-04-30', 'inserted', 'closed') AS action,
       sk, id, name, category, sub_category, valid_from,
       lead(valid_from) OVER history - 1 AS valid_to, execution_date
FROM versions JOIN keys USING (id)
WINDOW history AS (PARTITION BY id ORDER BY execution_date)
QUALIFY DATE '2022-04-30' IN (execution_date, lead(execution_date) OVER history)
