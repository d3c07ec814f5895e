WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), keys AS (
    SELECT id, row_number() OVER (ORDER BY min(execution_date), id) AS sk
    FROM versions
    GROUP BY id
)
SELECT sk, id, name, category, sub_category, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS valid_to,
       TIMESTAMP '2022-05-01 02:30:00' AS processed_dttm, execution_date
FROM versions JOIN keys USING (id)
