WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), cells AS (
    SELECT id, execution_date, last_update,
           unnest(['name', 'category', 'sub_category']) AS attribute,
           unnest([name, category, sub_category]) AS new_value
    FROM versions
)
SELECT id, execution_date, attribute, last_update AS changed_at,
       lag(new_value) OVER history AS old_value, new_value
FROM cells
WINDOW history AS (PARTITION BY id, attribute ORDER BY execution_date)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
