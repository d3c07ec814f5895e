WITH daily AS (
    SELECT *
    FROM stg_customers
    QUALIFY row_number() OVER (PARTITION BY source_id, execution_date ORDER BY processed_dttm DESC) = 1
), versions AS (
    SELECT source_id, name, execution_date AS valid_from
    FROM daily
    WINDOW history AS (PARTITION BY source_id ORDER BY execution_date)
    QUALIFY row_number() OVER history = 1 OR name IS DISTINCT FROM lag(name) OVER history
), keys AS (
    SELECT source_id, row_number() OVER (ORDER BY min(valid_from), source_id) AS sk
    FROM versions
    GROUP BY source_id
)
SELECT sk, source_id, name, valid_from,
       lead(valid_from) OVER (PARTITION BY source_id ORDER BY valid_from) - 1 AS valid_to
FROM versions JOIN keys USING (source_id)
