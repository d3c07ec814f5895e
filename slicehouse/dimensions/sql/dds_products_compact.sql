WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), kept AS (
    SELECT *
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY execution_date)
    QUALIFY row_number() OVER history = 1
         OR name IS DISTINCT FROM lag(name) OVER history
         OR category IS DISTINCT FROM lag(category) OVER history
         OR sub_category IS DISTINCT FROM lag(sub_category) OVER history
), merged AS (
    SELECT kept.id, kept.execution_date, count(*) AS merged_versions
    FROM versions ASOF JOIN kept
        ON versions.id = kept.id AND versions.execution_date >= kept.execution_date
    GROUP BY ALL
)
SELECT id, execution_date, name, category, sub_category, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS valid_to,
       merged_versions
FROM kept JOIN merged USING (id, execution_date)
