WITH daily AS (
    SELECT *
    FROM stg_orders
    QUALIFY row_number() OVER (PARTITION BY source_id, execution_date ORDER BY processed_dttm DESC) = 1
), dated AS (
    SELECT *, ship_date <> lag(ship_date) OVER (PARTITION BY source_id ORDER BY execution_date) AS moved
    FROM daily
    WHERE ship_date IS NOT NULL
)
SELECT source_id, count(*) FILTER (moved) AS revisions,
       arg_min(ship_date, execution_date) AS first_ship_date,
       arg_max(ship_date, execution_date) AS last_ship_date,
       CAST(last_ship_date - first_ship_date AS INTEGER) AS slip_days,
       max(execution_date) FILTER (moved) AS last_revised
FROM dated
GROUP BY source_id
HAVING revisions > 0
