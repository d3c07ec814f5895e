WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), dated AS (
    SELECT *, lead(valid_from) OVER later - 1 AS valid_to
    FROM versions
    WINDOW later AS (PARTITION BY id ORDER BY execution_date)
)
SELECT id, execution_date,
       CASE WHEN count(sk) = 0 THEN 'missing'
            WHEN count(e.valid_from) = 0 THEN 'extra'
            WHEN bool_or((o.name, o.category, o.sub_category)
                         IS DISTINCT FROM (e.name, e.category, e.sub_category)) THEN 'values_differ'
            WHEN bool_or((o.valid_from, o.valid_to)
                         IS DISTINCT FROM (e.valid_from, e.valid_to)) THEN 'dates_differ'
            WHEN count(sk) > 1 THEN 'multiplied'
            ELSE 'match' END AS status,
       count(sk) AS old_rows, count(DISTINCT sk) AS old_keys
FROM dds_products AS o FULL JOIN dated AS e USING (id, execution_date)
GROUP BY ALL
