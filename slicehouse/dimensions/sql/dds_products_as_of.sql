WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), snapshots AS (
    SELECT unnest(CAST(['2022-01-31', '2022-02-28', '2022-03-31', '2022-04-30'] AS DATE[]))
        AS snapshot_date
)
SELECT snapshot_date, id, name, category, sub_category, valid_from, execution_date
FROM snapshots JOIN versions ON valid_from <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY execution_date DESC) = 1
