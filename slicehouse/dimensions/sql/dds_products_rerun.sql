WITH versions AS (
    SELECT *, CAST(last_update AS DATE) AS valid_from
    FROM stg_products
    WHERE execution_date <= DATE '2022-04-30'
    QUALIFY row_number() OVER (PARTITION BY id, execution_date ORDER BY processed_dttm DESC) = 1
), keys AS (
    SELECT id, row_number() OVER (ORDER BY min(execution_date), id) AS sk
    FROM versions
    GROUP BY id
), kept AS (
    SELECT sk, id, name, category, sub_category, valid_from,
           lead(valid_from) OVER (PARTITION BY id ORDER BY execution_date) - 1 AS valid_to,
           execution_date
    FROM versions JOIN keys USING (id)
    QUALIFY execution_date < DATE '2022-04-30'
), restaged AS (
    SELECT * FROM src_products WHERE CAST(last_update AS DATE) = DATE '2022-04-30'
)
SELECT * REPLACE (
    coalesce(valid_to, if(id IN (SELECT id FROM restaged), DATE '2022-04-29', NULL)) AS valid_to
)
FROM kept
UNION ALL
SELECT coalesce(
           sk, (SELECT count(*) FROM keys) + row_number() OVER (PARTITION BY sk IS NULL ORDER BY id)
       ),
       id, name, category, sub_category, DATE '2022-04-30', NULL, DATE '2022-04-30'
FROM restaged LEFT JOIN (SELECT DISTINCT id, sk FROM kept) USING (id)
